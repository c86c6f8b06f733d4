"""Near-duplicate documents: a multi-index join of MinHash signatures, confirmed on full sets.

A document's signature has 64 symbols of 16 bits.  Two documents of similarity J
differ in each symbol with probability of about 1 - J, so documents with J >= 0.8 differ in
at most 31 symbols but for about eight pairs in a hundred million that lie exactly at 0.8.
The signature is cut into 16 chunks; by the pigeonhole principle, two signatures
that differ in at most 31 symbols differ in at most one symbol of some chunk.  So
every chunk is posted once for each symbol left out, and all pairs within 31
differences share a posted key.

Groups of copies are never expanded into pairs of rows.  Equal shingle sets are
represented by one document; a bucket returns a spanning forest of its matching
signatures; groups too large for one task are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.bytescan import mix, shingle_sets, text_blocks
from epiframe.llm.shared import connected_components, stored, whole_groups

SYMBOLS = 64
DIFFERENCES = 31
CHUNKS = [c.tolist() for c in np.array_split(np.arange(SYMBOLS), 16)]
MULTIPLIERS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
ADDENDS = mix(np.arange(1001, SYMBOLS + 1001, dtype=np.uint64)).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64 symbols for each non-empty set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), SYMBOLS), np.uint32)
    for j in range(SYMBOLS):
        out[:, j] = np.minimum.reduceat(values * MULTIPLIERS[j] + ADDENDS[j], starts)
    return (mix(out.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def _features(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, end, data, offsets in text_blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                full = [s for s in sets if len(s)]
                rows = iter(signatures(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays([
                    ids.slice(row, end - row),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else None for s in sets],
                             pa.int64()),
                    pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], names=["doc_id", "n_shingles", "set_sum", "set_xor", "signature"])
    return run


def _posted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of every chunk with each one of its symbols left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy()
        symbols = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, SYMBOLS).astype(np.uint64)
        for chunk in CHUNKS:
            for left_out in chunk:
                key = np.full(len(ids), left_out + 1, np.uint64)
                for j in chunk:
                    if j != left_out:
                        key = mix(key ^ (symbols[:, j] + np.uint64(1)))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids)], names=["key", "rep"])


class Forest:
    """Disjoint sets over the rows of one group."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _close(symbols: np.ndarray, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows that differ in at most 31 symbols, with their differences, in bounded pieces."""
    columns = np.ascontiguousarray(symbols.T)
    for a in range(0, len(symbols), rows):
        differ = np.zeros((min(rows, len(symbols) - a), len(symbols) - a), np.uint8)
        for column in columns:
            differ += column[a:a + rows, None] != column[None, a:]
        left, right = np.nonzero(differ <= DIFFERENCES)
        keep = right > left
        left, right = left[keep], right[keep]
        yield left + a, right + a, differ[left, right]


def _bucket_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every bucket, links that connect whatever its close signatures connect."""
    for table in whole_groups(batches, "key"):
        keys, ids = table.column("key").to_numpy(), table.column("rep").to_numpy()
        symbols = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        two = starts[sizes == 2]
        near = (symbols[two] != symbols[two + 1]).sum(axis=1) <= DIFFERENCES
        found = set(zip(ids[two[near]].tolist(), ids[two[near] + 1].tolist()))
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            forest = Forest(size)
            for left, right, _ in _close(symbols[start:start + size]):
                for a, b in zip(left.tolist(), right.tolist()):
                    forest.join(a, b)
            members = ids[start:start + size].tolist()
            found.update((members[forest.find(x)], members[x]) for x in range(size) if forest.find(x) != x)
        links = np.array(sorted(found), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _confirmed(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Within every group, links whose full sets reach the similarity."""
        for table in whole_groups(batches, "key", 2_000):
            keys, ids = table.column("key").to_numpy(), table.column("rep").to_numpy()
            sets = [s for _, _, data, offsets in text_blocks(table.column("text"))
                    for s in shingle_sets(data, offsets, width)]
            symbols = signatures(sets)
            links = []
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            for start, end in zip(starts, np.append(starts[1:], len(keys))):
                forest, sizes = Forest(end - start), np.array([len(s) for s in sets[start:end]])
                for left, right, differ in _close(symbols[start:end]):
                    fits = 100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right])
                    order = np.argsort(differ[fits], kind="stable")
                    for a, b in zip(left[fits][order].tolist(), right[fits][order].tolist()):
                        if forest.find(a) == forest.find(b):
                            continue
                        both = np.sort(np.concatenate([sets[start + a], sets[start + b]]))
                        shared = int((both[1:] == both[:-1]).sum())
                        if 100 * shared >= percent * (len(both) - shared):
                            forest.join(a, b)
                            links.append((ids[start + a], ids[start + b]))
            links = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])
    return run


def in_block_pairs(rows: DataFrame, key: str, member: str, size: str, limit: int) -> DataFrame:
    """Add ``block_key``: rows of a group of ``size`` over ``limit`` go to every pair of its blocks.

    Any two rows of a group meet under some block key, and no block key holds
    more than about twice ``limit``.
    """
    blocks = F.ceil(F.col(size) / limit).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(0))))
    return (rows.withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_other", other)
            .withColumn("block_key", F.when(F.col("_blocks") <= 1, F.xxhash64(key)).otherwise(
                F.xxhash64(F.col(key), F.least("_own", "_other"), F.greatest("_own", "_other"))))
            .drop("_blocks", "_own", "_other"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bucket_rows: int = 4_000,
                    group_shingles: int = 2_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document of ``docs`` (doc_id, text, ...).

    Documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of
    distinct ``width``-word shingles; ``component_id`` is the smallest doc_id
    reachable over links.  A null or wordless text has no shingles and stands alone;
    other columns are ignored.  Rows with equal doc_id count as one document.
    """
    texts = docs.select("doc_id", "text")
    features = stored(texts.mapInArrow(
        _features(width), "doc_id long, n_shingles long, set_sum long, set_xor long, signature binary"), "features")
    sets = ["set_sum", "set_xor", "n_shingles"]
    reps = features.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("rep"))
    signed = stored(features.join(reps.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                    .select(F.col("doc_id").alias("rep"), "signature", "n_shingles").dropDuplicates(["rep"]), "signed")

    posted = signed.select("rep", "signature").mapInArrow(_posted, "key long, rep long")
    shared = stored(posted.withColumn("count", F.count("*").over(Window.partitionBy("key"))).where("count > 1"),
                    "shared-keys")
    buckets = (in_block_pairs(shared, "key", "rep", "count", bucket_rows).select(F.col("block_key").alias("key"), "rep")
               .join(signed, "rep").select("key", "rep", "signature"))
    candidates = connected_components(buckets.repartition("key").sortWithinPartitions("key")
                                      .mapInArrow(_bucket_links, "a long, b long"))

    members = stored(candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
                     .withColumnRenamed("node", "rep").join(signed.select("rep", "n_shingles"), "rep"), "candidates")
    groups = members.join(members.groupBy("component").agg(F.sum("n_shingles").alias("size")), "component")
    # Candidates grow with the corpus, so they are merged with the texts and never broadcast.
    grouped = (in_block_pairs(groups, "component", "rep", "size", group_shingles)
               .select(F.col("block_key").alias("key"), "rep").hint("merge")
               .join(texts.withColumnRenamed("doc_id", "rep"), "rep").select("key", "rep", "text"))
    links = connected_components(grouped.repartition("key").sortWithinPartitions("key")
                                 .mapInArrow(_confirmed(width, percent), "a long, b long"))

    classes = (reps.join(links.withColumnRenamed("node", "rep"), "rep", "left")
               .select(*sets, F.coalesce("component", "rep").alias("component_id")))
    # Dealt anew before the join, so that a large group of exact copies need not stay in one task.
    return (features.join(classes.hint("rebalance"), sets, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
