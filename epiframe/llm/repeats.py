"""Exact removal of long byte strings that already occur earlier in a corpus.

Every string of ``length`` bytes is keyed by the smallest hash of the short
strings inside it, so equal strings always share a key.  Neighbouring strings
that take their key from one place form a segment, so no string occurs twice in it.  A segment that occurs again as a whole needs only
its digest.  The texts of the remaining, differing segments under one key go into
an enhanced suffix array (sorted suffixes with the common prefix lengths of
neighbours); a stack scan over its common-prefix intervals returns the maximal
repeat groups with all their occurrences.

A short phrase may be common enough to give one key more segments than a task can
hold.  Their suffixes are grouped by the hash of their first ``length`` bytes instead:
these groups are the tree's intervals at that depth, and only the earliest
suffix of each must be known to find all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.bytescan import Spans, text_blocks
from epiframe.llm.shared import stored, whole_groups

SHORT = 40
SEGMENT = "spread long, key long, digest long, doc_id long, start long, n long"


def _repeated(*columns: np.ndarray) -> np.ndarray:
    """Rows of sorted (key, digest, doc_id, start) whose key and digest stand at an earlier place.

    A row that is listed twice is one place, not a repeat.
    """
    key, digest, doc_id, start = columns
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (digest[1:] != digest[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return (doc_id != doc_id[first]) | (start != start[first])


def _segments(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments of every text; a segment equal to an earlier one of its block has digest null."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, offsets in text_blocks(batch.column(1)):
                if len(data) < length:
                    continue
                spans = Spans(data)
                at = np.arange(len(data) - SHORT + 1)
                low, spot, covered = spans.hash(at, at + SHORT), at.astype(np.int32), 1
                window = length - SHORT + 1
                while covered < window:  # the last smallest hash of every window, and its place
                    step = min(covered, window - covered)
                    later = low[step:] <= low[:-step]
                    low, spot = (np.where(later, x[step:], x[:-step]) for x in (low, spot))
                    covered += step
                at = np.arange(len(low))
                doc = np.searchsorted(offsets, at, "right") - 1
                inside = at + length <= offsets[doc + 1]
                new = np.ones(len(at), bool)
                new[1:] = (spot[1:] != spot[:-1]) | (doc[1:] != doc[:-1])
                starts = np.flatnonzero(new & inside)
                ends = np.minimum(np.append(starts[1:], len(at)), offsets[doc[starts] + 1] - length + 1)
                key = low[starts].view(np.int64)
                digest = spans.hash(starts, ends + length - 1).view(np.int64)
                doc_id, start = ids[row + doc[starts]], starts - offsets[doc[starts]]
                order = np.lexsort((start, doc_id, digest, key))
                again = np.empty(len(order), bool)
                again[order] = _repeated(key[order], digest[order], doc_id[order], start[order])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(again, doc_id * 1_000_003 + start, key)), pa.array(key), pa.array(digest, mask=again),
                    pa.array(doc_id), pa.array(start), pa.array(ends - starts)],
                    names=["spread", "key", "digest", "doc_id", "start", "n"])
    return run


def _compare_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments found before (repeated), and the first of each digest where a key has several."""
    for table in whole_groups(batches, "spread", 200_000):
        known = table.column("digest").is_null().to_numpy()
        key, digest, doc_id, start, n = (table.column(c).fill_null(0).to_numpy()
                                         for c in ("key", "digest", "doc_id", "start", "n"))
        order = np.lexsort((start, doc_id, digest, key, known))
        key, digest, doc_id, start, n, known = (x[order] for x in (key, digest, doc_id, start, n, known))
        new_key = np.append(True, (key[1:] != key[:-1]) | (known[1:] != known[:-1]))
        first = np.append(True, digest[1:] != digest[:-1]) | new_key
        group = np.cumsum(new_key) - 1
        several = np.bincount(group, first)[group] > 1
        repeated = known | _repeated(group, digest, doc_id, start)
        keep = repeated | several
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (key, doc_id, start, n, repeated)],
                                         names=["key", "doc_id", "start", "n", "repeated"])


def repeat_groups(texts: list[bytes], starts: list[int], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``length`` bytes among ``texts``, each with all occurrences.

    Suffixes begin at the first ``starts[i]`` bytes of text i.  Yields (bytes, [(text,
    offset), ...]).  An interval of the common-prefix tree is left out when one and
    the same byte stands before all of its occurrences, since the longer repeat
    that begins there covers it.
    """
    if not texts:
        return
    longest = max(map(len, texts))
    data = np.frombuffer(b"".join(texts) + bytes(longest), np.uint8)
    sizes, counts = np.array([len(t) for t in texts]), np.array(starts)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at, left = begins[owner] + offset, sizes[owner] - offset
    suffixes = np.lib.stride_tricks.sliding_window_view(data, longest)[at]
    suffixes[np.arange(longest) >= left[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{longest}").ravel(), kind="stable")
    suffixes, owner, offset, left = suffixes[order], owner[order], offset[order], left[order]
    before = np.where(offset > 0, data[at[order] - 1].astype(np.int64), -1 - np.arange(len(order)))
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), longest)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    diverse = np.cumsum(np.append(0, before[1:] != before[:-1]))
    long = np.flatnonzero(common >= length)
    for run in np.split(long, np.flatnonzero(np.diff(long) > 1) + 1) if len(long) else []:
        stack: list[tuple[int, int]] = []
        for i, depth in zip([*run.tolist(), int(run[-1]) + 1], [*common[run].tolist(), 0]):
            low = i
            while stack and stack[-1][1] > depth:
                low, size = stack.pop()
                if diverse[i] > diverse[low]:
                    yield size, list(zip(owner[low:i + 1].tolist(), offset[low:i + 1].tolist()))
            if depth and (not stack or stack[-1][1] < depth):
                stack.append((low, depth))


def _compare_suffixes(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of differing segments that occur earlier in another segment."""
        for table in whole_groups(batches, "key", 4_000):
            doc_id, start = (table.column(c).to_pylist() for c in ("doc_id", "start"))
            found = {}
            for size, places in repeat_groups(table.column("piece").to_pylist(), table.column("n").to_pylist(), length):
                spots = [(doc_id[i], start[i] + offset) for i, offset in places]
                earliest = min(spots)
                found.update((spot, max(size, found.get(spot, 0))) for spot in spots if spot != earliest)
            rows: list[list[int]] = []
            for (doc, begin), size in sorted(found.items()):
                if rows and rows[-1][0] == doc and begin <= rows[-1][2]:
                    rows[-1][2] = max(rows[-1][2], begin + size)
                else:
                    rows.append([doc, begin, begin + size])
            merged = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(merged[:, j]) for j in range(3)], names=["doc_id", "start", "end"])
    return run


def _openings(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash of the first ``length`` bytes of every suffix that begins in a segment."""
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_id, start, n = (batch.column(i).to_numpy() for i in range(3))
            pieces = batch.column(3).to_pylist()
            begins = np.cumsum([0, *map(len, pieces)])[:-1]
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(begins, n) + offset
            opening = Spans(np.frombuffer(b"".join(pieces), np.uint8)).hash(at, at + length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(opening.view(np.int64)), pa.array(np.repeat(doc_id, n)), pa.array(np.repeat(start, n) + offset)],
                names=["opening", "doc_id", "start"])
    return run


def _removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's overlapping spans into maximal runs and keep the bytes between them."""
    for batch in batches:
        rows = []
        for doc_id, text, starts, ends in zip(*(batch.column(i).to_pylist() for i in range(4))):
            text, runs = text or b"", []
            for start, end in sorted(zip(starts or (), ends or ())):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc_id, len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), runs))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(),
                                                        pa.list_(pa.list_(pa.int64()))))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]) if rows else batch.slice(0, 0)


def repeated_spans(docs: DataFrame, length: int = 100, key_segments: int = 20_000) -> DataFrame:
    """(doc_id, start, end): byte spans covered by strings of ``length`` bytes that start earlier.

    Earlier means in a document of smaller doc_id, or before in the same one; spans
    may overlap.  Null and short texts have none.  Rows without a doc_id have no place in the order and
    take no part; a row that is listed twice counts once, and different texts must not share a doc_id.  Keys with
    more than ``key_segments`` differing segments are split by the suffixes' first bytes.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    compared = stored(
        texts.mapInArrow(_segments(length), SEGMENT).repartition("spread").sortWithinPartitions("spread")
        .mapInArrow(_compare_digests, "key long, doc_id long, start long, n long, repeated boolean"), "segments")
    whole = compared.where("repeated").select("doc_id", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    differing = compared.where("not repeated")
    common = stored(differing.groupBy("key").count().where(F.col("count") > key_segments).select("key"), "common-keys")

    def pieces(segments: DataFrame) -> DataFrame:
        return segments.join(texts, "doc_id").select(
            "key", "doc_id", "start", "n", F.expr(f"substring(text, int(start) + 1, int(n) + {length - 1})").alias("piece"))

    parts = (pieces(differing.join(common, "key", "left_anti")).repartition("key").sortWithinPartitions("key")
             .mapInArrow(_compare_suffixes(length), "doc_id long, start long, end long"))
    openings = (pieces(differing.join(common, "key", "left_semi")).select("doc_id", "start", "n", "piece")
                .mapInArrow(_openings(length), "opening long, doc_id long, start long"))
    earliest = (openings.groupBy("opening").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("places"))
                .where("places > 1").select("opening", "first"))
    later = (openings.join(earliest, "opening").where(F.struct("doc_id", "start") != F.col("first"))
             .select("doc_id", "start", (F.col("start") + length).alias("end")))
    return whole.unionByName(parts).unionByName(later)


def remove_repeats(docs: DataFrame, length: int = 100, key_segments: int = 20_000) -> DataFrame:
    """Per document of ``docs`` (doc_id, text, ...), what removing its repeated spans leaves.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining bytes)
    and spans ([start, end] of every maximal removed run).  A null text is empty.
    """
    spans = (repeated_spans(docs, length, key_segments).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(spans, "doc_id", "left")
            .select("doc_id", "text", "starts", "ends")
            .mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                  "spans array<array<long>>"))
