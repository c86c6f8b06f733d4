"""Token sequences written in one global random order, as fixed-stride binary shards.

A keyed Feistel network permutes sequence numbers, walking along its cycles until
a number lies below the total.  Slot s stands in shard ``s // shard_slots`` at byte
``(s % shard_slots) * stride``, so a reader can start or resume anywhere.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.bytescan import mix
from epiframe.llm.shared import stored, whole_groups
from epiframe.llm.token_cache import piece_cache

ROUNDS = 4


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each number below ``total``; a bijection for every key."""
    half = np.uint64(max(1, -(-max(total - 1, 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    slots = numbers.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        slots[outside] = (left << half) | right
        outside = slots >= total
    return slots.astype(np.int64)


def _sequences(tokenizer_path: str, length: int, end_id: int):
    names = ["doc_ids", "starts", "lengths", "ids"]
    types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the ids of a task's documents, one after the other, into sequences; only the last may be short."""
        parts, filled, rows = [], 0, []

        def close():
            docs, starts, ids = zip(*parts)
            rows.append((docs, starts, [len(x) // 2 for x in ids], b"".join(ids)))

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(),
                                   piece_cache(tokenizer_path).encode(batch.column(1).fill_null("").to_pylist())):
                ids = np.append(np.frombuffer(ids, "<u4"), end_id).astype("<u2").tobytes()
                at = 0
                while at < len(ids):
                    part = ids[at:at + 2 * (length - filled)]
                    parts.append((doc_id, at // 2, part))
                    at, filled = at + len(part), filled + len(part) // 2
                    if filled == length:
                        close()
                        parts, filled = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)], names=names)
            rows = []
        if parts:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    return run


def _packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows)
    return sink.getvalue().to_pybytes()


def _shard_blocks(key: int, shard_slots: int, held_bytes: int = 2**26):
    def blocks(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        shards = table.column("slot").to_numpy() // shard_slots
        order = np.argsort(shards, kind="stable")
        table = table.take(pa.array(order)).combine_chunks()
        found, starts = np.unique(shards[order], return_index=True)
        sizes = np.diff(starts, append=len(order))
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(
            [_packed(table.slice(a, n)) for a, n in zip(starts.tolist(), sizes.tolist())], pa.binary())], names=["shard", "block"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each sequence its slot, and pack those of one shard together: ids compress far better in blocks than alone."""
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                slots = permuted(batch.column(0).to_numpy(), batch.column(1)[0].as_py(), key)
                held.append(pa.RecordBatch.from_arrays([pa.array(slots), *batch.columns[2:]],
                                                       names=["slot", *batch.schema.names[2:]]))
                size += batch.nbytes
            if size >= held_bytes:
                yield blocks(held)
                held, size = [], 0
        if held:
            yield blocks(held)
    return run


def _write_shards(folder: str, stride: int, shard_slots: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each shard under a name of its own, then move it into place: a repeated task is harmless."""
        system, root = fs.FileSystem.from_uri(folder)
        for table in whole_groups(batches, "shard", 1):
            shards = table.column("shard").to_numpy()
            for shard in np.unique(shards).tolist():
                packed = table.column("block").filter(pa.array(shards == shard))
                part = pa.concat_tables(pa.ipc.open_stream(b.as_buffer()).read_all() for b in packed).sort_by("slot")
                data = b"".join(x.ljust(stride, b"\0") for x in part.column("ids").to_pylist())
                name = f"shard-{shard:08d}.bin"
                draft = posixpath.join(root, f".{name}-{uuid.uuid4().hex}")
                with system.open_output_stream(draft) as out:
                    out.write(data)
                system.move(draft, posixpath.join(root, name))
                added = {"shard": np.full(len(part), shard), "byte_offset": part.column("slot").to_numpy() % shard_slots * stride,
                         "ids_crc32": [zlib.crc32(x) for x in part.column("ids").to_pylist()]}
                part = part.drop(["ids"])
                for name, values in added.items():
                    part = part.append_column(name, pa.array(values, pa.int64()))
                yield from part.to_batches()
    return run


PARTS = "doc_ids array<long>, starts array<long>, lengths array<int>"


def write_training_order(docs: DataFrame, tokenizer_path: str, folder: str, key: int = 0, length: int = 256,
                         end_id: int = 1, shard_slots: int = 16_384) -> DataFrame:
    """Write every document of ``docs`` (doc_id, text, ...) to shards in ``folder``, and return the index.

    Documents follow each other, each ended by ``end_id``, in sequences of ``length`` unsigned 16-bit ids.
    Only each task's last sequence may be shorter; it is filled up with zero bytes.  A null text is empty.
    ``folder`` is a URI that all executors reach.

    The index has a row for every sequence: its slot, shard and byte_offset, ids_crc32 (without the filling),
    and the parts of documents in it: their doc_ids, starts (ids of the document before the part) and lengths.
    The shards are complete when this function returns.
    """
    if piece_cache(tokenizer_path).tokenizer.get_vocab_size() > 2**16:
        raise ValueError("ids of more than 65,536 tokens do not fit 16 bits")
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root)
    sequences = stored(docs.select("doc_id", "text").mapInArrow(_sequences(tokenizer_path, length, end_id),
                                                                f"{PARTS}, ids binary")
                       .withColumn("row", F.monotonically_increasing_id()), "sequences")
    # A row's number is its place in its partition after all rows of the partitions before.
    part = F.shiftright("row", 33)
    sizes = sequences.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"),
                          F.sum("rows").over(Window.partitionBy()).alias("total"))
    # One row for each partition of the stored table, so it is small enough to broadcast.
    numbered = (sequences.withColumn("part", part).join(F.broadcast(before), "part")
                .select((F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)).alias("number"), "total",
                        "doc_ids", "starts", "lengths", "ids"))
    index = (numbered.mapInArrow(_shard_blocks(key, shard_slots), "shard long, block binary")
             # A shard is a range of slots, so dealing whole shards needs no sample of the rows.
             .repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(_write_shards(folder, 2 * length, shard_slots),
                         f"slot long, {PARTS}, shard long, byte_offset long, ids_crc32 long"))
    return stored(index, "shard-index")
