"""Best-fit packing of documents into fixed-length sequences, certified by lower bounds."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.shared import stored
from epiframe.llm.token_cache import piece_cache

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def lower_bound(lengths: np.ndarray, capacity: int) -> float:
    """Sequences that any packing of ``lengths`` needs at least, before rounding up.

    The best of a family of dual feasible functions: for a threshold t, lengths over
    ``capacity - t`` count as a whole sequence, those under t as nothing, and the
    rest as they are.  Bounds of one threshold add up over partitions.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    rows, tokens = np.cumsum(counts[::-1])[::-1], np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    return float(np.max(np.append(0, rows[capacity - t + 1] + (tokens[capacity - t] - tokens[t - 1]) / capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of every length, and the tokens left free in each sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    free: list[int] = []
    spaces = 0  # bit r is set when a sequence with r free tokens exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = spaces >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = waiting[room].pop()
            if not waiting[room]:
                spaces ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = chosen, capacity - room
        free[chosen] = left = room - size
        if left:
            waiting[left].append(chosen)
            spaces |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def _pieces(tokenizer_path: str, capacity: int, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(),
                                   piece_cache(tokenizer_path).encode(batch.column(1).fill_null("").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _pack(capacity: int, last: bool, first_id: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        gap = len(free) - lower_bound(lengths, capacity)
        loose = (free >= capacity // 64) if gap > 0 and not last else np.zeros(len(free), bool)
        group = table.column("pack_group")[0].as_py()
        return (table.append_column("sequence_id", pa.array(((first_id + group) << 24) + sequence))
                .append_column("offset", pa.array(offset)).append_column("open", pa.array(loose[sequence])))
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   group_rows: int = 50_000, rounds: int = 4) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text, ...) in sequences of ``capacity`` tokens.

    A document is its token ids and then ``end_id``; only one that is longer than a
    sequence is cut.  A null text is empty.  Rows that repeat a doc_id are packed once each.  Partitions of about
    ``group_rows`` pieces are packed on their own.  Where one uses more sequences than its
    lower bound, the pieces of its loosely filled sequences meet those of other partitions in the
    next round.
    """
    pool = stored(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_path, capacity, end_id), PIECE), "pieces")
    done, first_id = None, 0
    for turn in range(rounds):
        groups = max(1, -(-pool.count() // group_rows))
        last = groups == 1 or turn == rounds - 1
        placed = stored(
            pool.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)))
            .groupBy("pack_group").applyInArrow(
                _pack(capacity, last, first_id),
                f"{PIECE}, pack_group long, sequence_id long, offset long, open boolean"), "packed")
        closed = placed.where("not open").drop("pack_group", "open")
        done = closed if done is None else done.unionByName(closed)
        if last:
            break
        pool, first_id = placed.where("open").select("doc_id", "piece", "start", "length", "ids_crc32"), first_id + groups
    return done
