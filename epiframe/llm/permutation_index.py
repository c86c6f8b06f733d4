"""Nearest neighbours through a permutation index.

Every vector is described by the order of its nearest pivots and posted in their
inverted files.  Its very nearest pivot also decides which shard holds it, so that a query
is sent only to the shards of the pivots nearest to itself.  There the inverted files of the
query's pivots add up to the footrule distance between the two orders, and the
vectors within a limit are ranked again by their true inner products.

How many pivots' shards a query reads, and up to which distance vectors are ranked again, is
measured: for a sample of queries, the true neighbours are found by comparing all vectors, and
both limits are set where they miss few of these.  Clustered vectors need few shards;
evenly spread ones have no near part of the table, and a query then reads most of it.

The largest inner product is not the smallest angle when lengths differ.  So vectors get one more
component that brings all to the same length, and queries a zero there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.shared import stored

MATCH = "query_id long, vec_id long, score double"


def levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled by ``longest``, with a component more that makes all lengths one."""
    scaled = vectors.astype(np.float64) / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(0.0, 1.0 - (scaled * scaled).sum(axis=1)))])


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The ``prefix`` nearest pivots of each vector, nearest first; vectors may lack the last component."""
    rows = max(1, 4_000_000 // len(pivots))
    towards = pivots[:, :vectors.shape[1]].T
    return np.concatenate([np.argsort(-(vectors[k:k + rows] @ towards), axis=1, kind="stable")[:, :prefix]
                           for k in range(0, max(1, len(vectors)), rows)])


class InvertedFiles:
    """For every pivot, the vectors that have it among their nearest, and at which place."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.size, self.prefix = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.rows, self.places = by_pivot // self.prefix, (by_pivot % self.prefix).astype(np.int32)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of every vector's order from ``order``; a pivot missing in one stands at its end."""
        distance = np.full(self.size, self.prefix * (self.prefix + 1), np.int32)
        for place, pivot in enumerate(order.tolist()):
            file = slice(self.starts[pivot], self.starts[pivot + 1])
            there = self.places[file]
            distance[self.rows[file]] += np.abs(there - place) - (self.prefix - there) - (self.prefix - place)
        return distance


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                 longest: float, prefix: int, k: int, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, vector ids, inner products) of each query's best ``k`` in one shard, itself left out.

    Ranks the vectors within the footrule distance ``limit`` again, and at least the k + 1 nearest.
    Equal vectors share one entry of the index, with their k + 1 smallest ids.
    """
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1)))
    copies = np.diff(np.append(first, len(ids)))
    distinct = vectors[first]
    files = InvertedFiles(pivot_orders(levelled(distinct, longest), pivots, prefix), len(pivots))
    least = min(k, len(distinct) - 1)
    for query_id, query, own in zip(query_ids, queries, pivot_orders(queries.astype(np.float64), pivots, prefix)):
        footrule = files.footrule(own)
        near = np.flatnonzero(footrule <= max(limit, np.partition(footrule, least)[least]))
        scores = (distinct[near].astype(np.float64) * query.astype(np.float64)).sum(axis=1)
        best = np.argsort(-scores, kind="stable")[:k + 1]
        best = np.flatnonzero(scores >= scores[best[-1]])
        held = [ids[first[n]:first[n] + min(copies[n], k + 1)] for n in near[best]]
        found, score = np.concatenate(held), np.repeat(scores[best], [len(h) for h in held])
        found, score = found[found != query_id], score[found != query_id]
        top = np.lexsort((found, -score))[:k]
        yield np.full(len(top), query_id), found[top], score[top]


def _measured(trial_ids: np.ndarray, trials: np.ndarray, pivots: np.ndarray, longest: float, prefix: int, k: int) -> Callable:
    """Of every batch, the nearest vectors of each trial query, with what the index needs to find them."""
    ranks = np.argsort(pivot_orders(trials, pivots, len(pivots)), axis=1)
    orders = pivot_orders(trials, pivots, prefix)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, vectors = batch["id"].to_numpy(), np.stack(batch["vector"]).astype(np.float64)
            scores = np.where(ids[:, None] == trial_ids, -np.inf, vectors @ trials.T)
            for q, order in enumerate(orders):
                best = np.argsort(-scores[:, q], kind="stable")[:k]
                best = best[scores[best, q] > -np.inf]
                theirs = pivot_orders(levelled(vectors[best], longest), pivots, prefix)
                yield pd.DataFrame({"query": q, "id": ids[best], "score": scores[best, q],
                                    "files": ranks[q][theirs[:, 0]] + 1,
                                    "distance": InvertedFiles(theirs, len(pivots)).footrule(order)})
    return run


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", prefix: int = 64, missed: float = 0.03, n_trials: int = 128,
                       shard_rows: int = 10_000, block_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of largest inner product for each row that meets ``queries``.

    A query is no candidate of its own; ties go to the smaller id.  Rows without id and vectors that are
    null, zero, of another length than most, or hold null or non-finite parts take no part.  Ids must be
    unique.  Pivots are vectors chosen by hash, about twice the square root of the table's rows.  The
    limits of the search are set so that ``n_trials`` queries, chosen by hash too, miss at most the share
    ``missed`` of their true neighbours.  Tasks compare about ``shard_rows`` vectors with up to ``block_rows`` queries.
    """
    vector = F.col(vector_column)
    sound = (table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
             .where(F.col("id").isNotNull()
                    & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                    & F.exists("vector", lambda x: x != 0)))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usual = (sound.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.max(square).alias("square"))
             .orderBy(F.desc("rows"), "size").first())
    if usual is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows, longest = usual.size, usual.rows, math.sqrt(usual.square)
    sound = sound.where(F.size("vector") == size)
    n_pivots = 2 * math.isqrt(rows) + 1
    by_hash = lambda df, n: df.orderBy(F.xxhash64("id"), "id").limit(n).select("id", "vector").collect()
    sample = np.array(list(dict.fromkeys(tuple(r.vector) for r in by_hash(sound, 2 * n_pivots)))[:n_pivots])
    pivots, trials = levelled(sample, longest), by_hash(sound.where("asks"), n_trials)
    prefix = min(prefix, len(pivots))
    if not trials:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def posted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(pivot=pivot_orders(levelled(np.stack(batch["vector"]), longest), pivots, 1)[:, 0])

    kind = sound.schema["vector"].dataType.simpleString()
    index = stored(sound.mapInPandas(posted, f"id long, vector {kind}, asks boolean, pivot int"), "pivot-index")
    measure = _measured(np.array([r.id for r in trials]), np.array([r.vector for r in trials], np.float64), pivots, longest,
                        prefix, k)
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    reach = (index.select("id", "vector").mapInPandas(measure, "query int, id long, score double, files int, distance int")
             .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
             .agg(*[F.ceil(F.percentile(c, F.lit(1 - missed / 2))).alias(c) for c in ("files", "distance")]).first())
    n_files, limit = reach.files or len(pivots), reach.distance or 0

    # Pivots' vectors lie one after another and are cut into shards of equal size, large files into several.
    held = np.zeros(len(pivots), np.int64)
    for r in index.groupBy("pivot").count().collect():  # one row for each pivot
        held[r.pivot] = r["count"]
    starts = np.cumsum(held) - held
    rows_each = -(-rows // -(-rows // shard_rows))
    places = table.sparkSession.createDataFrame(
        [(p, int(s), int(n)) for p, (s, n) in enumerate(zip(starts, held)) if n], "pivot int, start long, held long")
    shard = F.floor((F.col("start") + F.pmod(F.xxhash64("id"), "held")) / rows_each).cast("int")
    base = index.join(F.broadcast(places), "pivot").select(shard.alias("shard"), "id", "vector")

    def sent(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query with every shard that holds vectors of its nearest pivots."""
        first, last = starts // rows_each, (starts + np.maximum(held, 1) - 1) // rows_each
        for batch in batches:
            if len(batch):
                near = pivot_orders(np.stack(batch["vector"]).astype(np.float64), pivots, n_files)
                shards = [sorted({s for p in own[held[own] > 0] for s in range(first[p], last[p] + 1)}) for own in near]
                yield batch.assign(shard=shards).explode("shard").dropna(subset="shard").astype({"shard": "int32"})

    asked = index.where("asks").select("id", "vector").mapInPandas(sent, f"id long, vector {kind}, shard int")
    asked = stored(asked, "sent-queries")
    blocks = asked.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    asked = asked.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    base = base.join(blocks, "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(key: tuple, near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(near) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search_shard(near["id"].to_numpy(), np.stack(near["vector"]), asking["id"].to_numpy(),
                             np.stack(asking["vector"]), pivots, longest, prefix, k, limit)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    found = (base.select("shard", "block", "id", "vector").groupBy("shard", "block")
             .cogroup(asked.select("shard", "block", "id", "vector").groupBy("shard", "block")).applyInPandas(search, MATCH))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
