"""Helpers shared by the corpus operators: stored tables, whole groups, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage, so that a lost executor never repeats the work before it,
    and lets several later steps share one computation.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables that never split a key.

    Each table holds at least ``rows`` rows, or what is left; only the last,
    possibly unfinished, key is carried over.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int((keys != keys[-1]).nonzero()[0][-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); component is the smallest node.

    Alternates the large-star and small-star steps until the edges stop
    changing.  Each step reduces by key before it joins, and the number of edges
    never grows.  Nodes without an edge to another node are not returned.

    The reduced sides are dealt anew before they join: otherwise the join would run where the
    rows were reduced, and all edges of a large component's centre would have to stay in one task.
    """
    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(), "edges")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(lowest.hint("rebalance"), "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(nearest.hint("rebalance"), "u").where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(nearest.select("u", F.col("m").alias("v"))).distinct())
        current = stored(small, "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
