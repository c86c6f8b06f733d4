"""Mixing sources to target weights by temperature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.shared import stored


def _entropy(exponent: float) -> Column:
    """Entropy in nats of weights proportional to ``share ** exponent``."""
    power = F.pow("share", F.lit(exponent))
    return F.log(F.sum(power)) - F.sum(power * F.lit(exponent) * F.log("share")) / F.sum(power)


def _repetitions(exponent: float) -> Column:
    """Passes over the most repeated source when every source is read at least once."""
    passes = F.pow("share", F.lit(exponent - 1.0))
    return F.max(passes) / F.min(passes)


def mixing_exponent(shares: DataFrame, entropy: float | None = None, repetitions: float | None = None,
                    passes: int = 5) -> float:
    """The exponent between 0 and 1 that meets the target, by repeated bisection.

    The largest whose weights have at least ``entropy`` nats, or else the smallest that repeats no
    source more than ``repetitions`` times.  Both measures fall as the exponent grows.
    Each pass over ``shares`` (share) halves the interval four times.
    """
    low, high = 0.0, 1.0
    for _ in range(passes):
        points = [low + (high - low) * k / 16 for k in range(17)]
        measure = _entropy if entropy is not None else _repetitions
        values = shares.agg(*(measure(p).alias(f"v{k}") for k, p in enumerate(points))).first()
        if values[0] is None:
            return 1.0
        if entropy is not None:
            above = sum(v >= entropy for v in values)
        else:
            above = sum(v > repetitions + 1e-9 for v in values)
        at = min(max(above - 1, 0), 15)
        low, high = points[at], points[at + 1]
    return low if entropy is not None else high


def mix_sources(docs: DataFrame, entropy: float | None = None, repetitions: float = 4.0, budget: int | None = None,
                block_rows: int = 10_000, seed: int = 0, tokens: str | None = None) -> DataFrame:
    """Choose how often each document of ``docs`` (doc_id, text, source, ...) is read.

    Sources get weights proportional to their word counts raised to the exponent of
    ``mixing_exponent``, and words in proportion to the weights: ``budget`` in total,
    by default the least that reads every document once.  A source is read in whole passes, and a last part
    of a pass.  Each pass deals the documents into blocks by hash and permutes every block; the last
    part takes the first documents of each block, up to the block's share of
    the remaining words.  Returns one row for each reading: doc_id, source, n_words,
    pass, block, position.  A null source is a source of its own.  Documents of a source without words
    are read once.

    ``tokens`` names a column of token counts, as ``token_counts`` returns them, to use in place
    of words, also as n_words.  Languages written without spaces need it: their texts have hardly any words.
    """
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    amount = words if tokens is None else F.coalesce(F.col(tokens), F.lit(0))
    counted = stored(docs.select("doc_id", "source", amount.cast("long").alias("n_words")), "word-counts")
    totals = stored(counted.groupBy("source").agg(F.sum("n_words").alias("words"), F.count("*").alias("rows")), "totals")
    whole = totals.agg(F.sum("words")).first()[0] or 0
    shares = totals.where("words > 0").withColumn("share", F.col("words") / F.lit(float(whole or 1)))
    exponent = mixing_exponent(shares, entropy, None if entropy is not None else repetitions)
    weight = F.pow("share", F.lit(exponent))
    scale = shares.agg(F.sum(weight), F.max(F.col("words") / weight)).first()
    per_weight = budget / scale[0] if budget is not None and scale[0] else scale[1] or 0.0
    plan = (totals.join(shares.select(F.col("source").alias("_source"), "share"),
                        F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("source").alias("_source"), F.ceil(F.col("rows") / block_rows).alias("blocks"),
                    # Rounded, so that a source read exactly once does not lose a document to the last digit.
                    F.coalesce(F.round(weight * per_weight / F.col("words"), 6), F.lit(1.0)).alias("passes")))
    readings = (counted.join(plan, F.col("source").eqNullSafe(F.col("_source")))
                .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int"))))
                .withColumn("block", F.pmod(F.xxhash64("doc_id", "pass", F.lit(seed)), "blocks"))
                .withColumn("order", F.xxhash64("doc_id", "pass", F.lit(seed + 1))))
    block = Window.partitionBy("source", "pass", "block")
    placed = (readings.withColumn("position", F.row_number().over(block.orderBy("order", "doc_id")))
              .withColumn("before", F.sum("n_words").over(
                  block.orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("all", F.sum("n_words").over(block)))
    part = F.col("passes") - F.col("pass")
    reached = F.coalesce("before", F.lit(0)) + F.col("n_words") / 2
    return (placed.where((part >= 1) | (reached <= part * F.col("all")))
            .select("doc_id", "source", "n_words", "pass", "block", "position"))
