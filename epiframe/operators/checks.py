"""Consistency checks that recompute stored figures from their own totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.arith import outcome_ratio

RATIOS = {
    "deaths_per_100_cases": ("deaths", "confirmed"),
    "recovered_per_100_cases": ("recovered", "confirmed"),
    "deaths_per_100_recovered": ("deaths", "recovered"),
}


def differs(recomputed: Column, stored: Column) -> Column:
    """True unless both are equal or both NULL."""
    return ~recomputed.eqNullSafe(stored)


def snapshot_ratio_check(cases: DataFrame) -> DataFrame:
    """Recompute the case snapshot's active count, ratios and weekly change."""
    recomputed = {
        "active": F.col("confirmed") - F.col("deaths") - F.col("recovered"),
        **{name: outcome_ratio(num, den) for name, (num, den) in RATIOS.items()},
        "week_change": F.col("confirmed") - F.col("confirmed_last_week"),
    }
    mismatches = sum((differs(expr, F.col(name)).cast("int") for name, expr in recomputed.items()),
                     F.lit(0))
    out = cases.select("country_region",
                       *[expr.alias(name) for name, expr in recomputed.items()],
                       mismatches.cast("int").alias("n_mismatch"))
    return out.withColumn("ok", F.col("n_mismatch") == 0)


def world_daily_check(world: DataFrame) -> DataFrame:
    """Check the world table's daily changes, active count and ratios.

    The table holds one row per calendar day, so a single ordered window over
    it is bounded by the length of the calendar, not by the data volume.
    """
    w = Window.orderBy("obs_date")

    def step(c: str) -> Column:
        return F.coalesce(F.col(c) - F.lag(c).over(w), F.lit(0))

    ratios_ok = None
    for name, (num, den) in RATIOS.items():
        eq = outcome_ratio(num, den).eqNullSafe(F.col(name))
        ratios_ok = eq if ratios_ok is None else (ratios_ok & eq)
    return world.select(
        "obs_date",
        step("confirmed").cast("long").alias("conf_change"),
        (F.col("new_cases") - step("confirmed")).cast("long").alias("new_cases_gap"),
        (F.col("new_deaths") == step("deaths")).alias("new_deaths_ok"),
        (F.col("new_recovered") == step("recovered")).alias("new_recovered_ok"),
        (F.col("active") == F.col("confirmed") - F.col("deaths") - F.col("recovered"))
        .alias("active_ok"),
        ratios_ok.alias("ratios_ok"))
