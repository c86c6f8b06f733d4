"""Daily counts that break with their place's own course."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.series import PLACE


def _median(ordered: Column) -> Column:
    """Median of a sorted array that is not empty; the mean of the middle two where their number is even."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once a row; a plain one would be computed anew wherever later steps use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def unusual_counts(changes: DataFrame, days: int = 14, least_neighbours: int = 14, limit: float = 10.0) -> DataFrame:
    """Rows of ``changes`` (see ``place_daily_changes``) whose new cases lie far from those around them.

    A row is compared with the median of its place's known new cases within ``days`` calendar
    days on either side, in units of their median distance from it (at least 1).  Both medians
    ignore single errors among the neighbours.  Rows with fewer than ``least_neighbours`` are not judged.
    The windows hold at most one row a day.
    """
    order = Window.partitionBy(*PLACE).orderBy(F.unix_date("obs_date"))
    around = F.concat(F.collect_list("new_cases").over(order.rangeBetween(-days, -1)),
                      F.collect_list("new_cases").over(order.rangeBetween(1, days)))
    judged = (changes.select(*PLACE, "obs_date", "confirmed", "new_cases", around.alias("_around"))
              .where((F.size("_around") >= least_neighbours) & F.col("new_cases").isNotNull()))
    ordered = _with_once(judged, "_ordered", F.sort_array("_around")).drop("_around")
    usual = _with_once(ordered, "usual_new_cases", _median(F.col("_ordered")))
    distances = F.transform("_ordered", lambda x: F.abs(x - F.col("usual_new_cases")))
    spread = _with_once(usual, "_distances", F.sort_array(distances)).drop("_ordered")
    scored = spread.withColumn("usual_spread", F.greatest(_median(F.col("_distances")), F.lit(1.0))).withColumn(
        "score", (F.col("new_cases") - F.col("usual_new_cases")) / F.col("usual_spread"))
    return scored.where(F.abs("score") > limit).drop("_distances")
