"""How long deaths and recoveries follow cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OUTCOMES = ("deaths", "recovered")


def _correlation(a: str, b: str) -> Column:
    """Pearson's coefficient, NULL where a side is constant; the built-in one divides by zero there."""
    spread = F.stddev_pop(a) * F.stddev_pop(b)
    return F.when(spread > 0, F.covar_pop(a, b) / spread)


def outcome_delays(days: DataFrame, longest: int = 42, least_days: int = 28) -> DataFrame:
    """The delay at which weekly outcomes correlate best with weekly cases, per country and outcome.

    ``days`` holds totals that never fall for every calendar day of a country (see ``repair.country_days``).
    Delays from 0 to ``longest`` days count if they leave ``least_days`` pairs of days and neither side is constant;
    of equally good ones the shortest is taken.  ``plain_pct`` relates the last total to that day's cases,
    ``delayed_pct`` to the cases of ``delay_days`` earlier.
    """
    w = Window.partitionBy("country_region").orderBy("obs_date")
    weeks = days.select("country_region", "obs_date", "confirmed", *OUTCOMES,
                        *[(F.col(c) - F.lag(c, 7, 0).over(w)).alias(f"{c}_7d") for c in ("confirmed", *OUTCOMES)])
    # A day's cases and those of the days before it, latest first: the position is the delay.
    past = F.reverse(F.collect_list(F.struct("confirmed", "confirmed_7d")).over(w.rowsBetween(-longest, Window.currentRow)))
    pairs = weeks.withColumn("_past", past).select("*", F.posexplode("_past").alias("delay", "cases"))
    # As totals never fall, the largest is the one of the last day, or of ``delay`` days before it.
    fits = pairs.groupBy("country_region", "delay").agg(
        F.count(F.lit(1)).alias("n"), F.max("cases.confirmed").alias("confirmed"),
        F.array(*[F.struct(F.lit(c).alias("outcome"), F.max(c).alias("total"),
                           _correlation("cases.confirmed_7d", f"{c}_7d").alias("fit")) for c in OUTCOMES]).alias("outcomes"))
    each = fits.select("country_region", "delay", "n", "confirmed", F.inline("outcomes"))
    fit = F.when(F.col("n") >= least_days, F.col("fit"))
    ranked = each.withColumn("fit", fit).withColumn(
        "_best", F.max("fit").over(Window.partitionBy("country_region", "outcome")))
    chosen = ranked.groupBy("country_region", "outcome").agg(
        F.min(F.when(F.col("fit") >= F.col("_best") - 1e-9, F.struct("delay", "confirmed"))).alias("_at"),
        F.max("total").alias("_total"), F.max("confirmed").alias("_confirmed"))

    def percent(cases: str):
        return F.when(F.col(cases) != 0, F.col("_total") * 100 / F.col(cases))

    return chosen.select("country_region", "outcome", F.col("_at.delay").alias("delay_days"),
                         percent("_confirmed").alias("plain_pct"), percent("_at.confirmed").alias("delayed_pct"))
