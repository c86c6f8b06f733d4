"""A gap-free series of totals that never fall, and the reports that need one.

Cumulative counts have missing days and fall where later reports correct them.
The repair gives every place one row per calendar day from its first day to the
series' last: a missing count takes the latest earlier one, and a count above any
later one of its place is lowered to the smallest of these, so that each place's last
reported value stands.  The work is done on reported rows; days are filled in last, as
copies of the row before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.arith import outcome_ratio
from epiframe.operators.series import PLACE, change

COUNTS = ("confirmed", "deaths", "recovered")
REPAIRED_COLUMNS = [*PLACE, "obs_date", *COUNTS, "new_cases", "new_deaths", "filled", "lowered"]


def repaired_series(current: DataFrame, last_day: Column | None = None) -> DataFrame:
    """One row per place and calendar day, without gaps or falling totals.

    ``current`` holds one row per place and day (see ``current_series``).
    ``last_day`` is the day up to which places are filled, by default the
    latest of ``current``; callers holding the raw reports pass a cheaper scalar.
    Counts before a place's first known one stay NULL.  ``filled`` marks days without
    a report, ``lowered`` days with a reported count that was lowered.
    """
    if last_day is None:
        last_day = current.select(F.max("obs_date")).scalar()
    # A frame that ends at the current row is cheap in either direction, one that begins there is not.
    onward = Window.partitionBy(*PLACE).orderBy("obs_date")
    backward = (Window.partitionBy(*PLACE).orderBy(F.col("obs_date").desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ceilings = current.select(*PLACE, "obs_date", *COUNTS, *[F.min(c).over(backward).alias(f"_least_{c}") for c in COUNTS])
    so_far = onward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lowered = [F.coalesce(F.col(c) > F.col(f"_least_{c}"), F.lit(False)) for c in COUNTS]
    carried = {c: F.last(c, ignorenulls=True).over(so_far) for c in COUNTS}
    repaired = ceilings.select(
        *PLACE, "obs_date", (lowered[0] | lowered[1] | lowered[2]).alias("_lowered"),
        *[F.when(v.isNotNull(), F.least(v, f"_least_{c}")).alias(c) for c, v in carried.items()])
    spans = repaired.select(
        "*", change("confirmed", onward).alias("_new_cases"), change("deaths", onward).alias("_new_deaths"),
        F.coalesce(F.date_sub(F.lead("obs_date").over(onward), 1), last_day).alias("_until"))
    days = spans.select("*", F.explode(F.sequence("obs_date", "_until")).alias("_day"))
    filled = F.col("_day") > F.col("obs_date")

    def daily(count: str, changed: str) -> Column:
        return F.when(~filled, F.col(changed)).when(F.col(count).isNotNull(), F.lit(0).cast("long"))

    return days.select(*PLACE, F.col("_day").alias("obs_date"), *COUNTS,
                       daily("confirmed", "_new_cases").alias("new_cases"),
                       daily("deaths", "_new_deaths").alias("new_deaths"),
                       filled.alias("filled"), (~filled & F.col("_lowered")).alias("lowered"))


def country_days(repaired: DataFrame) -> DataFrame:
    """Repaired counts summed over each country's places, NULL counting as 0; one row per calendar day."""
    return repaired.groupBy("country_region", "obs_date").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in COUNTS])


def situation_report(days: DataFrame, populations: DataFrame) -> DataFrame:
    """Seven-day figures per country and day of ``days`` (see ``country_days``).

    ``populations`` is a table with country_region and population; without a
    positive population the incidence is NULL.  The reproduction number compares the
    seven-day cases with those four days earlier.  Windows span one country's calendar days.
    """
    people = (populations.where("population > 0").groupBy("country_region")
              .agg(F.max("population").alias("_people")))
    w = Window.partitionBy("country_region").orderBy("obs_date")
    hundredth = F.min(F.when(F.col("confirmed") >= 100, F.col("obs_date"))).over(w)
    week = days.select("country_region", "obs_date", "confirmed", "deaths",
                       *[(F.col(c) - F.lag(c, 7, 0).over(w)).alias(name)
                         for c, name in (("confirmed", "cases_7d"), ("deaths", "deaths_7d"))],
                       F.datediff("obs_date", hundredth).alias("days_since_100"))
    earlier = F.lag("cases_7d", 4).over(w)
    with_ratio = week.withColumn("reproduction_number", F.when(earlier != 0, F.col("cases_7d") / earlier))
    return with_ratio.join(people, "country_region", "left").select(
        "country_region", "obs_date", "confirmed", "deaths", "cases_7d", "deaths_7d",
        (F.col("cases_7d") * 100_000 / F.col("_people")).alias("incidence_7d_per_100k"), "reproduction_number",
        "days_since_100", "_people")


def high_incidence_periods(report: DataFrame, threshold: int = 50) -> DataFrame:
    """Unbroken runs of days above ``threshold`` seven-day cases per 100,000 people.

    ``report`` comes from ``situation_report``.  Within a run the day less its
    rank among high days is constant, which groups the run without comparing rows.
    """
    country = Window.partitionBy("country_region")
    w = country.orderBy("obs_date")
    known = report.select("*", F.lag("confirmed", 1, 0).over(w).alias("_before"),
                          F.max("obs_date").over(country).alias("_last_day"))
    # Compared as whole numbers: the quotient of doubles could round onto the threshold.
    high = known.where(F.col("cases_7d") * 100_000 > F.col("_people") * threshold)
    runs = high.withColumn("_run", F.date_sub("obs_date", F.row_number().over(w)))
    peak = F.max(F.struct(F.col("incidence_7d_per_100k").alias("value"), (-F.unix_date("obs_date")).alias("day")))
    return runs.groupBy("country_region", "_run").agg(
        F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"), peak.alias("_peak"),
        # Totals never fall, so these are the ones at the run's ends.
        (F.max("confirmed") - F.min("_before")).alias("new_cases"), F.first("_last_day").alias("_last_day"),
    ).select("country_region", "start_date", "end_date", "n_days", F.col("_peak.value").alias("peak_incidence"),
             F.date_from_unix_date(-F.col("_peak.day")).alias("peak_date"), "new_cases",
             (F.col("end_date") == F.col("_last_day")).alias("ongoing"))


def main_regions(current: DataFrame) -> DataFrame:
    """Each country's most frequent region among its rows; of equal ones the first in code-point order."""
    counted = current.where("who_region is not null").groupBy("country_region", "who_region").count()
    return counted.groupBy("country_region").agg(
        F.min_by("who_region", F.struct(-F.col("count"), "who_region")).alias("who_region"))


def region_daily_report(days: DataFrame, regions: DataFrame, first_day: Column | None = None) -> DataFrame:
    """Counts, daily changes and fatality per region and for the world, per calendar day.

    ``days`` comes from ``country_days`` and ``regions`` from ``main_regions``; countries
    without a region form one of their own (NULL).  One aggregate serves both levels.
    ``first_day`` is the series' first day, by default the earliest of ``days``, which works
    these out a second time; callers holding the raw reports pass a cheaper scalar.
    """
    if first_day is None:
        first_day = days.select(F.min("obs_date")).scalar()
    # A plain equality would filter missing names out of the reports behind ``regions``, which then could not share
    # their shuffle with ``days``. A missing name has no region.
    named = regions.select(F.col("country_region").alias("_country"),
                           F.when(F.col("country_region").isNotNull(), F.col("who_region")).alias("who_region"))
    placed = days.join(named, F.col("country_region").eqNullSafe(F.col("_country")), "left")
    sums = placed.groupingSets([["obs_date", "who_region"], ["obs_date"]], "obs_date", "who_region").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.sum((F.col("confirmed") > 0).cast("long")).alias("n_countries"),
        F.when(F.grouping("who_region") == 1, "world").otherwise("region").alias("level"))
    # One row per day in each level and region.
    w = Window.partitionBy("level", "who_region").orderBy("obs_date")
    changed = sums.withColumn("new_cases", F.when(F.col("obs_date") == first_day, F.lit(0).cast("long"))
                              .otherwise(F.col("confirmed") - F.lag("confirmed", 1, 0).over(w)))
    return changed.select("level", "who_region", "obs_date", "n_countries", *COUNTS, "new_cases",
                          F.avg("new_cases").over(w.rowsBetween(-6, Window.currentRow)).alias("new_cases_7d"),
                          outcome_ratio("deaths", "confirmed").alias("deaths_per_100_cases"))
