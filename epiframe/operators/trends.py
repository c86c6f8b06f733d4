"""Daily changes and 7-row means over raw series rows, per country.

Two flavours exist and both are kept:

* ``daily_trends`` drops undated rows and always derives new cases.
* ``enriched_series`` keeps every row (undated ones sort last), keeps all
  conformed columns, and uses a supplied daily column if any row has one.

Rows of a country are ordered by day, then province, confirmed and deaths
(ascending, NULL last); further columns only make the order total.  Provinces
are not separated, as the trend charts define it.  The work is split by
(country, day) with a halo of preceding rows (``epiframe.operators.ordered``),
so a country holding a large share of the rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.ordered import ordered_changes

TREND_ORDER = ["obs_date", "province_state", "confirmed", "deaths", "ingested_at",
               "recovered", "active", "who_region", "lat", "long"]

DAILY_TRENDS_COLUMNS = ["obs_date", "country_region", "province_state", "confirmed", "deaths",
                        "new_cases", "new_cases_7d", "deaths_7d"]

ENRICHED_COLUMNS = ["obs_date", "country_region", "province_state", "confirmed", "deaths",
                    "recovered", "active", "who_region", "lat", "long", "ingested_at",
                    "new_cases", "new_cases_7d", "new_deaths", "new_deaths_7d"]


# Rows of daily_trends that tie on these columns are identical in every
# column the result uses, so the order needs no further tie-breaks.
DAILY_ORDER = ["obs_date", "province_state", "confirmed", "deaths"]


def daily_trends(series: DataFrame, width: int = 7, split: str | None = "day",
                 keys: Sequence[str] = ("country_region",)) -> DataFrame:
    """Dated series rows with new cases and 7-row means of new cases and deaths.

    ``keys`` tell apart the series that are differenced: the country, or the
    country and its province.  ``split`` says how large groups are cut (see
    ``ordered_changes``).  Only the five columns the result uses are
    shuffled and sorted.
    """
    dated = (series.where(F.col("obs_date").isNotNull())
             .select("country_region", *DAILY_ORDER))
    out = ordered_changes(
        dated, keys, [c for c in DAILY_ORDER if c not in keys],
        changes={"new_cases": "confirmed", "_death_change": "deaths"},
        means={"new_cases_7d": "new_cases", "deaths_7d": "_death_change"},
        width=width, split=split, position="_pos")
    return out.select(*DAILY_TRENDS_COLUMNS, "_pos")


def enriched_series(series: DataFrame, width: int = 7, split: str | None = "rows",
                    whole: DataFrame | None = None) -> DataFrame:
    """All series rows with daily new cases and deaths and their 7-row means.

    ``new_cases`` is the supplied daily column when any row of the whole
    table has a value (a one-value scalar subquery decides), else the change
    of confirmed.  Where ``series`` holds only some countries, ``whole`` is the
    table they were taken from.  Undated rows, of which a country may have any
    number, are a bucket of their own when split by day; hence the split by rows.
    """
    supplied = (series if whole is None else whole).select(F.max(F.col("new_cases").isNotNull().cast("int"))).scalar()
    use_given = F.coalesce(supplied, F.lit(0)) == 1
    prepared = series.withColumnRenamed("new_cases", "_given_cases")
    out = ordered_changes(
        prepared, ["country_region"], TREND_ORDER,
        changes={"_derived_cases": "confirmed", "new_deaths": "deaths"},
        between={"new_cases": F.when(use_given, F.col("_given_cases"))
                 .otherwise(F.col("_derived_cases"))},
        means={"new_cases_7d": "new_cases", "new_deaths_7d": "new_deaths"},
        width=width, split=split)
    return out.select(*ENRICHED_COLUMNS)


def trend_summary(trends: DataFrame) -> DataFrame:
    """Per country: last date, peak confirmed, last available 7-row mean."""
    last_mean_at = F.when(F.col("new_cases_7d").isNotNull(), F.col("_pos"))
    return trends.groupBy("country_region").agg(
        F.max("obs_date").alias("latest_date"),
        F.max("confirmed").alias("latest_confirmed"),
        F.max_by("new_cases_7d", last_mean_at).alias("latest_new_cases_7d"))


def peak_leaders(trends: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` countries with the highest non-NULL confirmed peak."""
    peaks = (trends.where(F.col("confirmed").isNotNull()).groupBy("country_region")
             .agg(F.max("confirmed").alias("peak")))
    return (peaks.orderBy(F.col("peak").desc(), F.col("country_region").asc_nulls_first())
            .limit(k).select("country_region"))
