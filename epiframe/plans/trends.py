"""Trend queries over raw series rows: daily changes, 7-row means, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import conform, metrics, trends
from epiframe.sources.tables import read_table
from epiframe.sql_text import SQL_SERIES


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed series rows of the case reports (one per report)."""
    return conform.conform_series(read_table(spark, data_dir, "case_reports"))


def series_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports as canonical typed series columns, repeats kept."""
    return series(spark, data_dir)


SERIES_CONFORM_SQL = SQL_SERIES


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated rows with daily new cases and 7-row means of cases and deaths."""
    return trends.daily_trends(series(spark, data_dir)).drop("_pos")


_TREND_ORDER_SQL = ("obs_date ASC NULLS LAST, province_state ASC NULLS LAST, "
                    "confirmed ASC NULLS LAST, deaths ASC NULLS LAST, "
                    "ingested_at ASC NULLS LAST, recovered ASC NULLS LAST, "
                    "active ASC NULLS LAST, who_region ASC NULLS LAST, lat ASC NULLS LAST, "
                    "long ASC NULLS LAST")

DAILY_TRENDS_SQL = f"""
WITH c AS (
  SELECT *, confirmed - lag(confirmed) OVER w AS new_cases,
         deaths - lag(deaths) OVER w AS dchg,
         row_number() OVER w AS pos
  FROM (SELECT * EXCLUDE (new_cases) FROM ({SQL_SERIES}) s0) s WHERE obs_date IS NOT NULL
  WINDOW w AS (PARTITION BY country_region ORDER BY {_TREND_ORDER_SQL}))
SELECT obs_date, country_region, province_state, confirmed, deaths, new_cases,
       avg(new_cases) OVER f AS new_cases_7d, avg(dchg) OVER f AS deaths_7d
FROM c
WINDOW f AS (PARTITION BY country_region ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def enriched_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series row with daily new cases and deaths and their 7-row means."""
    return trends.enriched_series(series(spark, data_dir))


ENRICHED_SERIES_SQL = f"""
WITH c AS (
  SELECT *, confirmed - lag(confirmed) OVER w AS nc, deaths - lag(deaths) OVER w AS nd,
         row_number() OVER w AS pos
  FROM ({SQL_SERIES}) s
  WINDOW w AS (PARTITION BY country_region ORDER BY {_TREND_ORDER_SQL}))
SELECT obs_date, country_region, province_state, confirmed, deaths, recovered, active,
       who_region, lat, long, ingested_at, nc AS new_cases, avg(nc) OVER f AS new_cases_7d,
       nd AS new_deaths, avg(nd) OVER f AS new_deaths_7d
FROM c
WINDOW f AS (PARTITION BY country_region ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def province_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated series rows with daily new cases and 7-row means per province."""
    rows = trends.daily_trends(series(spark, data_dir), split="large", keys=("country_region", "province_state"))
    return rows.drop("_pos")


PROVINCE_DAILY_TRENDS_SQL = f"""
WITH c AS (
  SELECT obs_date, country_region, province_state, confirmed, deaths, row_number() OVER w AS pos,
         confirmed - lag(confirmed) OVER w AS nc, deaths - lag(deaths) OVER w AS nd
  FROM ({SQL_SERIES}) s WHERE obs_date IS NOT NULL
  WINDOW w AS (PARTITION BY country_region, province_state
               ORDER BY obs_date, confirmed NULLS LAST, deaths NULLS LAST))
SELECT obs_date, country_region, province_state, confirmed, deaths, nc AS new_cases,
       avg(nc) OVER f AS new_cases_7d, avg(nd) OVER f AS deaths_7d
FROM c
WINDOW f AS (PARTITION BY country_region, province_state ORDER BY pos
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def country_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: last date, peak confirmed and last available 7-row mean."""
    return trends.trend_summary(trends.daily_trends(series(spark, data_dir)))


COUNTRY_TREND_SUMMARY_SQL = f"""
WITH c AS (
  SELECT *, confirmed - lag(confirmed) OVER w AS new_cases, row_number() OVER w AS pos
  FROM (SELECT * EXCLUDE (new_cases) FROM ({SQL_SERIES}) s0) s WHERE obs_date IS NOT NULL
  WINDOW w AS (PARTITION BY country_region ORDER BY {_TREND_ORDER_SQL})),
m AS (
  SELECT *, avg(new_cases) OVER (PARTITION BY country_region ORDER BY pos
                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7
  FROM c)
SELECT country_region, max(obs_date) AS latest_date, max(confirmed) AS latest_confirmed,
       arg_max(m7, pos) FILTER (WHERE m7 IS NOT NULL) AS latest_new_cases_7d
FROM m GROUP BY country_region"""


def _semi(df: DataFrame, keys: DataFrame) -> DataFrame:
    # ``keys`` comes from a top-k limit, so its size is bounded by k.
    return df.join(F.broadcast(keys), "country_region", "left_semi")


def trends_of_series_leaders(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Daily-trend rows of the ``k`` countries with the highest confirmed peak.

    Whole countries are selected before the windows run, which is exact
    because every window is partitioned by country.
    """
    s = series(spark, data_dir)
    dated = s.where(F.col("obs_date").isNotNull())
    leaders = trends.peak_leaders(dated, k)
    rows = trends.daily_trends(_semi(s, leaders))
    return rows.select("obs_date", "country_region", "new_cases_7d")


TRENDS_OF_SERIES_LEADERS_SQL = f"""
WITH d AS ({DAILY_TRENDS_SQL}),
l AS (SELECT country_region FROM d WHERE confirmed IS NOT NULL GROUP BY country_region
      ORDER BY max(confirmed) DESC, country_region LIMIT 6)
SELECT obs_date, country_region, new_cases_7d FROM d
WHERE country_region IN (SELECT country_region FROM l)"""


def snapshot_leaders(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The ``k`` countries with the highest merged confirmed count."""
    m = metrics.country_metrics(read_table(spark, data_dir, "population_snapshot"),
                                read_table(spark, data_dir, "case_snapshot"),
                                read_table(spark, data_dir, "case_reports"))
    return (m.orderBy(F.col("confirmed_final").desc_nulls_last(),
                      F.col("country_region").asc_nulls_first())
            .limit(k).select("country_region"))


def trends_of_snapshot_leaders(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Enriched-series rows of the ``k`` snapshot leaders, dated rows only.

    Names spelled differently in the series match nothing, so fewer than
    ``k`` countries may appear.
    """
    s = series(spark, data_dir)
    rows = trends.enriched_series(_semi(s, snapshot_leaders(spark, data_dir, k)), whole=s)
    return (rows.where(F.col("obs_date").isNotNull())
            .select("obs_date", "country_region", "new_cases_7d"))


def country_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series country: peak confirmed, peak deaths and last date."""
    return (series(spark, data_dir).groupBy("country_region")
            .agg(F.max("confirmed").alias("max_confirmed"), F.max("deaths").alias("max_deaths"),
                 F.max("obs_date").alias("last_date")))


COUNTRY_PEAKS_SQL = f"""
SELECT country_region, max(confirmed) AS max_confirmed, max(deaths) AS max_deaths,
       max(obs_date) AS last_date
FROM ({SQL_SERIES}) s GROUP BY country_region"""


def _snapshot_leaders_sql(k: int = 6) -> str:
    from epiframe.plans.snapshots import COUNTRY_METRICS_SQL
    return (f"SELECT country_region FROM ({COUNTRY_METRICS_SQL}) m "
            f"ORDER BY confirmed_final DESC NULLS LAST, country_region LIMIT {k}")


TRENDS_OF_SNAPSHOT_LEADERS_SQL = f"""
SELECT obs_date, country_region, new_cases_7d FROM ({ENRICHED_SERIES_SQL}) e
WHERE obs_date IS NOT NULL AND country_region IN ({_snapshot_leaders_sql()})"""
