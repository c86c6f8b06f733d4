"""Queries over the current series: one row per place and day.

The current series resolves repeats and restatements (see
``epiframe.operators.series.current_series``); everything here is built on
it, on its country-day totals, or on carried totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.arith import percent_difference
from epiframe.functions.names import country_key
from epiframe.operators import carry, metrics
from epiframe.operators import series as ops
from epiframe.plans.trends import series
from epiframe.sources.tables import read_table
from epiframe.sql_text import (SQL_CURRENT, SQL_TOTALS, sql_country_key, sql_outcome_ratio,
                               sql_r2)


def current(spark: SparkSession, data_dir: str, up_to: str = "ingested_at") -> DataFrame:
    """The current series of the case reports, with its columns up to ``up_to``."""
    columns = ops.CURRENT_COLUMNS[:ops.CURRENT_COLUMNS.index(up_to) + 1]
    return ops.current_series(series(spark, data_dir), columns=columns)


def counts(spark: SparkSession, data_dir: str, up_to: str = "recovered") -> DataFrame:
    """The current series with its three counts alone; reads only what decides them.

    A query that also uses ``current`` passes the same ``up_to``: both then share one aggregate and its shuffle.
    """
    return current(spark, data_dir, up_to).select(*ops.PLACE, "obs_date", "confirmed", "deaths", "recovered")


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-day totals of the current series."""
    return ops.country_day_totals(counts(spark, data_dir))


def country_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed, deaths and recovered summed over provinces per country and day."""
    return totals(spark, data_dir)


COUNTRY_DAY_TOTALS_SQL = SQL_TOTALS


def active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cases for every current row, beside the reported value."""
    return ops.active_cases(current(spark, data_dir))


ACTIVE_CASES_SQL = f"""
SELECT country_region, province_state, obs_date, confirmed, deaths, recovered,
       confirmed - coalesce(deaths, 0) - recovered AS active, active AS reported_active,
       CASE WHEN confirmed - coalesce(deaths, 0) - recovered IS NOT NULL AND active IS NOT NULL
            THEN confirmed - coalesce(deaths, 0) - recovered = active END AS matches
FROM ({SQL_CURRENT}) c"""


def outcome_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome ratios per country and day on country-day totals."""
    return carry.outcome_ratios(totals(spark, data_dir))


OUTCOME_RATIOS_SQL = f"""
SELECT country_region, obs_date, confirmed, deaths, recovered,
       {sql_outcome_ratio('deaths', 'confirmed')} AS deaths_per_100_cases,
       {sql_outcome_ratio('recovered', 'confirmed')} AS recovered_per_100_cases,
       {sql_outcome_ratio('deaths', 'recovered')} AS deaths_per_100_recovered
FROM ({SQL_TOTALS}) t"""


def weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed seven days earlier, the weekly change and percent increase."""
    return carry.weekly_change(totals(spark, data_dir))


WEEKLY_CHANGE_SQL = f"""
SELECT t.country_region, t.obs_date, t.confirmed, p.confirmed AS confirmed_last_week,
       t.confirmed - p.confirmed AS week_change,
       CASE WHEN t.confirmed IS NULL OR p.confirmed IS NULL THEN NULL
            WHEN p.confirmed = 0 THEN 0.0
            ELSE {sql_r2('t.confirmed - p.confirmed', 'p.confirmed', 100)} END
         AS week_pct_increase
FROM ({SQL_TOTALS}) t LEFT JOIN ({SQL_TOTALS}) p
  ON t.country_region = p.country_region AND p.obs_date = t.obs_date - INTERVAL 7 DAY"""


def weekly_change_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly change that carries the last total when the day a week back is missing."""
    return carry.carried_weekly_change(totals(spark, data_dir))


WEEKLY_CHANGE_CALENDAR_GAPS_SQL = f"""
WITH t AS ({SQL_TOTALS}),
p AS (SELECT t.country_region, t.obs_date, max(p.obs_date) AS last_week_date,
             arg_max_null(p.confirmed, p.obs_date) AS carried
      FROM t LEFT JOIN t p
        ON t.country_region = p.country_region AND p.obs_date <= t.obs_date - INTERVAL 7 DAY
      GROUP BY t.country_region, t.obs_date)
SELECT t.country_region, t.obs_date, t.confirmed, CAST(p.last_week_date AS DATE) AS last_week_date,
       CASE WHEN p.last_week_date IS NULL THEN 0 ELSE p.carried END AS confirmed_last_week,
       t.confirmed - (CASE WHEN p.last_week_date IS NULL THEN 0 ELSE p.carried END) AS week_change,
       CASE WHEN t.confirmed IS NULL OR p.last_week_date IS NOT NULL AND p.carried IS NULL THEN NULL
            WHEN p.last_week_date IS NULL OR p.carried = 0 THEN 0.0
            ELSE {sql_r2('t.confirmed - p.carried', 'p.carried', 100)} END AS week_pct_increase
FROM t JOIN p USING (country_region, obs_date)"""


def place_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases, deaths and recoveries per place."""
    return ops.place_daily_changes(counts(spark, data_dir))


_PLACE_W = "PARTITION BY country_region, province_state ORDER BY obs_date"

PLACE_DAILY_CHANGES_SQL = f"""
SELECT country_region, province_state, obs_date, confirmed, deaths, recovered,
       confirmed - lag(confirmed) OVER w AS new_cases, deaths - lag(deaths) OVER w AS new_deaths,
       recovered - lag(recovered) OVER w AS new_recovered
FROM ({SQL_CURRENT}) c WINDOW w AS ({_PLACE_W})"""


def place_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row trailing means of daily new cases and deaths per place."""
    return ops.place_rolling_means(counts(spark, data_dir))


PLACE_ROLLING_MEANS_SQL = f"""
SELECT country_region, province_state, obs_date,
       avg(nc) OVER f AS new_cases_7d, avg(nd) OVER f AS new_deaths_7d
FROM (SELECT *, confirmed - lag(confirmed) OVER w AS nc, deaths - lag(deaths) OVER w AS nd
      FROM ({SQL_CURRENT}) c WINDOW w AS ({_PLACE_W})) x
WINDOW f AS ({_PLACE_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def calendar_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day means of daily new cases per place."""
    return ops.calendar_rolling_means(counts(spark, data_dir))


CALENDAR_ROLLING_MEANS_SQL = f"""
SELECT country_region, province_state, obs_date,
       avg(nc) OVER (PARTITION BY country_region, province_state ORDER BY obs_date
                     RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS new_cases_7d_cal
FROM (SELECT *, confirmed - lag(confirmed) OVER w AS nc
      FROM ({SQL_CURRENT}) c WINDOW w AS ({_PLACE_W})) x"""


def country_daily_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily changes and seven-row means per country on country-day totals."""
    return ops.country_daily_smoothed(totals(spark, data_dir))


COUNTRY_DAILY_SMOOTHED_SQL = f"""
SELECT country_region, obs_date, confirmed, deaths, nc AS new_cases, nd AS new_deaths,
       avg(nc) OVER f AS new_cases_7d, avg(nd) OVER f AS new_deaths_7d
FROM (SELECT *, confirmed - lag(confirmed) OVER w AS nc, deaths - lag(deaths) OVER w AS nd
      FROM ({SQL_TOTALS}) t
      WINDOW w AS (PARTITION BY country_region ORDER BY obs_date)) x
WINDOW f AS (PARTITION BY country_region ORDER BY obs_date
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def last_present_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place, the latest non-missing value of each count and its date."""
    return ops.last_present_values(counts(spark, data_dir))


LAST_PRESENT_VALUES_SQL = f"""
SELECT country_region, province_state,
       arg_max(confirmed, obs_date) FILTER (WHERE confirmed IS NOT NULL) AS confirmed,
       max(obs_date) FILTER (WHERE confirmed IS NOT NULL) AS confirmed_date,
       arg_max(deaths, obs_date) FILTER (WHERE deaths IS NOT NULL) AS deaths,
       max(obs_date) FILTER (WHERE deaths IS NOT NULL) AS deaths_date,
       arg_max(recovered, obs_date) FILTER (WHERE recovered IS NOT NULL) AS recovered,
       max(obs_date) FILTER (WHERE recovered IS NOT NULL) AS recovered_date
FROM ({SQL_CURRENT}) c GROUP BY country_region, province_state"""


def cumulative_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows whose cumulative confirmed or deaths fell."""
    return ops.cumulative_decreases(counts(spark, data_dir))


CUMULATIVE_DECREASES_SQL = f"""
SELECT country_region, province_state, obs_date, pd AS prev_date, confirmed, deaths,
       CAST(coalesce(greatest(pc - confirmed, 0), 0) AS BIGINT) AS drop_confirmed,
       CAST(coalesce(greatest(pdd - deaths, 0), 0) AS BIGINT) AS drop_deaths
FROM (SELECT *, lag(obs_date) OVER w AS pd, lag(confirmed) OVER w AS pc,
             lag(deaths) OVER w AS pdd
      FROM ({SQL_CURRENT}) c WINDOW w AS ({_PLACE_W})) x
WHERE confirmed < pc OR deaths < pdd"""


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, days back to a total of at most half the last total."""
    return ops.doubling_time(totals(spark, data_dir))


DOUBLING_TIME_SQL = f"""
WITH t AS ({SQL_TOTALS}),
l AS (SELECT country_region, max(obs_date) AS last_date, arg_max_null(confirmed, obs_date) AS c
      FROM t GROUP BY country_region)
SELECT l.country_region, l.last_date, l.c AS confirmed,
       CASE WHEN l.c IS NOT NULL AND l.c <> 0 THEN
         (SELECT CAST(min(l.last_date - t.obs_date) AS BIGINT) FROM t
          WHERE t.country_region = l.country_region AND t.obs_date < l.last_date
            AND t.confirmed * 2 <= l.c) END AS doubling_days
FROM l"""


def approx_new_case_quantiles(spark: SparkSession, data_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily new cases per country.

    ``percentile_approx`` keeps a mergeable sketch per country with a
    map-side partial step; its rank error is at most 1 / ``accuracy`` of the
    number of values.
    """
    ch = ops.place_daily_changes(current(spark, data_dir)).where(F.col("new_cases").isNotNull())
    q = F.percentile_approx("new_cases", [0.5, 0.9, 0.99], accuracy)
    agg = ch.groupBy("country_region").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
    return agg.select("country_region", "n_values",
                      *[F.col("q")[i].cast("long").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def global_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """World totals per day with changes, active cases, ratios and country count."""
    return carry.global_daily(totals(spark, data_dir))


GLOBAL_DAILY_SQL = f"""
WITH t AS ({SQL_TOTALS}),
d AS (SELECT DISTINCT obs_date FROM t),
c AS (SELECT DISTINCT country_region FROM t),
g AS (
  SELECT d.obs_date, c.country_region,
    coalesce((SELECT min(obs_date) FROM t t0 WHERE t0.country_region = c.country_region)
             <= d.obs_date, false) AS started,
    (SELECT arg_max_null(t1.confirmed, t1.obs_date) FROM t t1
      WHERE t1.country_region = c.country_region AND t1.obs_date <= d.obs_date) AS cf,
    (SELECT arg_max_null(t1.deaths, t1.obs_date) FROM t t1
      WHERE t1.country_region = c.country_region AND t1.obs_date <= d.obs_date) AS dt,
    (SELECT arg_max_null(t1.recovered, t1.obs_date) FROM t t1
      WHERE t1.country_region = c.country_region AND t1.obs_date <= d.obs_date) AS rc,
    (SELECT arg_max_null(t1.confirmed, t1.obs_date) FROM t t1
      WHERE t1.country_region = c.country_region
        AND t1.obs_date <= d.obs_date - INTERVAL 1 DAY) AS cf_prev,
    coalesce((SELECT min(obs_date) FROM t t0 WHERE t0.country_region = c.country_region)
             <= d.obs_date - INTERVAL 1 DAY, false) AS started_prev
  FROM d, c),
v AS (
  SELECT obs_date,
    CASE WHEN started THEN cf ELSE 0 END AS cf, CASE WHEN started THEN dt ELSE 0 END AS dt,
    CASE WHEN started THEN rc ELSE 0 END AS rc,
    CASE WHEN started_prev THEN cf_prev ELSE 0 END AS cfp
  FROM g),
w AS (
  SELECT obs_date, CAST(sum(cf) AS BIGINT) AS confirmed, CAST(sum(dt) AS BIGINT) AS deaths,
         CAST(sum(rc) AS BIGINT) AS recovered, CAST(sum(greatest(cf - cfp, 0)) AS BIGINT) AS nc,
         count(*) FILTER (WHERE cf > 0) AS country_count
  FROM v GROUP BY obs_date)
SELECT obs_date, confirmed, deaths, recovered, confirmed - deaths - recovered AS active,
  CASE WHEN obs_date = (SELECT min(obs_date) FROM d) THEN 0 ELSE coalesce(nc, 0) END AS new_cases,
  coalesce(deaths - lag(deaths) OVER o, 0) AS new_deaths,
  coalesce(recovered - lag(recovered) OVER o, 0) AS new_recovered,
  {sql_outcome_ratio('deaths', 'confirmed')} AS deaths_per_100_cases,
  {sql_outcome_ratio('recovered', 'confirmed')} AS recovered_per_100_cases,
  {sql_outcome_ratio('deaths', 'recovered')} AS deaths_per_100_recovered,
  country_count
FROM w WINDOW o AS (ORDER BY obs_date)"""


def last_series_day(spark: SparkSession, data_dir: str):
    """Largest parsed day of the reports, as a scalar subquery.

    Reads one column and reduces it map-side; it equals the last day of the
    current series, whose days are exactly the parsed days of the reports.
    """
    return series(spark, data_dir).select(F.max("obs_date")).scalar()


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country totals on the last series day, shaped like the case snapshot."""
    return carry.latest_snapshot(current(spark, data_dir, "who_region"), last_series_day(spark, data_dir))


def _carried_sql(col: str, day: str) -> str:
    return (f"coalesce((SELECT CASE WHEN count(*) = 0 THEN 0 END FROM t t1 "
            f"WHERE t1.country_region = c.country_region AND t1.obs_date <= {day}), "
            f"(SELECT arg_max_null(t1.{col}, t1.obs_date) FROM t t1 "
            f"WHERE t1.country_region = c.country_region AND t1.obs_date <= {day}))")


LATEST_SNAPSHOT_SQL = f"""
WITH t AS ({SQL_TOTALS}),
dd AS (SELECT max(obs_date) AS d FROM t),
c AS (SELECT DISTINCT country_region FROM t),
k AS (
  SELECT c.country_region,
    {_carried_sql('confirmed', '(SELECT d FROM dd)')} AS confirmed,
    {_carried_sql('deaths', '(SELECT d FROM dd)')} AS deaths,
    {_carried_sql('recovered', '(SELECT d FROM dd)')} AS recovered,
    {_carried_sql('confirmed', '(SELECT d FROM dd) - INTERVAL 1 DAY')} AS pc,
    {_carried_sql('deaths', '(SELECT d FROM dd) - INTERVAL 1 DAY')} AS pd,
    {_carried_sql('recovered', '(SELECT d FROM dd) - INTERVAL 1 DAY')} AS pr,
    {_carried_sql('confirmed', '(SELECT d FROM dd) - INTERVAL 7 DAY')} AS confirmed_last_week
  FROM c),
r AS (
  SELECT country_region, who_region FROM (
    SELECT country_region, who_region, row_number() OVER (
      PARTITION BY country_region ORDER BY count(*) DESC, who_region) AS rn
    FROM ({SQL_CURRENT}) cur WHERE who_region IS NOT NULL
    GROUP BY country_region, who_region) x WHERE rn = 1)
SELECT k.country_region, confirmed, deaths, recovered,
  confirmed - coalesce(deaths, 0) - recovered AS active,
  CASE WHEN confirmed - pc IS NOT NULL THEN greatest(confirmed - pc, 0) END AS new_cases, deaths - pd AS new_deaths,
  recovered - pr AS new_recovered,
  {sql_outcome_ratio('deaths', 'confirmed')} AS deaths_per_100_cases,
  {sql_outcome_ratio('recovered', 'confirmed')} AS recovered_per_100_cases,
  {sql_outcome_ratio('deaths', 'recovered')} AS deaths_per_100_recovered,
  confirmed_last_week, confirmed - confirmed_last_week AS week_change,
  CASE WHEN confirmed IS NULL OR confirmed_last_week IS NULL THEN NULL
       WHEN confirmed_last_week = 0 THEN 0.0
       ELSE {sql_r2('confirmed - confirmed_last_week', 'confirmed_last_week', 100)} END
    AS week_pct_increase,
  r.who_region
FROM k LEFT JOIN r ON k.country_region = r.country_region"""


def fastest_growing_countries(spark: SparkSession, data_dir: str, k: int = 20,
                              min_last_week: int = 100) -> DataFrame:
    """Countries with the highest one-week percent increase on the last day."""
    snap = latest_snapshot(spark, data_dir)
    return (snap.where(F.col("week_pct_increase").isNotNull()
                       & (F.col("confirmed_last_week") >= min_last_week))
            .orderBy(F.col("week_pct_increase").desc(), F.col("country_region").asc())
            .limit(k)
            .select("country_region", "confirmed", "confirmed_last_week", "week_change",
                    "week_pct_increase"))


FASTEST_GROWING_COUNTRIES_SQL = f"""
SELECT country_region, confirmed, confirmed_last_week, week_change, week_pct_increase
FROM ({LATEST_SNAPSHOT_SQL}) s
WHERE week_pct_increase IS NOT NULL AND confirmed_last_week >= 100
ORDER BY week_pct_increase DESC, country_region LIMIT 20"""


def series_epidemiology_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epidemiology table with the case snapshot derived from the series."""
    snap = latest_snapshot(spark, data_dir)
    return metrics.epidemiology_table(read_table(spark, data_dir, "population_snapshot"), snap)


def _series_epi_sql() -> str:
    from epiframe.plans.snapshots import _epi_table_sql
    return _epi_table_sql(LATEST_SNAPSHOT_SQL)


SERIES_EPIDEMIOLOGY_TABLE_SQL = _series_epi_sql()


def series_snapshot_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series' own latest snapshot beside the case snapshot, per country.

    For names spelled identically in both: confirmed and deaths from each,
    and the percent gap of the series figure against the case snapshot's
    (NULL when the snapshot's figure is not positive).  A large gap points at
    missing places, late restatements or a snapshot taken on another day.
    """
    snap = latest_snapshot(spark, data_dir).select(
        "country_region", F.col("confirmed").alias("series_confirmed"),
        F.col("deaths").alias("series_deaths"))
    cases = read_table(spark, data_dir, "case_snapshot").select(
        "country_region", F.col("confirmed").alias("snapshot_confirmed"),
        F.col("deaths").alias("snapshot_deaths"))
    j = snap.join(cases, "country_region")
    return j.select("country_region", "series_confirmed", "snapshot_confirmed",
                    "series_deaths", "snapshot_deaths",
                    percent_difference("series_confirmed", "snapshot_confirmed")
                    .alias("pct_diff_confirmed"),
                    percent_difference("series_deaths", "snapshot_deaths")
                    .alias("pct_diff_deaths"))


SERIES_SNAPSHOT_AGREEMENT_SQL = f"""
SELECT s.country_region, s.confirmed AS series_confirmed, c.confirmed AS snapshot_confirmed,
       s.deaths AS series_deaths, c.deaths AS snapshot_deaths,
       CASE WHEN s.confirmed IS NOT NULL AND c.confirmed > 0
            THEN (s.confirmed::DOUBLE / c.confirmed - 1) * 100 END AS pct_diff_confirmed,
       CASE WHEN s.deaths IS NOT NULL AND c.deaths > 0
            THEN (s.deaths::DOUBLE / c.deaths - 1) * 100 END AS pct_diff_deaths
FROM ({LATEST_SNAPSHOT_SQL}) s JOIN case_snapshot c ON s.country_region = c.country_region"""


def series_world_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """World totals derived from the series beside the published world table, per day.

    A full join on the day, so a day missing from either side shows up with
    NULLs on that side; percent gaps are of the series figure against the
    published one (NULL when that is not positive).  The world table is
    bounded by the calendar, so the join costs nothing next to the series.
    """
    derived = global_daily(spark, data_dir).select(
        "obs_date", *[F.col(c).alias(f"series_{c}") for c in
                      ("confirmed", "deaths", "recovered", "new_cases")],
        F.col("country_count").alias("series_countries"))
    world = read_table(spark, data_dir, "world_daily").select(
        "obs_date", *[F.col(c).alias(f"world_{c}") for c in
                      ("confirmed", "deaths", "recovered", "new_cases")],
        F.col("n_countries").alias("world_countries"))
    j = derived.join(world, "obs_date", "full")
    return j.select("obs_date",
                    "series_confirmed", "world_confirmed", "series_deaths", "world_deaths",
                    "series_recovered", "world_recovered", "series_new_cases",
                    "world_new_cases", "series_countries", "world_countries",
                    percent_difference("series_confirmed", "world_confirmed")
                    .alias("pct_diff_confirmed"),
                    percent_difference("series_deaths", "world_deaths")
                    .alias("pct_diff_deaths"))


SERIES_WORLD_AGREEMENT_SQL = f"""
SELECT coalesce(s.obs_date, w.obs_date) AS obs_date,
       s.confirmed AS series_confirmed, w.confirmed AS world_confirmed,
       s.deaths AS series_deaths, w.deaths AS world_deaths,
       s.recovered AS series_recovered, w.recovered AS world_recovered,
       s.new_cases AS series_new_cases, w.new_cases AS world_new_cases,
       s.country_count AS series_countries, w.n_countries AS world_countries,
       CASE WHEN s.confirmed IS NOT NULL AND w.confirmed > 0
            THEN (s.confirmed::DOUBLE / w.confirmed - 1) * 100 END AS pct_diff_confirmed,
       CASE WHEN s.deaths IS NOT NULL AND w.deaths > 0
            THEN (s.deaths::DOUBLE / w.deaths - 1) * 100 END AS pct_diff_deaths
FROM ({GLOBAL_DAILY_SQL}) s FULL JOIN world_daily w ON s.obs_date = w.obs_date"""


def aliased_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sources' latest counts per country-name key, spelling variants folded.

    The series contributes its own latest snapshot, each snapshot its
    counts; every side is reduced to one row per key (counts summed over the
    key's spellings) before two full joins, so every key of any source
    appears once, and ``in_all_sources`` tells which keys all three share.
    """
    key = country_key("country_region").alias("name_key")
    series_side = latest_snapshot(spark, data_dir).groupBy(key).agg(
        F.min("country_region").alias("series_name"),
        F.sum("confirmed").alias("series_confirmed"),
        F.sum("deaths").alias("series_deaths"))
    population_side = read_table(spark, data_dir, "population_snapshot").groupBy(key).agg(
        F.min("country_region").alias("population_name"),
        F.sum("total_cases").alias("population_total_cases"),
        F.sum("total_deaths").alias("population_total_deaths"))
    case_side = read_table(spark, data_dir, "case_snapshot").groupBy(key).agg(
        F.min("country_region").alias("case_name"),
        F.sum("confirmed").alias("case_confirmed"),
        F.sum("deaths").alias("case_deaths"))
    j = (series_side.join(population_side, "name_key", "full")
         .join(case_side, "name_key", "full"))
    in_all = (F.col("series_name").isNotNull() & F.col("population_name").isNotNull()
              & F.col("case_name").isNotNull())
    return j.select("name_key", "series_name", "population_name", "case_name",
                    "series_confirmed", "population_total_cases", "case_confirmed",
                    "series_deaths", "population_total_deaths", "case_deaths",
                    in_all.alias("in_all_sources"))


ALIASED_SOURCE_COMPARISON_SQL = f"""
WITH s AS (SELECT {sql_country_key('country_region')} AS name_key,
                  min(country_region) AS series_name,
                  sum(confirmed)::BIGINT AS series_confirmed, sum(deaths)::BIGINT AS series_deaths
           FROM ({LATEST_SNAPSHOT_SQL}) l GROUP BY 1),
p AS (SELECT {sql_country_key('country_region')} AS name_key,
             min(country_region) AS population_name,
             sum(total_cases)::BIGINT AS population_total_cases,
             sum(total_deaths)::BIGINT AS population_total_deaths
      FROM population_snapshot GROUP BY 1),
c AS (SELECT {sql_country_key('country_region')} AS name_key,
             min(country_region) AS case_name,
             sum(confirmed)::BIGINT AS case_confirmed, sum(deaths)::BIGINT AS case_deaths
      FROM case_snapshot GROUP BY 1)
SELECT name_key, series_name, population_name, case_name,
       series_confirmed, population_total_cases, case_confirmed,
       series_deaths, population_total_deaths, case_deaths,
       series_name IS NOT NULL AND population_name IS NOT NULL AND case_name IS NOT NULL
         AS in_all_sources
FROM s FULL JOIN p USING (name_key) FULL JOIN c USING (name_key)"""
