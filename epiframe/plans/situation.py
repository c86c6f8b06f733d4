"""The repaired series and the situation reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_report_date
from epiframe.operators import delays, forecast, repair, revisions
from epiframe.plans import current
from epiframe.plans.trends import series
from epiframe.session import work_path
from epiframe.sources.tables import read_table
from epiframe.sql_text import SQL_CURRENT, SQL_SERIES, sql_outcome_ratio, sql_r2


def last_series_day(spark: SparkSession, data_dir: str) -> Column:
    """The latest day of any report, as a scalar that reads one column."""
    return series(spark, data_dir).select(F.max("obs_date")).scalar()


def first_series_day(spark: SparkSession, data_dir: str) -> Column:
    """The earliest day of any report, as a scalar that reads one column."""
    return series(spark, data_dir).select(F.min("obs_date")).scalar()


def repaired(spark: SparkSession, data_dir: str, up_to: str = "recovered") -> DataFrame:
    """One row per place and calendar day, without gaps or falling totals; ``up_to`` as in ``current.counts``."""
    return repair.repaired_series(current.counts(spark, data_dir, up_to), last_series_day(spark, data_dir))


def series_repair_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the series and set undated reports aside.

    Writes ``repaired_series`` and ``undated_reports``, the reports as they
    came whose day cannot be read, and returns the repaired rows.
    """
    out = out_dir or work_path(spark, "series_repair_job")
    reports = read_table(spark, data_dir, "case_reports")
    reports.where(parse_report_date("report_date").isNull()).write.parquet(f"{out}/undated_reports")
    rows = repaired(spark, data_dir)
    rows.write.parquet(f"{out}/repaired_series")
    return spark.read.schema(rows.schema).parquet(f"{out}/repaired_series")


SQL_REPAIRED = f"""
WITH c AS ({SQL_CURRENT}),
spans AS (SELECT country_region, province_state, min(obs_date) AS first_day,
                 (SELECT max(obs_date) FROM c) AS last_day FROM c GROUP BY ALL),
grid AS (SELECT country_region, province_state,
                CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS obs_date FROM spans),
known AS (
  SELECT g.*, c.obs_date IS NULL AS filled, c.confirmed AS rc, c.deaths AS rd, c.recovered AS rr,
         last_value(c.confirmed IGNORE NULLS) OVER up AS uc, last_value(c.deaths IGNORE NULLS) OVER up AS ud,
         last_value(c.recovered IGNORE NULLS) OVER up AS ur, min(c.confirmed) OVER down AS dc,
         min(c.deaths) OVER down AS dd, min(c.recovered) OVER down AS dr
  FROM grid g LEFT JOIN c ON g.country_region = c.country_region AND g.obs_date = c.obs_date
       AND g.province_state IS NOT DISTINCT FROM c.province_state
  WINDOW up AS (PARTITION BY g.country_region, g.province_state ORDER BY g.obs_date),
         down AS (PARTITION BY g.country_region, g.province_state ORDER BY g.obs_date
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
fixed AS (
  SELECT *, CASE WHEN uc IS NOT NULL THEN least(uc, dc) END AS confirmed,
         CASE WHEN ud IS NOT NULL THEN least(ud, dd) END AS deaths,
         CASE WHEN ur IS NOT NULL THEN least(ur, dr) END AS recovered FROM known)
SELECT country_region, province_state, obs_date, confirmed, deaths, recovered,
       confirmed - lag(confirmed) OVER w AS new_cases, deaths - lag(deaths) OVER w AS new_deaths, filled,
       coalesce(confirmed < rc, false) OR coalesce(deaths < rd, false) OR coalesce(recovered < rr, false) AS lowered
FROM fixed WINDOW w AS (PARTITION BY country_region, province_state ORDER BY obs_date)"""


def country_days(spark: SparkSession, data_dir: str, up_to: str = "recovered") -> DataFrame:
    """Repaired totals per country and calendar day; ``up_to`` as in ``current.counts``."""
    return repair.country_days(repaired(spark, data_dir, up_to))


def situation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day cases and deaths, incidence, reproduction number and days since the hundredth case, per country."""
    report = repair.situation_report(country_days(spark, data_dir), read_table(spark, data_dir, "population_snapshot"))
    return report.drop("_people")


SQL_SITUATION = f"""
WITH d AS (SELECT country_region, obs_date, CAST(sum(coalesce(confirmed, 0)) AS BIGINT) AS confirmed,
                  CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths FROM ({SQL_REPAIRED}) r GROUP BY ALL),
k AS (SELECT *, confirmed - lag(confirmed, 7, 0) OVER w AS cases_7d, deaths - lag(deaths, 7, 0) OVER w AS deaths_7d,
             min(obs_date) FILTER (WHERE confirmed >= 100) OVER w AS day_100
      FROM d WINDOW w AS (PARTITION BY country_region ORDER BY obs_date)),
p AS (SELECT country_region, max(population) AS people FROM population_snapshot WHERE population > 0 GROUP BY 1)
SELECT k.country_region, obs_date, confirmed, deaths, cases_7d, deaths_7d,
       CAST(cases_7d * 100000 AS DOUBLE) / people AS incidence_7d_per_100k,
       CAST(cases_7d AS DOUBLE) / nullif(lag(cases_7d, 4) OVER (PARTITION BY k.country_region ORDER BY obs_date), 0)
         AS reproduction_number,
       CAST(obs_date - day_100 AS INTEGER) AS days_since_100
FROM k LEFT JOIN p ON k.country_region = p.country_region"""


def high_incidence_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a country had more than 50 new cases per 100,000 people within seven days."""
    return repair.high_incidence_periods(
        repair.situation_report(country_days(spark, data_dir), read_table(spark, data_dir, "population_snapshot")))


SQL_HIGH_INCIDENCE = f"""
WITH s AS (SELECT *, lag(confirmed, 1, 0) OVER w AS before, max(obs_date) OVER () AS last_day,
                  coalesce(incidence_7d_per_100k > 50, false) AS high
           FROM ({SQL_SITUATION}) r WINDOW w AS (PARTITION BY country_region ORDER BY obs_date)),
g AS (SELECT *, count(*) FILTER (WHERE NOT high) OVER (PARTITION BY country_region ORDER BY obs_date) AS run FROM s)
SELECT country_region, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       max(incidence_7d_per_100k) AS peak_incidence,
       arg_min(obs_date, (-incidence_7d_per_100k, obs_date)) AS peak_date,
       arg_max(confirmed, obs_date) - arg_min(before, obs_date) AS new_cases, max(obs_date) = max(last_day) AS ongoing
FROM g WHERE high GROUP BY country_region, run"""


def region_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, daily changes and fatality per WHO region and for the world on every day of the series."""
    regions = repair.main_regions(current.current(spark, data_dir, up_to="who_region"))
    return repair.region_daily_report(country_days(spark, data_dir, up_to="who_region"), regions,
                                      first_series_day(spark, data_dir))


SQL_REGION_DAILY = f"""
WITH n AS (SELECT country_region, who_region, count(*) AS n FROM ({SQL_CURRENT}) c
           WHERE who_region IS NOT NULL GROUP BY ALL),
r AS (SELECT country_region, arg_min(who_region, (-n, who_region)) AS who_region FROM n GROUP BY 1),
d AS (SELECT country_region, obs_date, sum(coalesce(confirmed, 0)) AS confirmed, sum(coalesce(deaths, 0)) AS deaths,
             sum(coalesce(recovered, 0)) AS recovered FROM ({SQL_REPAIRED}) s GROUP BY ALL),
l AS (SELECT 'region' AS level, who_region, d.* FROM d LEFT JOIN r ON d.country_region = r.country_region
      UNION ALL SELECT 'world', NULL, * FROM d),
t AS (SELECT level, who_region, obs_date, count(*) FILTER (WHERE confirmed > 0) AS n_countries,
             CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths,
             CAST(sum(recovered) AS BIGINT) AS recovered FROM l GROUP BY ALL),
c AS (SELECT *, CASE WHEN obs_date = (SELECT min(obs_date) FROM t) THEN 0 ELSE confirmed - lag(confirmed, 1, 0) OVER (
        PARTITION BY level, who_region ORDER BY obs_date) END AS new_cases FROM t)
SELECT *, avg(new_cases) OVER (PARTITION BY level, who_region ORDER BY obs_date
                               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS new_cases_7d,
       {sql_outcome_ratio('deaths', 'confirmed')} AS deaths_per_100_cases
FROM c"""


def outcome_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days by which deaths and recoveries follow cases in each country, and their share of cases with that delay."""
    return delays.outcome_delays(country_days(spark, data_dir))


SQL_OUTCOME_DELAYS = f"""
WITH d AS (SELECT country_region, obs_date, sum(coalesce(confirmed, 0)) AS confirmed, sum(coalesce(deaths, 0)) AS deaths,
                  sum(coalesce(recovered, 0)) AS recovered FROM ({SQL_REPAIRED}) s GROUP BY ALL),
w AS (SELECT *, confirmed - lag(confirmed, 7, 0) OVER c AS cases_7d, deaths - lag(deaths, 7, 0) OVER c AS deaths_7d,
             recovered - lag(recovered, 7, 0) OVER c AS recovered_7d
      FROM d WINDOW c AS (PARTITION BY country_region ORDER BY obs_date)),
o AS (SELECT country_region, obs_date, 'deaths' AS outcome, deaths AS total, deaths_7d AS weekly FROM w
      UNION ALL SELECT country_region, obs_date, 'recovered', recovered, recovered_7d FROM w),
f AS (SELECT o.country_region, outcome, k, corr(weekly, cases_7d) AS fit
      FROM o CROSS JOIN range(43) r(k) JOIN w ON w.country_region = o.country_region AND w.obs_date = o.obs_date - CAST(k AS INTEGER)
      GROUP BY ALL HAVING count(*) >= 28 AND min(weekly) < max(weekly) AND min(cases_7d) < max(cases_7d)),
b AS (SELECT country_region, outcome, min(k) AS k
      FROM (SELECT *, max(fit) OVER (PARTITION BY country_region, outcome) AS best FROM f) x WHERE fit >= best - 1e-9 GROUP BY ALL)
SELECT o.country_region, o.outcome, CAST(k AS INTEGER) AS delay_days,
       CAST(total * 100 AS DOUBLE) / nullif(l.confirmed, 0) AS plain_pct,
       CAST(total * 100 AS DOUBLE) / nullif(e.confirmed, 0) AS delayed_pct
FROM o JOIN d l ON l.country_region = o.country_region AND l.obs_date = o.obs_date
LEFT JOIN b ON b.country_region = o.country_region AND b.outcome = o.outcome
LEFT JOIN d e ON e.country_region = o.country_region AND e.obs_date = o.obs_date - CAST(k AS INTEGER)
WHERE o.obs_date = (SELECT max(obs_date) FROM d)"""


def case_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's daily new cases forecast two weeks ahead, and for the last two known weeks as a test."""
    return forecast.case_forecast(current.counts(spark, data_dir), last_series_day(spark, data_dir))


def month_end_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's confirmed total at every month's end as known a week later, against what is known now."""
    return revisions.month_end_revisions(series(spark, data_dir), last_series_day(spark, data_dir))


# One run over the reports of each month, where the query takes all months at once.
SQL_MONTH_END_REVISIONS = f"""
WITH s AS ({SQL_SERIES}),
f AS (SELECT country_region, min(obs_date) AS first_day, (SELECT max(obs_date) FROM s) AS last_day
      FROM s WHERE obs_date IS NOT NULL GROUP BY 1),
m AS (SELECT country_region, last_day(CAST(unnest(generate_series(date_trunc('month', first_day), last_day,
                                                                  INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM f),
e AS (SELECT DISTINCT month_end FROM m),
v AS (SELECT e.month_end, s.*, known, row_number() OVER (
               PARTITION BY e.month_end, known, country_region, province_state, obs_date
               ORDER BY ingested_at DESC, confirmed DESC NULLS LAST) AS k
      FROM e CROSS JOIN (VALUES (true), (false)) n(known) JOIN s
        ON s.obs_date <= e.month_end AND (NOT known OR ingested_at < e.month_end + INTERVAL 8 DAY)),
p AS (SELECT month_end, known, country_region, province_state, arg_max(confirmed, obs_date) AS confirmed
      FROM v WHERE k = 1 AND confirmed IS NOT NULL GROUP BY ALL),
t AS (SELECT country_region, month_end, CAST(sum(confirmed) FILTER (WHERE known) AS BIGINT) AS confirmed_then,
             CAST(sum(confirmed) FILTER (WHERE NOT known) AS BIGINT) AS confirmed_now FROM p GROUP BY ALL)
SELECT country_region, month_end, confirmed_then, confirmed_now, confirmed_now - confirmed_then AS revision,
       {sql_r2('confirmed_now - confirmed_then', 'confirmed_then', 100)} AS revision_pct
FROM m LEFT JOIN t USING (country_region, month_end)"""
