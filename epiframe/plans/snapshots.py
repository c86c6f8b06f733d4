"""Queries over the two country snapshots (and the series peak they compare)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.arith import MAX_SMALL_DIGITS, per_million
from epiframe.operators import checks, conform, metrics
from epiframe.sources.tables import read_table
from epiframe.sql_text import sql_country_key, sql_outcome_ratio, sql_r2


def _population(spark, data_dir):
    return read_table(spark, data_dir, "population_snapshot")


def _cases(spark, data_dir):
    return read_table(spark, data_dir, "case_snapshot")


def _series(spark, data_dir):
    return read_table(spark, data_dir, "case_reports")


def conform_population_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population snapshot mapped to its nine canonical columns."""
    return conform.conform_population_snapshot(_population(spark, data_dir))


CONFORM_POPULATION_SNAPSHOT_SQL = """
SELECT country_region, population, total_cases, new_cases, total_deaths, total_recovered,
       total_tests, serious_critical, continent FROM population_snapshot"""


def conform_case_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case snapshot mapped to its nine canonical columns."""
    return conform.conform_case_snapshot(_cases(spark, data_dir))


CONFORM_CASE_SNAPSHOT_SQL = """
SELECT country_region, confirmed, deaths, recovered, active, new_cases, new_deaths,
       deaths_per_100_cases, who_region FROM case_snapshot"""


def epidemiology_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged snapshots with five rounded rates and a positivity proxy."""
    t = metrics.epidemiology_table(_population(spark, data_dir), _cases(spark, data_dir))
    return t.orderBy(F.col("confirmed").desc_nulls_last())


def _epi_table_sql(cases_sql: str) -> str:
    pos = "population > 0"
    return f"""
WITH m AS (
  SELECT coalesce(p.country_region, c.country_region) AS country_region, p.population,
         coalesce(c.confirmed, p.total_cases) AS confirmed,
         coalesce(c.deaths, p.total_deaths) AS deaths,
         coalesce(c.recovered, p.total_recovered) AS recovered,
         coalesce(p.new_cases, c.new_cases) AS new_cases, p.total_tests,
         coalesce(p.continent, c.who_region) AS continent
  FROM population_snapshot p FULL OUTER JOIN ({cases_sql}) c
    ON p.country_region = c.country_region),
r AS (
  SELECT *,
    CASE WHEN {pos} AND new_cases >= 0 THEN {sql_r2('new_cases', 'population', 100000)} END
      AS new_cases_per_100k,
    CASE WHEN {pos} AND deaths >= 0 THEN {sql_r2('deaths', 'population', 100000)} END
      AS deaths_per_100k,
    CASE WHEN confirmed > 0 THEN {sql_r2('deaths', 'confirmed', 100)} END AS cfr_pct,
    CASE WHEN confirmed > 0 THEN {sql_r2('recovered', 'confirmed', 100)} END AS recovery_pct,
    CASE WHEN {pos} THEN {sql_r2('total_tests', 'population', 100000)} END AS tests_per_100k
  FROM m)
SELECT *, CASE WHEN tests_per_100k <> 0 AND population * tests_per_100k <> 0 THEN
            new_cases * 100.0 / (tests_per_100k * population / 100000.0) END
          AS positivity_proxy
FROM r"""


EPIDEMIOLOGY_TABLE_SQL = _epi_table_sql("SELECT * FROM case_snapshot")


def _country_metrics_sql() -> str:
    return """
WITH j AS (
  SELECT p.country_region, p.population, p.total_cases, p.new_cases, p.total_deaths,
         p.total_recovered, p.total_tests, p.continent, c.confirmed, c.deaths, c.recovered,
         c.active, c.new_cases AS new_cases_cwl,
         coalesce(c.confirmed, p.total_cases) AS confirmed_final,
         coalesce(c.deaths, p.total_deaths) AS deaths_final,
         coalesce(c.recovered, p.total_recovered) AS recovered_final,
         t.ts_sum_confirmed
  FROM population_snapshot p
  LEFT JOIN case_snapshot c ON p.country_region = c.country_region
  LEFT JOIN (SELECT country_region, max(confirmed) AS ts_sum_confirmed FROM case_reports
             GROUP BY country_region) t ON p.country_region = t.country_region)
SELECT *,
  CASE WHEN confirmed_final > 0 THEN deaths_final::DOUBLE / confirmed_final END AS cfr,
  CASE WHEN population > 0 THEN new_cases::DOUBLE * 100000 / population END
    AS incidence_per_100k,
  CASE WHEN population > 0 THEN deaths_final::DOUBLE * 100000 / population END
    AS deaths_per_100k,
  CASE WHEN confirmed_final > 0 THEN recovered_final::DOUBLE / confirmed_final END
    AS recovery_pct,
  CAST(NULL AS DOUBLE) AS positivity,
  CASE WHEN total_cases IS NOT NULL AND confirmed_final > 0
       THEN (total_cases::DOUBLE / confirmed_final - 1) * 100 END AS pct_diff_wm_cwl,
  CASE WHEN total_cases IS NOT NULL AND ts_sum_confirmed > 0
       THEN (total_cases::DOUBLE / ts_sum_confirmed - 1) * 100 END AS pct_diff_wm_ts
FROM j"""


COUNTRY_METRICS_SQL = (
    "SELECT country_region, population, total_cases, new_cases, total_deaths, "
    "total_recovered, total_tests, continent, confirmed, deaths, recovered, active, "
    "new_cases_cwl, confirmed_final, deaths_final, recovered_final, cfr, incidence_per_100k, "
    "deaths_per_100k, recovery_pct, positivity, ts_sum_confirmed, pct_diff_wm_cwl, "
    f"pct_diff_wm_ts FROM ({_country_metrics_sql()}) q")


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per population-snapshot country: merged counts, rates and source gaps."""
    return metrics.country_metrics(_population(spark, data_dir), _cases(spark, data_dir),
                                   _series(spark, data_dir))


def snapshot_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of both snapshots for countries spelled identically in both."""
    return metrics.snapshot_agreement(_population(spark, data_dir), _cases(spark, data_dir))


SNAPSHOT_AGREEMENT_SQL = """
SELECT p.country_region, p.total_cases, c.confirmed, p.total_deaths, c.deaths,
  CASE WHEN p.total_cases IS NOT NULL AND c.confirmed > 0
       THEN (p.total_cases::DOUBLE / c.confirmed - 1) * 100 END AS pct_diff_cases,
  CASE WHEN p.total_deaths IS NOT NULL AND c.deaths > 0
       THEN (p.total_deaths::DOUBLE / c.deaths - 1) * 100 END AS pct_diff_deaths
FROM population_snapshot p JOIN case_snapshot c ON p.country_region = c.country_region"""


def aliased_snapshot_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both snapshots' counts per country-name key, so spelling variants still compare."""
    return metrics.aliased_snapshot_agreement(_population(spark, data_dir),
                                              _cases(spark, data_dir))


ALIASED_SNAPSHOT_AGREEMENT_SQL = f"""
WITH p AS (SELECT {sql_country_key('country_region')} AS name_key,
                  min(country_region) AS population_name, count(*) AS n_population_names,
                  sum(total_cases)::BIGINT AS total_cases, sum(total_deaths)::BIGINT AS total_deaths
           FROM population_snapshot GROUP BY 1),
c AS (SELECT {sql_country_key('country_region')} AS name_key,
             min(country_region) AS case_name, count(*) AS n_case_names,
             sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
      FROM case_snapshot GROUP BY 1)
SELECT name_key, population_name, case_name, population_name = case_name AS same_spelling,
       n_population_names, n_case_names, total_cases, confirmed, total_deaths, deaths,
  CASE WHEN total_cases IS NOT NULL AND confirmed > 0
       THEN (total_cases::DOUBLE / confirmed - 1) * 100 END AS pct_diff_cases,
  CASE WHEN total_deaths IS NOT NULL AND deaths > 0
       THEN (total_deaths::DOUBLE / deaths - 1) * 100 END AS pct_diff_deaths
FROM p JOIN c USING (name_key)"""


def per_million_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, deaths and tests per million people per population-snapshot row."""
    p = _population(spark, data_dir)
    return p.select("country_region",
                    per_million("total_cases", "population").alias("cases_per_million"),
                    per_million("total_deaths", "population").alias("deaths_per_million"),
                    per_million("total_tests", "population").alias("tests_per_million"))


def _sql_per_million(col: str) -> str:
    # One significant digit below one: the digit count k comes from the
    # first power of ten that lifts the value to at least one.
    small = " ".join(
        f"WHEN {col}::HUGEINT * {10 ** (6 + k)} >= population THEN "
        f"{sql_r2(col, 'population', 10 ** (6 + k), 0)} / {10 ** k}" for k in range(1, MAX_SMALL_DIGITS + 1))
    return (f"(CASE WHEN {col} IS NULL OR NOT population > 0 THEN NULL "
            f"WHEN {col} > 0 AND {col}::HUGEINT * 1000000 < population THEN CASE {small} END "
            f"ELSE {sql_r2(col, 'population', 1000000, 0)} END)")


PER_MILLION_RATES_SQL = f"""
SELECT country_region, {_sql_per_million('total_cases')} AS cases_per_million,
       {_sql_per_million('total_deaths')} AS deaths_per_million,
       {_sql_per_million('total_tests')} AS tests_per_million
FROM population_snapshot"""


def snapshot_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-snapshot rows with recomputed ratios and a mismatch count."""
    return checks.snapshot_ratio_check(_cases(spark, data_dir))


SNAPSHOT_RATIO_CHECK_SQL = f"""
WITH r AS (
  SELECT country_region, confirmed - deaths - recovered AS a,
         {sql_outcome_ratio('deaths', 'confirmed')} AS d1,
         {sql_outcome_ratio('recovered', 'confirmed')} AS r1,
         {sql_outcome_ratio('deaths', 'recovered')} AS d2,
         confirmed - confirmed_last_week AS wc,
         active, deaths_per_100_cases, recovered_per_100_cases, deaths_per_100_recovered,
         week_change
  FROM case_snapshot)
SELECT country_region, a AS active, d1 AS deaths_per_100_cases,
       r1 AS recovered_per_100_cases, d2 AS deaths_per_100_recovered, wc AS week_change,
       CAST((a IS DISTINCT FROM active)::INT + (d1 IS DISTINCT FROM deaths_per_100_cases)::INT
        + (r1 IS DISTINCT FROM recovered_per_100_cases)::INT
        + (d2 IS DISTINCT FROM deaths_per_100_recovered)::INT
        + (wc IS DISTINCT FROM week_change)::INT AS INTEGER) AS n_mismatch,
       ((a IS DISTINCT FROM active)::INT + (d1 IS DISTINCT FROM deaths_per_100_cases)::INT
        + (r1 IS DISTINCT FROM recovered_per_100_cases)::INT
        + (d2 IS DISTINCT FROM deaths_per_100_recovered)::INT
        + (wc IS DISTINCT FROM week_change)::INT) = 0 AS ok
FROM r"""


def world_daily_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """World table rows checked against their own totals."""
    return checks.world_daily_check(read_table(spark, data_dir, "world_daily"))


WORLD_DAILY_CHECK_SQL = f"""
WITH s AS (
  SELECT *, coalesce(confirmed - lag(confirmed) OVER w, 0) AS cc,
         coalesce(deaths - lag(deaths) OVER w, 0) AS dc,
         coalesce(recovered - lag(recovered) OVER w, 0) AS rc
  FROM world_daily WINDOW w AS (ORDER BY obs_date))
SELECT obs_date, CAST(cc AS BIGINT) AS conf_change, CAST(new_cases - cc AS BIGINT) AS new_cases_gap,
       new_deaths = dc AS new_deaths_ok, new_recovered = rc AS new_recovered_ok,
       active = confirmed - deaths - recovered AS active_ok,
       ({sql_outcome_ratio('deaths', 'confirmed')} IS NOT DISTINCT FROM deaths_per_100_cases)
       AND ({sql_outcome_ratio('recovered', 'confirmed')}
            IS NOT DISTINCT FROM recovered_per_100_cases)
       AND ({sql_outcome_ratio('deaths', 'recovered')}
            IS NOT DISTINCT FROM deaths_per_100_recovered) AS ratios_ok
FROM s"""
