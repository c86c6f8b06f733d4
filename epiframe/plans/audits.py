"""Audit queries: day texts, names, copies, restatements, latency, presence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import audits
from epiframe.operators.conform import conform_series
from epiframe.sources.tables import SURVEILLANCE_TABLES, read_table
from epiframe.sql_text import SQL_PARSE_DATE, SQL_SERIES, sql_country_key


def _reports(spark, data_dir):
    return read_table(spark, data_dir, "case_reports")


def date_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct day text in the case reports, parsed and counted."""
    return audits.date_text_audit(_reports(spark, data_dir))


DATE_TEXT_AUDIT_SQL = f"""
SELECT report_date AS date_text, {SQL_PARSE_DATE} AS obs_date,
       CASE WHEN {SQL_PARSE_DATE} IS NULL THEN 'invalid'
            WHEN regexp_full_match(report_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'iso'
            ELSE 'slash' END AS layout,
       count(*) AS n_rows
FROM case_reports GROUP BY report_date"""


def unmatched_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names missing from at least one of the three sources."""
    return audits.unmatched_country_names(_reports(spark, data_dir),
                                          read_table(spark, data_dir, "population_snapshot"),
                                          read_table(spark, data_dir, "case_snapshot"))


UNMATCHED_COUNTRY_NAMES_SQL = """
WITH s AS (SELECT country_region, count(*) AS n FROM case_reports GROUP BY country_region),
n AS (SELECT country_region FROM s UNION SELECT country_region FROM population_snapshot
      UNION SELECT country_region FROM case_snapshot)
SELECT n.country_region, s.n IS NOT NULL AS in_series,
       n.country_region IN (SELECT country_region FROM population_snapshot) AS in_population,
       n.country_region IN (SELECT country_region FROM case_snapshot) AS in_case,
       coalesce(s.n, 0) AS series_rows
FROM n LEFT JOIN s ON n.country_region = s.country_region
WHERE NOT (s.n IS NOT NULL
           AND n.country_region IN (SELECT country_region FROM population_snapshot)
           AND n.country_region IN (SELECT country_region FROM case_snapshot))"""


def country_name_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country name of the three sources with its key and canonical spelling."""
    return audits.country_name_aliases(_reports(spark, data_dir),
                                       read_table(spark, data_dir, "population_snapshot"),
                                       read_table(spark, data_dir, "case_snapshot"))


COUNTRY_NAME_ALIASES_SQL = f"""
WITH s AS (SELECT country_region, count(*) AS n FROM case_reports GROUP BY country_region),
n AS (SELECT country_region FROM s UNION SELECT country_region FROM population_snapshot
      UNION SELECT country_region FROM case_snapshot),
f AS (SELECT n.country_region, {sql_country_key('n.country_region')} AS name_key,
             s.n IS NOT NULL AS in_series,
             n.country_region IN (SELECT country_region FROM population_snapshot) AS in_population,
             n.country_region IN (SELECT country_region FROM case_snapshot) AS in_case,
             coalesce(s.n, 0) AS series_rows
      FROM n LEFT JOIN s ON n.country_region = s.country_region),
k AS (SELECT name_key, count(*) AS n_spellings,
             max(in_series::INT) + max(in_population::INT) + max(in_case::INT) AS key_sources,
             arg_min(country_region, (CASE WHEN in_case THEN 0 WHEN in_population THEN 1
                                           ELSE 2 END, country_region)) AS canonical_name
      FROM f GROUP BY name_key)
SELECT f.country_region, f.name_key, k.canonical_name, k.n_spellings, f.in_series,
       f.in_population, f.in_case, f.series_rows, k.key_sources
FROM f JOIN k USING (name_key)"""


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-report rows occurring more than once, with their copy count."""
    return audits.duplicate_reports(_reports(spark, data_dir))


DUPLICATE_REPORTS_SQL = """
SELECT province_state, country_region, lat, lon, report_date, confirmed, deaths, recovered,
       active, who_region, CAST(ingested_at AS TIMESTAMP) AS ingested_at, count(*) AS n_copies
FROM case_reports GROUP BY ALL HAVING count(*) >= 2"""


def restated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and days reported more than once with differing values."""
    return audits.restated_reports(_reports(spark, data_dir))


RESTATED_REPORTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM case_reports),
s AS (SELECT *, {SQL_PARSE_DATE} AS obs_date, lon AS long FROM d),
r AS (SELECT *,
        row_number() OVER (PARTITION BY country_region, province_state, obs_date
                           ORDER BY ingested_at, confirmed NULLS FIRST) AS first_rank,
        row_number() OVER (PARTITION BY country_region, province_state, obs_date
                           ORDER BY ingested_at DESC NULLS LAST, confirmed DESC NULLS LAST,
                                    deaths DESC NULLS LAST, recovered DESC NULLS LAST,
                                    active DESC NULLS LAST, who_region DESC NULLS LAST,
                                    lat DESC NULLS LAST, long DESC NULLS LAST) AS last_rank
      FROM s WHERE obs_date IS NOT NULL)
SELECT country_region, province_state, obs_date, count(*) AS n_versions,
       CAST(min(ingested_at) AS TIMESTAMP) AS first_ingested,
       CAST(max(ingested_at) AS TIMESTAMP) AS last_ingested,
       arg_max_null(confirmed, first_rank = 1) AS first_confirmed,
       arg_max_null(confirmed, last_rank = 1) AS last_confirmed
FROM r GROUP BY country_region, province_state, obs_date HAVING count(*) >= 2"""


def report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, how many hours after the described day reports arrive."""
    return audits.report_latency(conform_series(_reports(spark, data_dir)))


REPORT_LATENCY_SQL = f"""
WITH s AS (
  SELECT country_region,
         (epoch_us(ingested_at) - (CAST(epoch(obs_date) AS BIGINT) + 86400) * 1000000)
           / 3600000000.0 AS lag
  FROM ({SQL_SERIES}) x WHERE obs_date IS NOT NULL)
SELECT country_region, count(*) AS n_rows, count(*) FILTER (WHERE lag > 48) AS n_late,
       max(lag) AS max_lag_hours, avg(lag) AS mean_lag_hours
FROM s GROUP BY country_region"""


def column_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of each source table: rows, NULLs and whether it holds values."""
    return audits.column_presence({t: read_table(spark, data_dir, t)
                                   for t in SURVEILLANCE_TABLES})


def approx_places_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct reporting places per country."""
    return audits.approx_places_per_country(_reports(spark, data_dir))


APPROX_PLACES_PER_COUNTRY_SQL = """
SELECT country_region, count(DISTINCT coalesce(province_state, chr(0) || 'null'))
       AS places_approx
FROM case_reports GROUP BY country_region"""


# Columns of the surveillance tables, in stored order, with their floating
# columns marked (NaN counts as missing there).
_TABLE_COLUMNS = {
    "case_reports": ["province_state", "country_region", "lat*", "lon*", "report_date",
                     "confirmed", "deaths", "recovered", "active", "who_region", "ingested_at"],
    "report_lines": ["line_id", "file_name", "line_no", "line"],
    "population_snapshot": ["country_region", "continent", "population", "total_cases",
                            "new_cases", "total_deaths", "new_deaths", "total_recovered",
                            "new_recovered", "active_cases", "serious_critical",
                            "tot_cases_1m_pop*", "deaths_1m_pop*", "total_tests",
                            "tests_1m_pop*", "who_region"],
    "case_snapshot": ["country_region", "confirmed", "deaths", "recovered", "active",
                      "new_cases", "new_deaths", "new_recovered", "deaths_per_100_cases*",
                      "recovered_per_100_cases*", "deaths_per_100_recovered*",
                      "confirmed_last_week", "week_change", "week_pct_increase*", "who_region"],
    "world_daily": ["obs_date", "confirmed", "deaths", "recovered", "active", "new_cases",
                    "new_deaths", "new_recovered", "deaths_per_100_cases*",
                    "recovered_per_100_cases*", "deaths_per_100_recovered*", "n_countries"],
}


def _column_presence_sql() -> str:
    parts = []
    for table, cols in _TABLE_COLUMNS.items():
        for c in cols:
            name = c.rstrip("*")
            missing = f"{name} IS NULL" + (f" OR isnan({name})" if c.endswith("*") else "")
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, "
                f"count(*) FILTER (WHERE {missing}) AS n_null, "
                f"count(*) FILTER (WHERE {missing}) < count(*) AS present FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PRESENCE_SQL = _column_presence_sql()
