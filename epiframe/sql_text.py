"""Shared fragments of the DuckDB SQL that restates what the queries return.

The queries themselves run on Spark; these texts state their results
independently so tests can compare the two over the same tables.
"""

from __future__ import annotations

def sql_parse_date(text: str) -> str:
    """Day named by ``text`` in either accepted layout, else NULL."""
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({text}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({text}, '%Y/%m/%d') AS DATE) END")


SQL_PARSE_DATE = sql_parse_date("report_date")

# Conformed series rows.  Arrival instants are returned as plain UTC
# timestamps, as Spark returns them with a UTC session time zone.
SQL_SERIES = f"""
SELECT {SQL_PARSE_DATE} AS obs_date, country_region, province_state, confirmed, deaths,
       recovered, active, CAST(NULL AS BIGINT) AS new_cases, who_region, lat, lon AS long,
       CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM case_reports"""

# The current series: one row per place and day, latest restatement winning.
SQL_CURRENT = f"""
SELECT country_region, province_state, obs_date,
       arg_max_null(confirmed, k) AS confirmed, arg_max_null(deaths, k) AS deaths,
       arg_max_null(recovered, k) AS recovered, arg_max_null(active, k) AS active,
       arg_max_null(who_region, k) AS who_region, arg_max_null(lat, k) AS lat,
       arg_max_null(long, k) AS long, max(ingested_at) AS ingested_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY country_region, province_state, obs_date
          ORDER BY ingested_at NULLS FIRST, confirmed NULLS FIRST, deaths NULLS FIRST,
                   recovered NULLS FIRST, active NULLS FIRST, who_region NULLS FIRST,
                   lat NULLS FIRST, long NULLS FIRST) AS k
      FROM ({SQL_SERIES}) s WHERE obs_date IS NOT NULL) r
GROUP BY country_region, province_state, obs_date"""

# Country-day totals of the current series.
SQL_TOTALS = f"""
SELECT country_region, obs_date, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered,
       count(*) AS n_places
FROM ({SQL_CURRENT}) c GROUP BY country_region, obs_date"""


def sql_r2(num: str, den: str, scale: int = 1, digits: int = 2) -> str:
    """round(num * scale / den, digits) from the exact quotient, halves away from 0."""
    f = 10 ** digits
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END) * "
            f"CAST((2 * {f} * {scale} * abs(CAST({num} AS HUGEINT)) + abs(CAST({den} AS HUGEINT)))"
            f" // (2 * abs(CAST({den} AS HUGEINT))) AS DOUBLE) / {f} END)")


def sql_outcome_ratio(num: str, den: str) -> str:
    """Stored-ratio rule: 0 for 0/0, infinity for x/0, NULL for NULL operands."""
    return (f"(CASE WHEN ({num}) IS NULL OR ({den}) IS NULL THEN NULL "
            f"WHEN ({den}) = 0 THEN CASE WHEN ({num}) = 0 THEN 0.0 ELSE 'inf'::DOUBLE END "
            f"ELSE {sql_r2(num, den, 100)} END)")

# Reports per country and UTC arrival hour, with distinct places.
SQL_ARRIVALS_HOURLY = """
SELECT country_region, date_trunc('hour', CAST(ingested_at AS TIMESTAMP)) AS window_start,
       count(*) AS n_reports,
       count(DISTINCT coalesce(province_state, chr(0) || 'null')) AS n_places
FROM case_reports GROUP BY ALL"""

# Reports arriving more than seven full days after the described day ends.
SQL_LATE_ALERTS = f"""
SELECT country_region, province_state, obs_date, CAST(ingested_at AS TIMESTAMP) AS ingested_at,
       confirmed,
       (epoch_us(ingested_at) - (CAST(epoch(obs_date) AS BIGINT) + 86400) * 1000000)
         / 86400000000.0 AS lag_days
FROM (SELECT *, {SQL_PARSE_DATE} AS obs_date FROM case_reports) s
WHERE obs_date IS NOT NULL
  AND (epoch_us(ingested_at) - (CAST(epoch(obs_date) AS BIGINT) + 86400) * 1000000)
      > 7 * 86400000000"""


def sql_country_key(name: str) -> str:
    """Country-name key: lower case, single spaces, no leading 'the ', no trailing '*'."""
    spaced = f"trim(regexp_replace(lower({name}), '\\s+', ' ', 'g'))"
    return f"trim(regexp_replace(regexp_replace({spaced}, '^the ', ''), '\\*+$', ''))"
