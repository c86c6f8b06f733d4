"""Jobs that keep the series' past and check its reports and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import history
from epiframe.operators.outliers import unusual_counts
from epiframe.plans import current
from epiframe.plans.trends import series
from epiframe.session import work_path
from epiframe.sources.tables import read_table
from epiframe.sql_text import SQL_CURRENT, SQL_PARSE_DATE, SQL_SERIES


def series_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of the series to ``series_history`` and return it.

    ``epiframe.operators.history.series_as_of`` reads any past state back.
    """
    path = f"{out_dir or work_path(spark, 'series_history_job')}/series_history"
    rows = history.series_history(series(spark, data_dir))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


SQL_SERIES_HISTORY = f"""
WITH a AS (SELECT * FROM ({SQL_SERIES}) s WHERE obs_date IS NOT NULL QUALIFY row_number() OVER (
             PARTITION BY country_region, province_state, obs_date, ingested_at
             ORDER BY confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1),
b AS (SELECT *, row_number() OVER w AS n, lag(confirmed) OVER w AS c, lag(deaths) OVER w AS d, lag(recovered) OVER w AS r
      FROM a WINDOW w AS (PARTITION BY country_region, province_state, obs_date ORDER BY ingested_at))
SELECT country_region, province_state, obs_date, CAST(row_number() OVER w AS INTEGER) AS revision,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to, confirmed, deaths, recovered
FROM b WHERE n = 1 OR confirmed IS DISTINCT FROM c OR deaths IS DISTINCT FROM d OR recovered IS DISTINCT FROM r
WINDOW w AS (PARTITION BY country_region, province_state, obs_date ORDER BY ingested_at)"""


def series_validation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every case report for contradictions and count them per country and rule.

    Writes ``validated_reports``, and ``quarantined_reports`` with all rules that each breaks.
    """
    out = out_dir or work_path(spark, "series_validation_job")
    judged = history.judged_reports(read_table(spark, data_dir, "case_reports"))
    judged.where("size(broken_rules) = 0").drop("broken_rules").write.parquet(f"{out}/validated_reports")
    judged.where("size(broken_rules) > 0").write.parquet(f"{out}/quarantined_reports")
    return history.broken_rule_counts(judged)


SQL_SERIES_VALIDATION = f"""
WITH j AS (
  SELECT country_region, [obs_date IS NULL, obs_date > CAST(CAST(ingested_at AS TIMESTAMP) AS DATE), confirmed IS NULL,
                          coalesce(least(confirmed, deaths, recovered) < 0, false),
                          coalesce(deaths, 0) + coalesce(recovered, 0) > confirmed,
                          active <> confirmed - deaths - recovered] AS broken
  FROM (SELECT *, {SQL_PARSE_DATE} AS obs_date FROM case_reports) s),
r AS (SELECT country_region, unnest(['no_date', 'future_date', 'no_confirmed', 'negative_count', 'outcomes_exceed_cases',
                                     'active_mismatch']) AS rule, unnest(broken) AS broken FROM j)
SELECT country_region, rule, count(*) AS n_reports, count(*) FILTER (WHERE broken) AS n_broken FROM r GROUP BY ALL"""


def unusual_counts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """List daily counts that look like typing errors, backlogs or corrections.

    Writes the list to ``unusual_counts`` for people to review, and returns it.
    """
    path = f"{out_dir or work_path(spark, 'unusual_counts_job')}/unusual_counts"
    rows = unusual_counts(current.place_daily_changes(spark, data_dir))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


SQL_UNUSUAL_COUNTS = f"""
WITH c AS (SELECT country_region, province_state, obs_date, confirmed, confirmed - lag(confirmed) OVER (
             PARTITION BY country_region, province_state ORDER BY obs_date) AS new_cases FROM ({SQL_CURRENT}) s),
n AS (SELECT a.*, b.new_cases AS x FROM c a JOIN c b ON a.country_region = b.country_region
        AND a.province_state IS NOT DISTINCT FROM b.province_state AND abs(a.obs_date - b.obs_date) BETWEEN 1 AND 14
      WHERE a.new_cases IS NOT NULL AND b.new_cases IS NOT NULL),
m AS (SELECT *, median(x) OVER (PARTITION BY country_region, province_state, obs_date) AS usual_new_cases FROM n),
s AS (SELECT country_region, province_state, obs_date, confirmed, new_cases, usual_new_cases,
             greatest(median(abs(x - usual_new_cases)), 1.0) AS usual_spread
      FROM m GROUP BY ALL HAVING count(*) >= 14)
SELECT *, (new_cases - usual_new_cases) / usual_spread AS score FROM s
WHERE abs((new_cases - usual_new_cases) / usual_spread) > 10"""
