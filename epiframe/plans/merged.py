"""Jobs that bring differently named sources together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import merge
from epiframe.operators.exports import parse_export_lines
from epiframe.plans.exports import CSV_BULK_LOAD_SQL
from epiframe.session import work_path
from epiframe.sources.tables import read_table
from epiframe.sql_text import SQL_CURRENT

MERGED_COLUMNS = ["country_region", "province_state", "obs_date", "source", "confirmed", "deaths", "recovered", "active",
                  "who_region", "lat", "long", "ingested_at", "line_id", "file_name", "new_cases", "new_cases_7d",
                  "deaths_7d"]


def merged_sources_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One series of the case reports and the raw CSV exports, with the trends of each place.

    A report stands before an export line of the same place and day.  Writes ``merged_series``
    and ``invalid_lines``, the export lines set aside with their reasons, and returns the series.
    """
    out = out_dir or work_path(spark, "merged_sources_job")
    exported, invalid = parse_export_lines(read_table(spark, data_dir, "report_lines"), keep=("file_name",))
    invalid.write.parquet(f"{out}/invalid_lines")
    merged = merge.merge_sources({"reports": read_table(spark, data_dir, "case_reports"),
                                  "exports": exported.withColumnRenamed("obs_date", "date")})
    rows = merge.with_place_trends(merged).select(*MERGED_COLUMNS)
    rows.write.parquet(f"{out}/merged_series")
    return spark.read.schema(rows.schema).parquet(f"{out}/merged_series")


SQL_MERGED_SOURCES = f"""
WITH x AS (SELECT e.*, file_name FROM ({CSV_BULK_LOAD_SQL}) e JOIN report_lines USING (line_id)),
c AS ({SQL_CURRENT}),
u AS (SELECT country_region, province_state, obs_date, 'reports' AS source, confirmed, deaths, recovered, active,
             who_region, lat, long, ingested_at, CAST(NULL AS BIGINT) AS line_id, CAST(NULL AS VARCHAR) AS file_name FROM c
      UNION ALL
      SELECT country_region, province_state, obs_date, 'exports', confirmed, deaths, recovered, active, who_region, lat,
             long, NULL, line_id, file_name FROM x
      WHERE NOT EXISTS (FROM c WHERE c.country_region IS NOT DISTINCT FROM x.country_region
                        AND c.province_state IS NOT DISTINCT FROM x.province_state AND c.obs_date = x.obs_date)
      QUALIFY row_number() OVER (PARTITION BY country_region, province_state, obs_date ORDER BY line_id DESC) = 1),
d AS (SELECT *, confirmed - lag(confirmed) OVER w AS new_cases, deaths - lag(deaths) OVER w AS dead
      FROM u WINDOW w AS (PARTITION BY country_region, province_state ORDER BY obs_date))
SELECT * EXCLUDE (dead), avg(new_cases) OVER f AS new_cases_7d, avg(dead) OVER f AS deaths_7d
FROM d WINDOW f AS (PARTITION BY country_region, province_state ORDER BY obs_date
                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def name_suffix_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed pairs of snapshot country names that mean one country although no spelling rule may merge them."""
    return merge.reviewed_matches(*(read_table(spark, data_dir, t) for t in
                                    ("name_reviews", "population_snapshot", "case_snapshot")))


SQL_NAME_MATCHES = """
SELECT population_name, case_name, CAST(r.reviewed_at AS TIMESTAMP) AS reviewed_at, total_cases, c.confirmed
FROM (SELECT * FROM name_reviews QUALIFY row_number() OVER (
          PARTITION BY population_name, case_name ORDER BY reviewed_at DESC, review_id DESC) = 1) r
JOIN population_snapshot p ON p.country_region = population_name
JOIN case_snapshot c ON c.country_region = case_name
WHERE decision = 'same'"""
