"""Publishing the result tables as one release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from epiframe.plans import snapshots, trends
from epiframe.session import work_path
from epiframe.sources.releases import publish, read_release


def long_form(datasets: dict[str, DataFrame]) -> DataFrame:
    """(dataset, country_region, metric, value): every number of ``datasets`` that is not NULL."""
    parts = []
    for name, rows in datasets.items():
        numbers = [c.name for c in rows.schema if isinstance(c.dataType, NumericType)]
        wide = rows.select("country_region", *[F.col(c).cast("double").alias(c) for c in numbers])
        parts.append(wide.unpivot("country_region", numbers, "metric", "value")
                     .where("value is not null").select(F.lit(name).alias("dataset"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def results_release_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the epidemiology table, the country metrics and the trend summary together.

    A release at the same ``out_dir`` is replaced for its readers in one step.  Returns the published
    figures in long form.
    """
    out = out_dir or work_path(spark, "results_release_job")
    publish({"epi_table": snapshots.epidemiology_table(spark, data_dir),
             "summary_metrics": snapshots.country_metrics(spark, data_dir),
             "country_summary": trends.country_trend_summary(spark, data_dir)}, out)
    return long_form(read_release(spark, out))


def _sql_long_form(name: str, sql: str, text: str) -> str:
    return f"""SELECT '{name}' AS dataset, country_region, metric, value FROM (
  UNPIVOT (SELECT country_region, CAST(COLUMNS(* EXCLUDE (country_region, {text})) AS DOUBLE) FROM ({sql}) q)
  ON COLUMNS(* EXCLUDE (country_region)) INTO NAME metric VALUE value)"""


SQL_RELEASED_FIGURES = "\nUNION ALL\n".join([
    _sql_long_form("epi_table", snapshots.EPIDEMIOLOGY_TABLE_SQL, "continent"),
    _sql_long_form("summary_metrics", snapshots.COUNTRY_METRICS_SQL, "continent"),
    _sql_long_form("country_summary", trends.COUNTRY_TREND_SUMMARY_SQL, "latest_date"),
])
