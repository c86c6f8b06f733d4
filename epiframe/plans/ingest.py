"""Maintaining the current series as a table: upserts and month partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators.series import CURRENT_COLUMNS
from epiframe.plans.trends import series
from epiframe.session import work_path
from epiframe.sources import month_table, series_table
from epiframe.sql_text import SQL_CURRENT


def series_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the case reports into a keyed series table and return its rows."""
    path = path or work_path(spark, "series_table")
    series_table.upsert_series(spark, series(spark, data_dir), path)
    return series_table.read_series_table(spark, path).select(*CURRENT_COLUMNS)


SERIES_UPSERT_SQL = SQL_CURRENT


def series_partitioned_export(spark: SparkSession, data_dir: str,
                              path: str | None = None) -> DataFrame:
    """Write the current series partitioned by observation month; read it back.

    Exporting newer reports into an existing export replaces the months they
    touch and leaves the others as they were.
    """
    path = path or work_path(spark, "series_by_month")
    month_table.write_months(spark, series(spark, data_dir), path)
    return month_table.read_months(spark, path)


SERIES_PARTITIONED_EXPORT_SQL = (
    f"SELECT *, CAST(date_trunc('month', obs_date) AS DATE) AS obs_month "
    f"FROM ({SQL_CURRENT}) c")
