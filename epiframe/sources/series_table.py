"""A keyed series table on Parquet, partitioned by month of observation.

The table is append-only.  Merging a batch appends the batch's own winners
(one row per place and day) to the months the batch covers; reading resolves
every place and day to the winner over all appended versions with the
current-series rule.  The rule is a deterministic maximum, so merging
batches in any order, or merging one batch twice (a micro-batch replayed
after a failure), reads back as the same table, and no file is ever
rewritten or removed.  Older versions of restated days stay on disk until
the table is compacted into a new path (``compact_series_table``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.series import CURRENT_COLUMNS, current_series
from epiframe.sources.files import write_partitioned

MONTH = "obs_month"
CLUSTER = ("country_region", "province_state", "obs_date")
SCHEMA = """country_region string, province_state string, obs_date date, confirmed long, deaths long,
    recovered long, active long, who_region string, lat double, long double, ingested_at timestamp, obs_month date"""


def with_month(df: DataFrame) -> DataFrame:
    """Add the first day of the observation month."""
    return df.withColumn(MONTH, F.trunc("obs_date", "month"))


def read_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """Every appended version, or None when nothing has been written yet."""
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_series_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows, one per place and day, with their month; none before the first write.

    A filter on ``obs_month`` still prunes partitions: the month is kept as
    a grouping column of the resolution, so the filter reaches the scan.
    """
    versions = read_versions(spark, path)
    if versions is None:
        return spark.createDataFrame([], SCHEMA)
    return current_series(versions.select(*CURRENT_COLUMNS, MONTH), carried=(MONTH,))


def upsert_series(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge conformed series rows into the keyed table at ``path``.

    Only dated rows enter.  The batch is reduced to its own winners first,
    so a batch that restates a day many times appends one row for it.
    """
    write_partitioned(with_month(current_series(batch)), path, MONTH, CLUSTER, mode="append")


def compact_series_table(spark: SparkSession, path: str, new_path: str) -> str:
    """Write the table's current rows, one version per key, to ``new_path``."""
    if read_versions(spark, path) is None:
        raise ValueError(f"no series table at {path}")
    return write_partitioned(read_series_table(spark, path), new_path, MONTH, CLUSTER)
