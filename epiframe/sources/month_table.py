"""The current series as plain month partitions, replaced a month at a time.

Every write puts the whole months that it touches into a folder of its own and then appends one small file to
the table's manifest, which says where each month now stands.  That file is the write's only visible
step: readers see all of the write or nothing of it, and nothing is ever deleted or changed in place.  One
writer at a time may write to a table.

    <path>/data/written=<id>/obs_month=2020-03-01/...
    <path>/manifest/...          version, obs_month, written
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.series import CURRENT_COLUMNS, current_series
from epiframe.sources.files import write_partitioned
from epiframe.sources.series_table import CLUSTER, MONTH, SCHEMA, with_month

MANIFEST = "version long, obs_month date, written string"


def read_manifest(spark: SparkSession, path: str) -> dict[datetime.date, tuple[int, str]]:
    """The version and write in which each month stands; one row a month, so it fits the driver."""
    try:
        entries = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = entries.groupBy(MONTH).agg(F.max(F.struct("version", "written")).alias("latest"))
    return {r[MONTH]: tuple(r["latest"]) for r in latest.collect()}


def _read(spark: SparkSession, path: str, manifest: dict[datetime.date, tuple[int, str]]) -> DataFrame:
    if not manifest:
        return spark.createDataFrame([], SCHEMA)
    folders = [f"{path}/data/written={written}/{MONTH}={month}" for month, (_, written) in sorted(manifest.items())]
    rows = spark.read.schema(SCHEMA).option("basePath", f"{path}/data").parquet(*folders)
    return rows.select(*CURRENT_COLUMNS, MONTH)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows as written, one per place and day, with their month; none before the first write."""
    return _read(spark, path, read_manifest(spark, path))


def write_months(spark: SparkSession, series: DataFrame, path: str) -> None:
    """Merge conformed series rows into the table at ``path``, replacing the months they touch.

    Those months are read, merged by the rule of the current series and written anew; the other
    months are neither read nor written.  Undated rows are left out.
    """
    manifest = read_manifest(spark, path)
    new = with_month(current_series(series))
    # One value a month: a short list, however many rows there are.
    touched = [r[MONTH] for r in with_month(series.where("obs_date is not null")).select(MONTH).distinct().collect()]
    if not touched:
        return
    old = _read(spark, path, {m: manifest[m] for m in touched if m in manifest})
    written = uuid.uuid4().hex
    write_partitioned(with_month(current_series(old.select(*CURRENT_COLUMNS).unionByName(new.drop(MONTH)))),
                      f"{path}/data/written={written}", MONTH, CLUSTER)
    version = max((v for v, _ in manifest.values()), default=0) + 1
    entries = spark.createDataFrame([(version, month, written) for month in touched], MANIFEST)
    entries.coalesce(1).write.mode("append").parquet(f"{path}/manifest")
