"""Sets of CSV datasets published together, each release replacing the one before.

Every release goes into a folder of its own; then one small file in the manifest names it.  That file is
the only visible step: readers get a whole release, the earlier one if publishing fails half-way.
Nothing is deleted or changed in place.  One writer at a time may publish to a path.

    <path>/releases/<id>/<dataset>/...
    <path>/manifest/...          version, release, dataset, columns
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiframe.sources.files import read_csv_export, write_csv_export

MANIFEST = "version long, release string, dataset string, columns string"


def _latest(spark: SparkSession, path: str) -> list[Row]:
    """The manifest's rows for the newest release, one a dataset; none before the first."""
    try:
        entries = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return entries.where(F.col("version") == entries.select(F.max("version")).scalar()).collect()


def publish(datasets: dict[str, DataFrame], path: str) -> None:
    """Write ``datasets`` (at least one) as the release that readers of ``path`` get from now on."""
    spark = next(iter(datasets.values())).sparkSession
    version = max((r.version for r in _latest(spark, path)), default=0) + 1
    release = uuid.uuid4().hex
    for name, rows in datasets.items():
        write_csv_export(rows, f"{path}/releases/{release}/{name}", single_file=False)
    entries = [(version, release, name, rows.schema.json()) for name, rows in datasets.items()]
    spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def read_release(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The datasets of the newest release by name, with the types they were published with."""
    return {r.dataset: read_csv_export(spark, f"{path}/releases/{r.release}/{r.dataset}",
                                       StructType.fromJson(json.loads(r.columns))) for r in _latest(spark, path)}
