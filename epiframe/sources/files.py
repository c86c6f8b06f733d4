"""File sinks: CSV exports and appended or month-partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that make an export read back as the same rows: NULL as NA,
# quotes escaped by doubling, no trimming of leading or trailing spaces.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string"]


def write_csv_export(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write ``df`` to the new folder ``path`` as CSV with a header and NA for NULL.

    An existing ``path`` is an error, never replaced.  ``single_file`` writes
    one part file, for exports whose size is bounded (reports and chart
    datasets); large outputs should leave it off.  The text ``NA`` is written
    as ``\\NA``, since a reader cannot tell it from NULL even when it is quoted.
    """
    marked = df.withColumns({c: F.regexp_replace(c, r"\A(\\*NA)\z", r"\\$1") for c in _text_columns(df)})
    out = marked.coalesce(1) if single_file else marked
    out.write.mode("errorifexists").options(**CSV_EXPORT_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export written by ``write_csv_export`` with a known schema."""
    rows = (spark.read.options(**CSV_EXPORT_OPTIONS).option("mode", "FAILFAST")
            .option("multiLine", "true")
            .schema(schema).csv(path))
    return rows.withColumns({c: F.regexp_replace(c, r"\A\\(\\*NA)\z", "$1") for c in _text_columns(rows)})


def append_table(df: DataFrame, path: str) -> str:
    """Append ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_col: str,
                      cluster_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    """Write ``df`` partitioned by ``partition_col``.

    ``mode`` is ``errorifexists`` (a new table) or ``append`` (new files
    beside the existing ones); existing files are never replaced.  Rows are
    first range-partitioned by the partition column and then ``cluster_by``:
    each task writes a contiguous key range, so it touches one or two
    partition folders instead of all of them, while a large partition value
    is still spread over several tasks.
    """
    if mode not in ("errorifexists", "append"):
        raise ValueError(f"unsupported write mode {mode!r}")
    clustered = df.repartitionByRange(partition_col, *cluster_by)
    clustered.write.mode(mode).partitionBy(partition_col).parquet(path)
    return path


def load_csv(spark: SparkSession, path: str, schema, mode: str = "FAILFAST") -> DataFrame:
    """Read a CSV file with a header into a typed table by position.

    Empty fields become NULL and ``inf`` is read as infinity; with the
    default mode a malformed row fails the load.
    """
    return (spark.read.option("header", "true").option("mode", mode)
            .option("positiveInf", "inf").option("enforceSchema", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .schema(schema).csv(path))


def bulk_load_csv(spark: SparkSession, path: str, schema, table_path: str) -> str:
    """Append a CSV file to a typed Parquet table, columns taken by position.

    The load is all or nothing: a malformed row fails it before anything is
    appended.
    """
    return append_table(load_csv(spark, path, schema), table_path)


def preview_csv_files(spark: SparkSession, paths, n: int = 3) -> dict[str, DataFrame | None]:
    """The first ``n`` rows of each CSV file with inferred types.

    A missing file maps to None instead of failing the others.  Inference
    reads the file, so this is meant for a look at a few files, not for
    loading them.
    """
    from pyspark.errors import AnalysisException

    previews: dict[str, DataFrame | None] = {}
    for path in paths:
        try:
            previews[path] = (spark.read.option("header", "true")
                              .option("inferSchema", "true").csv(path).limit(n))
        except AnalysisException:
            previews[path] = None
    return previews
