"""Named Parquet tables in a data folder, and SQL over them.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the query finally uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The tables the surveillance jobs read.
SURVEILLANCE_TABLES = ("case_reports", "report_lines", "population_snapshot",
                       "case_snapshot", "world_daily")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Whole table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str,
                   names: Iterable[str] = SURVEILLANCE_TABLES) -> None:
    """Expose tables as temporary views under their own names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def query_scan(spark: SparkSession, data_dir: str, sql: str,
               names: Iterable[str] = SURVEILLANCE_TABLES) -> DataFrame:
    """Result of user-edited SQL over the loaded tables."""
    register_views(spark, data_dir, names)
    return spark.sql(sql)


def jdbc_scan(spark: SparkSession, url: str, table: str | None = None,
              query: str | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, **options: str) -> DataFrame:
    """A whole database table or query result read over JDBC.

    With a numeric ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries that run in parallel on executors.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if table is not None:
        reader = reader.option("dbtable", table)
    if query is not None:
        reader = reader.option("query", query)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
