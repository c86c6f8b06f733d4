"""Streaming jobs over arriving case reports.

Reports arrive as Parquet files in a folder.  Each job keeps its progress in
a checkpoint folder, so stopping and restarting continues where it left off:

* ``run_series_ingest`` merges every micro-batch into the keyed series
  table (``epiframe.sources.series_table``).  The merge is a deterministic
  maximum, so a micro-batch replayed after a failure changes nothing.
* ``run_arrival_counts`` counts each micro-batch per (country, arrival hour,
  place) and appends the counts with the batch's number to a month-partitioned
  table; readers add them up and skip repeated batches (``hourly_arrivals``).
* ``run_late_alerts`` filters late reports into a Parquet file sink, whose
  commit log makes its output exactly-once across restarts.

``available_now`` runs process everything present and stop, which is how
the batch-style entry points use them; without it the same queries run
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiframe.functions.dates import hours_after_day_end, parse_report_date
from epiframe.operators.conform import conform_series
from epiframe.operators.series import CURRENT_COLUMNS
from epiframe.session import work_path
from epiframe.sources import series_table
from epiframe.sources.files import write_partitioned
from epiframe.sources.tables import read_table


ARRIVAL_COUNTS = """country_region string, window_start timestamp, province_state string, n long, batch long,
    month date"""


def report_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Case reports arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run_series_ingest(stream: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep the keyed current-series table up to date from a report stream."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        series_table.upsert_series(spark, conform_series(batch), table_path)

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint)
              .queryName(f"series_ingest_{abs(hash(table_path)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), wait and available_now)


def arrival_counts(reports: DataFrame) -> DataFrame:
    """Count of reports per country, UTC arrival hour and place."""
    return (reports.groupBy("country_region", F.window("ingested_at", "1 hour").alias("w"),
                           "province_state")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("country_region", F.col("w.start").alias("window_start"),
                    "province_state", "n"))


def run_arrival_counts(stream: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Maintain per-(country, hour, place) arrival counts in an append-only table.

    No state is kept between micro-batches, so late rows count whenever they
    come.  A replayed micro-batch holds the same reports under the same number,
    and reading ignores the repetition.
    """
    key = ["country_region", "window_start", "province_state"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = (arrival_counts(batch).withColumn("batch", F.lit(batch_id).cast("long"))
                   .withColumn("month", F.trunc("window_start", "month")))
        write_partitioned(updates, table_path, "month", key, mode="append")

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), wait and available_now)


def place_counts(counts: DataFrame) -> DataFrame:
    """Reports per (country, hour, place) over all micro-batches, each counted once."""
    key = ["country_region", "window_start", "province_state"]
    return (counts.groupBy(*key, "batch").agg(F.max("n").alias("n"))
            .groupBy(*key).agg(F.sum("n").alias("n")))


def hourly_arrivals(counts: DataFrame) -> DataFrame:
    """Reports and distinct places per country and arrival hour.

    ``counts`` holds a row for every key and micro-batch, as the count table does.
    """
    return place_counts(counts).groupBy("country_region", "window_start").agg(
        F.sum("n").cast("long").alias("n_reports"), F.count(F.lit(1)).alias("n_places"))


def late_reports(stream: DataFrame, late_days: int = 7) -> DataFrame:
    """Reports arriving more than ``late_days`` full days after their day ends."""
    dated = stream.select("country_region", "province_state",
                          parse_report_date("report_date").alias("obs_date"),
                          "ingested_at", "confirmed")
    lag_days = hours_after_day_end("ingested_at", "obs_date") / F.lit(24.0)
    return (dated.where(F.col("obs_date").isNotNull())
            .withColumn("lag_days", lag_days)
            .where(F.col("lag_days") > late_days))


def run_late_alerts(stream: DataFrame, sink_path: str, checkpoint: str,
                    available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Append late-report alerts to an exactly-once Parquet file sink."""
    writer = (late_reports(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), wait and available_now)


def table_stream_path(data_dir: str, name: str) -> str:
    """Path that streams table ``name`` whether it is one file or a folder of parts.

    Spark's file stream source needs a folder unless its path is a glob, so
    the table name is written as a glob with one alternative: it matches the
    single file, or the folder whose part files are then streamed.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_table(spark, data_dir, "case_reports").schema
    return report_stream(spark, table_stream_path(data_dir, "case_reports"), schema)


def series_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the case reports into the keyed series table; return the table."""
    table = work_path(spark, "stream_series_table")
    run_series_ingest(_reports_stream(spark, data_dir), table,
                      work_path(spark, "stream_series_checkpoint"))
    return series_table.read_series_table(spark, table).select(*CURRENT_COLUMNS)


def report_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of case reports per country and arrival hour."""
    table = work_path(spark, "stream_arrivals_table")
    run_arrival_counts(_reports_stream(spark, data_dir), table,
                       work_path(spark, "stream_arrivals_checkpoint"))
    return hourly_arrivals(spark.read.schema(ARRIVAL_COUNTS).parquet(table))


def late_report_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming list of reports arriving more than seven days late."""
    sink = work_path(spark, "stream_late_alerts")
    run_late_alerts(_reports_stream(spark, data_dir), sink,
                    work_path(spark, "stream_late_checkpoint"))
    return spark.read.parquet(sink)
