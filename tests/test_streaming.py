"""Streaming jobs: stop and restart over arriving files gives the batch answer."""

import os
import tempfile

from pyspark.sql import functions as F

from epiframe.operators.conform import conform_series
from epiframe.operators.series import CURRENT_COLUMNS, current_series
from epiframe.sources import series_table
from epiframe.streaming import ingest


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def _arrive(spark, data_root):
    """Split the odd reports into arrival files: two now, two later."""
    reports = spark.read.parquet(os.path.join(data_root, "odd", "case_reports.parquet"))
    bucket = F.pmod(F.hash("country_region", "report_date", "ingested_at"), F.lit(4))
    staged = tempfile.mkdtemp(prefix="arrivals-")
    for i in range(4):
        reports.where(bucket == i).coalesce(1).write.parquet(os.path.join(staged, f"part{i}"))
    incoming = tempfile.mkdtemp(prefix="incoming-")
    return reports, staged, incoming


def _publish(staged, incoming, parts):
    for i in parts:
        src = os.path.join(staged, f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(incoming, f"p{i}-{name}"))


def _stream(spark, reports, incoming):
    return ingest.report_stream(spark, incoming, reports.schema, max_files_per_trigger=1)


def test_series_ingest_restart(spark, data_root):
    reports, staged, incoming = _arrive(spark, data_root)
    work = tempfile.mkdtemp(prefix="ingest-")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _publish(staged, incoming, [0, 1])
    ingest.run_series_ingest(_stream(spark, reports, incoming), table, ckpt)
    _publish(staged, incoming, [2, 3])
    ingest.run_series_ingest(_stream(spark, reports, incoming), table, ckpt)
    ingest.run_series_ingest(_stream(spark, reports, incoming), table, ckpt)
    current = series_table.read_series_table(spark, table).select(*CURRENT_COLUMNS)
    got = sorted((tuple(r) for r in current.collect()), key=_key)
    want = sorted((tuple(r) for r in current_series(conform_series(reports)).collect()), key=_key)
    assert got == want


def test_arrival_counts_restart_without_double_counting(spark, data_root):
    reports, staged, incoming = _arrive(spark, data_root)
    work = tempfile.mkdtemp(prefix="hourly-")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _publish(staged, incoming, [0, 2])
    ingest.run_arrival_counts(_stream(spark, reports, incoming), table, ckpt)
    _publish(staged, incoming, [1, 3])
    ingest.run_arrival_counts(_stream(spark, reports, incoming), table, ckpt)
    # A micro-batch that is written again after a failure changes nothing.
    counts = spark.read.parquet(table)
    counts = counts.unionByName(counts.where("batch = 1"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in ingest.hourly_arrivals(counts).collect()}
    hour = F.date_trunc("hour", "ingested_at")
    want = {(r[0], r[1]): (r[2], r[3]) for r in reports.groupBy("country_region", hour.alias("h"))
            .agg(F.count(F.lit(1)),
                 F.count_distinct(F.coalesce("province_state", F.lit("\u0000"))))
            .collect()}
    assert got == want


def test_late_alerts_restart_without_repeats(spark, data_root):
    reports, staged, incoming = _arrive(spark, data_root)
    work = tempfile.mkdtemp(prefix="late-")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    _publish(staged, incoming, [3])
    ingest.run_late_alerts(_stream(spark, reports, incoming), sink, ckpt)
    _publish(staged, incoming, [0, 1, 2])
    ingest.run_late_alerts(_stream(spark, reports, incoming), sink, ckpt)
    ingest.run_late_alerts(_stream(spark, reports, incoming), sink, ckpt)
    got = spark.read.parquet(sink)
    want = ingest.late_reports(reports)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_table_streams_as_file_or_folder(spark, data_root, tmp_path):
    # The same table stored as one Parquet file and as a folder of part files.
    single = os.path.join(data_root, "sf0.001")
    folder = tmp_path / "data"
    spark.read.parquet(os.path.join(single, "case_reports.parquet")).repartition(3) \
        .write.parquet(str(folder / "case_reports.parquet"))
    expected = spark.read.parquet(os.path.join(single, "case_reports.parquet")).count()
    for data_dir in (single, str(folder)):
        schema = spark.read.parquet(os.path.join(data_dir, "case_reports.parquet")).schema
        counts = []
        query = (ingest.report_stream(spark, ingest.table_stream_path(data_dir, "case_reports"),
                                      schema)
                 .writeStream.foreachBatch(lambda batch, _: counts.append(batch.count()))
                 .option("checkpointLocation", str(tmp_path / f"ck{len(data_dir)}"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert sum(counts) == expected
