"""The keyed series table, month partitions, CSV round trips and JDBC reads."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.dates import parse_report_date
from epiframe.operators.conform import conform_series
from epiframe.operators.series import CURRENT_COLUMNS, current_series
from epiframe.plans import ingest
from epiframe.sources import files, month_table, series_table, tables


def _reports(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "case_reports.parquet"))


def _sorted(df):
    return sorted((tuple(r) for r in df.select(*CURRENT_COLUMNS).collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_upsert_is_order_independent_and_idempotent(spark, data_root):
    series = conform_series(_reports(spark, data_root))
    expected = _sorted(current_series(series))
    # Split by arrival time into three batches and merge them out of order.
    t1 = dt.datetime(2020, 5, 1)
    t2 = dt.datetime(2020, 9, 1)
    batches = [series.where(F.col("ingested_at") < t1),
               series.where((F.col("ingested_at") >= t1) & (F.col("ingested_at") < t2)),
               series.where(F.col("ingested_at") >= t2)]
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")
    for b in (batches[2], batches[0], batches[1]):
        series_table.upsert_series(spark, b, path)
    assert _sorted(series_table.read_series_table(spark, path)) == expected
    series_table.upsert_series(spark, batches[1], path)
    assert _sorted(series_table.read_series_table(spark, path)) == expected
    compact = os.path.join(os.path.dirname(path), "compact")
    series_table.compact_series_table(spark, path, compact)
    assert _sorted(spark.read.parquet(compact)) == expected
    assert spark.read.parquet(compact).count() == len(expected)


def test_upsert_adds_files_only_to_touched_months_and_removes_none(spark, data_root):
    series = conform_series(_reports(spark, data_root))
    path = os.path.join(tempfile.mkdtemp(prefix="months-"), "table")
    series_table.upsert_series(spark, series, path)
    before = {d: sorted(os.listdir(os.path.join(path, d)))
              for d in os.listdir(path) if d.startswith("obs_month=")}
    march = series.where(F.trunc("obs_date", "month") == F.lit(dt.date(2020, 3, 1)))
    series_table.upsert_series(spark, march.limit(5), path)
    after = {d: sorted(os.listdir(os.path.join(path, d)))
             for d in os.listdir(path) if d.startswith("obs_month=")}
    changed = {d for d in before if before[d] != after[d]}
    assert changed == {"obs_month=2020-03-01"}
    assert all(set(before[d]) <= set(after[d]) for d in before)


def test_csv_export_round_trip(spark):
    # Invented values: infinity, a blank, a quoted comma, a trailing space, an accent, the mark for NULL, a line break.
    schema = T.StructType([T.StructField("country_region", T.StringType()),
                           T.StructField("ratio", T.DoubleType()),
                           T.StructField("n", T.LongType()),
                           T.StructField("day", T.DateType())])
    data = [("Land, Republic of", float("inf"), 1, dt.date(2020, 1, 2)),
            ("Brunei ", None, None, None), ("Côte", 1.5, 3, dt.date(2020, 12, 31)),
            ('Say "hi"', 0.0, 0, dt.date(2020, 2, 29)), ("NA", 1.0, 4, None), ("\\NA", 1.0, 5, None),
            ("two\nlines", None, 6, None)]
    df = spark.createDataFrame(data, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    files.write_csv_export(df, path)
    back = files.read_csv_export(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(data, key=str)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path)
                   if f.endswith(".csv"))
    assert text.splitlines()[0] == "country_region,ratio,n,day"
    assert ",NA,NA,NA" in text


def test_csv_load_by_position(spark):
    # Made-up file: a quoted comma and an infinite stored ratio.
    folder = tempfile.mkdtemp(prefix="load-")
    path = os.path.join(folder, "cases.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('Country/Region,Deaths / 100 Recovered\r\n"A, B",inf\r\nC,\r\n')
    schema = "country_region string, deaths_per_100_recovered double"
    got = [tuple(r) for r in files.load_csv(spark, path, schema).collect()]
    assert got == [("A, B", float("inf")), ("C", None)]


def test_jdbc_scan_reads_a_partitioned_table(spark):
    url = "jdbc:derby:memory:epiframe_test;create=true"
    df = spark.range(0, 100).select(F.col("id").alias("K"), (F.col("id") * 2).alias("V"))
    df.write.format("jdbc").option("url", url).option("dbtable", "T_COUNTS") \
        .option("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver").mode("overwrite").save()
    back = tables.jdbc_scan(spark, url, table="T_COUNTS", partition_column="K",
                            lower_bound=0, upper_bound=100, num_partitions=4,
                            driver="org.apache.derby.iapi.jdbc.AutoloadedDriver")
    assert back.rdd.getNumPartitions() == 4
    assert back.agg(F.sum("V")).first()[0] == 9900
    q = tables.jdbc_scan(spark, url, query="SELECT K FROM T_COUNTS WHERE V > 100",
                         driver="org.apache.derby.iapi.jdbc.AutoloadedDriver")
    assert q.count() == 49


def test_query_scan_runs_user_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tables.query_scan(spark, data_dir, "SELECT count(*) AS n FROM case_snapshot")
    assert out.first()["n"] == 187


def test_bulk_load_csv_appends_and_preview_tolerates_missing(spark):
    # Made-up world-table rows.
    folder = tempfile.mkdtemp(prefix="bulk-")
    path = os.path.join(folder, "day.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Date,Confirmed,No. of countries\r\n2031-05-01,41,3\r\n2031-05-02,47,4\r\n")
    schema = "obs_date date, confirmed long, country_count long"
    table = os.path.join(folder, "table")
    files.bulk_load_csv(spark, path, schema, table)
    files.bulk_load_csv(spark, path, schema, table)
    assert spark.read.parquet(table).count() == 4
    previews = files.preview_csv_files(spark, [path, os.path.join(folder, "absent.csv")], 1)
    assert previews[os.path.join(folder, "absent.csv")] is None
    first = previews[path].collect()
    assert len(first) == 1 and first[0]["Confirmed"] == 41


def test_month_filter_prunes_table_partitions(spark, data_root):
    series = conform_series(_reports(spark, data_root))
    path = os.path.join(tempfile.mkdtemp(prefix="prune-"), "table")
    series_table.upsert_series(spark, series, path)
    march = F.col(series_table.MONTH) == F.lit(dt.date(2020, 3, 1))
    df = series_table.read_series_table(spark, path).where(march)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "FileScan" in line]
    assert scan and "= 2020-03-01" in scan[0].split("PartitionFilters")[1].split("]")[0]
    want = current_series(series).where(F.trunc("obs_date", "month") == F.lit(dt.date(2020, 3, 1)))
    assert _sorted(df) == _sorted(want)


def test_export_rewrite_touches_only_its_months(spark, data_root, tmp_path):
    reports = _reports(spark, data_root)
    day = parse_report_date("report_date")
    early = reports.where(F.col("ingested_at") < dt.datetime(2020, 6, 1))
    march_rows = reports.where(F.trunc(day, "month") == F.lit(dt.date(2020, 3, 1)))
    first, second = tmp_path / "first", tmp_path / "second"
    early.write.parquet(str(first / "case_reports.parquet"))
    march_rows.write.parquet(str(second / "case_reports.parquet"))
    path = str(tmp_path / "export")
    ingest.series_partitioned_export(spark, str(first), path)
    months = lambda: {str(m): glob.glob(f"{path}/data/written={written}/obs_month={m}/*.parquet")
                      for m, (_, written) in month_table.read_manifest(spark, path).items()}
    before = months()
    got = ingest.series_partitioned_export(spark, str(second), path)
    after = months()
    assert {d for d in after if before.get(d) != after[d]} == {"2020-03-01"}
    assert all(os.path.exists(f) for files_of_month in before.values() for f in files_of_month)
    both = conform_series(early.unionByName(march_rows))
    assert _sorted(got) == _sorted(current_series(both))


def test_existing_paths_are_never_replaced(spark, data_root, tmp_path):
    series = conform_series(_reports(spark, data_root)).limit(50)
    table, compact = str(tmp_path / "table"), str(tmp_path / "compact")
    with pytest.raises(ValueError):
        series_table.compact_series_table(spark, table, compact)
    series_table.upsert_series(spark, series, table)
    series_table.compact_series_table(spark, table, compact)
    kept = sorted(os.listdir(compact))
    with pytest.raises(AnalysisException):
        series_table.compact_series_table(spark, table, compact)
    export = str(tmp_path / "export")
    files.write_csv_export(series.select("country_region"), export)
    with pytest.raises(AnalysisException):
        files.write_csv_export(series.select("country_region"), export)
    assert sorted(os.listdir(compact)) == kept


def test_series_table_of_an_empty_source_is_empty(spark, data_root, tmp_path):
    reports = spark.read.parquet(os.path.join(data_root, "sf0.001", "case_reports.parquet"))
    reports.limit(0).write.parquet(str(tmp_path / "case_reports.parquet"))
    assert ingest.series_upsert(spark, str(tmp_path)).count() == 0
    assert ingest.series_partitioned_export(spark, str(tmp_path)).count() == 0
    assert series_table.read_series_table(spark, str(tmp_path / "missing")).count() == 0
