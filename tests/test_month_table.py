"""Month partitions: rewrites replace whole months, and a failed one changes nothing."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from epiframe.operators.series import current_series
from epiframe.plans import ingest, trends
from epiframe.sources import month_table


@pytest.fixture(scope="module")
def batches(spark, data_root):
    """The reports that arrived up to a day, and the later ones of two months."""
    series = trends.series(spark, os.path.join(data_root, "odd"))
    day = F.lit(dt.datetime(2020, 10, 1))
    late = series.where(F.col("ingested_at") >= day).where("obs_date >= '2020-09-01' and obs_date < '2020-11-01'")
    return series.where(F.col("ingested_at") < day), late


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_rewrite_replaces_the_months_it_touches(spark, batches, tmp_path):
    first, late = batches
    path = str(tmp_path)
    month_table.write_months(spark, first, path)
    before = month_table.read_manifest(spark, path)
    month_table.write_months(spark, late, path)
    after = month_table.read_manifest(spark, path)
    assert {m for m in after if after[m] != before.get(m)} == {dt.date(2020, 9, 1), dt.date(2020, 10, 1)}
    expected = month_table.with_month(current_series(first.unionByName(late)))
    assert rows(month_table.read_months(spark, path)) == rows(expected)
    # The files that the manifest names hold these rows and no others.
    stored = [len(glob.glob(f"{path}/data/written={w}/obs_month={m}/*.parquet")) for m, (_, w) in after.items()]
    assert all(stored)
    month_table.write_months(spark, late, path)
    assert rows(month_table.read_months(spark, path)) == rows(expected)


def test_a_failed_rewrite_changes_nothing(spark, batches, tmp_path):
    first, late = batches
    path = str(tmp_path)
    month_table.write_months(spark, first, path)
    before = rows(month_table.read_months(spark, path))
    broken = late.withColumn("confirmed", F.when(F.col("deaths") > 10, F.raise_error(F.lit("made-up failure")).cast("long")))
    with pytest.raises(Exception, match="made-up failure"):
        month_table.write_months(spark, broken, path)
    assert rows(month_table.read_months(spark, path)) == before


def test_empty_tables_and_month_filters(spark, batches, data_root, tmp_path):
    first, _ = batches
    path = str(tmp_path)
    month_table.write_months(spark, first.limit(0), path)
    assert month_table.read_months(spark, path).count() == 0
    exported = ingest.series_partitioned_export(spark, os.path.join(data_root, "sf0.001"), path)
    plan = exported.where("obs_month = '2020-03-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(obs_month" in plan
