"""Any past state of the series reads back; every report is either valid or set aside."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from epiframe.operators.history import FIGURES, series_as_of
from epiframe.operators.series import PLACE, current_series
from epiframe.plans import history, trends


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def rows(df):
    return sorted(map(str, df.collect()))


def test_past_states_equal_the_series_of_that_time(spark, folder, tmp_path):
    kept = history.series_history_job(spark, folder, str(tmp_path))
    assert os.listdir(tmp_path) == ["series_history"]
    series = trends.series(spark, folder)
    restated = kept.where("revision = 2").agg(F.min("valid_from")).first()[0]
    for instant in (restated, restated - dt.timedelta(microseconds=1), dt.datetime(2020, 9, 1), dt.datetime(2030, 1, 1)):
        then = current_series(series.where(F.col("ingested_at") <= F.lit(instant)))
        assert rows(series_as_of(kept, instant)) == rows(then.select(*PLACE, "obs_date", *FIGURES))


def test_every_report_is_valid_or_set_aside(spark, folder, tmp_path):
    counts = history.series_validation_job(spark, folder, str(tmp_path))
    reports = spark.read.parquet(f"{folder}/case_reports.parquet")
    valid, aside = (spark.read.parquet(f"{tmp_path}/{t}_reports") for t in ("validated", "quarantined"))
    assert aside.count() > 0
    assert rows(valid.unionByName(aside.drop("broken_rules"))) == rows(reports)
    listed = aside.select(F.explode("broken_rules").alias("rule")).groupBy("rule").count().collect()
    summed = counts.groupBy("rule").agg(F.sum("n_broken").alias("n")).where("n > 0").collect()
    assert sorted(map(tuple, listed)) == sorted(map(tuple, summed))
