"""Releases replace each other as a whole, and a failed one changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from epiframe.plans import releases as plans
from epiframe.sources import releases

ROWS = [(' Curaçao, "Isle"', 1, 0.5), ("NA", None, float("inf")), ("", 3, None), (None, 4, 1.25)]


def figures(spark, path):
    return {name: sorted(map(str, rows.collect())) for name, rows in releases.read_release(spark, path).items()}


def test_a_release_replaces_the_last_one_or_nothing(spark, tmp_path):
    path = str(tmp_path)
    assert releases.read_release(spark, path) == {}
    first = spark.createDataFrame(ROWS, "country_region string, n int, rate double")
    releases.publish({"a": first, "b": first.limit(0)}, path)
    before = figures(spark, path)
    assert before == {"a": sorted(map(str, first.collect())), "b": []}
    # The second dataset fails after the first has been written.
    broken = first.withColumn("n", F.raise_error(F.lit("made-up failure")).cast("int"))
    with pytest.raises(Exception, match="made-up failure"):
        releases.publish({"a": first.limit(1), "b": broken}, path)
    assert figures(spark, path) == before
    second = first.where("n = 3").drop("rate")
    releases.publish({"a": second}, path)
    assert figures(spark, path) == {"a": sorted(map(str, second.collect()))}
    assert plans.long_form({"x": first}).where("metric = 'n'").count() == 3


def test_publishing_the_results_again_returns_the_same_rows(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    found = [sorted(map(str, plans.results_release_job(spark, folder, str(tmp_path)).collect())) for _ in range(2)]
    assert found[0] == found[1] and len(found[0]) > 1000
