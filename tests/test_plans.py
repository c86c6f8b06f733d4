"""Physical-plan properties that matter at scale."""

import os
import re

import pytest

from epiframe.operators import merge
from epiframe.operators.outliers import unusual_counts
from epiframe.plans import audits, current, exports, situation, snapshots, trends
from epiframe.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_current_series_aggregates_map_side(spark, small):
    text = plan(current.country_day_totals(spark, small))
    assert "partial_max" in text or "max(" in text
    assert text.count("Exchange") >= 1


def test_trend_windows_are_split_by_day(spark, small):
    text = plan(trends.daily_trends(spark, small))
    specs = re.findall(r"windowspecdefinition\(([^,]+), ([^,]+), ", text)
    assert specs and all("_bucket" in b for a, b in specs if "country_region" in a)


@pytest.mark.parametrize("query", [trends.daily_trends, trends.enriched_series])
def test_day_split_shuffles_the_series_once(spark, small, query):
    # The tails and the final windows read the same (country, day) exchange;
    # the final adaptive plan reuses it instead of scanning the series again.
    df = query(spark, small)
    df.collect()
    text = plan(df)
    assert "isFinalPlan=true" in text
    assert "ReusedExchange" in text


def test_small_places_are_not_cut_by_day(spark, small):
    # Rows before each day are copied to it only in places too large for a task, so the series is shuffled once.
    df = trends.province_daily_trends(spark, small)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert "Final Plan" in final and "Window" in final
    assert "_halo" not in final and "Union" not in final


def test_regions_and_their_counts_share_one_current_series(spark, small):
    df = situation.region_daily_report(spark, small)
    df.collect()
    final = plan(df).split("\n+- == Initial Plan ==")[0]
    assert final.count("partial_max(struct(ingested_at") == 1
    assert "ReusedExchange" in final


def test_merged_rows_are_sorted_once_and_after_their_shuffle(spark, small):
    df = merge.with_place_trends(merge.merge_sources({"reports": read_table(spark, small, "case_reports")}))
    df.collect()
    above, exchange, below = plan(df).split("\n+- == Initial Plan ==")[0].partition("Exchange hashpartitioning")
    assert exchange and len(re.findall(r"\bSort \[", above)) == 1
    assert not re.search(r"SortAggregate|Sort \[|Exchange", below)


def test_csv_parsing_needs_no_shuffle(spark, small):
    text = plan(exports.csv_lenient_load(spark, small))
    assert "Exchange" not in text


def test_audits_and_metrics_plan(spark, small):
    for df in (audits.restated_reports(spark, small), snapshots.country_metrics(spark, small)):
        assert "CartesianProduct" not in plan(df)
        assert "BroadcastNestedLoopJoin" not in plan(df)


def test_neighbours_of_a_count_are_sorted_once_per_median(spark, small):
    text = optimized(unusual_counts(current.place_daily_changes(spark, small)))
    assert len(re.findall(r"sort_array\(|array_sort\(", text)) == 2
