"""The repaired series, its reports and revisions on small made-up places, against plain Python and their laws."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epiframe.operators import forecast, merge, repair, revisions
from epiframe.plans import merged, situation

START = dt.date(2021, 1, 1)
COUNTED = "country_region string, province_state string, obs_date date, confirmed long, deaths long, recovered long"


def day(n):
    return START + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def reported():
    """Made-up totals of six places with gaps, missing counts and falls."""
    pick = random.Random(4)
    rows = {}
    for place in [("A", None), ("A", "x"), ("A", "y"), ("B", None), ("B", ""), ("C", "x")]:
        total = 0
        for n in range(pick.randint(0, 9), 60):
            if pick.random() < 0.7:
                total = max(0, total + pick.choice([-5, 0, 0, 3, 8, 20]))
                rows[(*place, day(n))] = [pick.choice([None, total, total, total + pick.choice([0, 30])]) for _ in range(3)]
    rows["C", "x", day(59)] = [None, 0, None]
    return rows


@pytest.fixture(scope="module")
def current(spark, reported):
    return spark.createDataFrame([(*k, *v) for k, v in reported.items()], COUNTED).repartition(3)


def test_repair_matches_plain_python_and_keeps_its_laws(current, reported):
    places = defaultdict(dict)
    for (country, province, d), counts in reported.items():
        places[country, province][d] = counts
    expected = {}
    for place, days in places.items():
        span = [min(days) + dt.timedelta(days=k) for k in range((day(59) - min(days)).days + 1)]
        fixed = []
        for c in range(3):
            values, last = [], None
            for d in span:
                last = days.get(d, [None] * 3)[c] if days.get(d, [None] * 3)[c] is not None else last
                values.append(last)
            fixed.append([None if v is None else min(values[k:]) for k, v in enumerate(values)])
        for k, d in enumerate(span):
            now, before = [f[k] for f in fixed], [f[k - 1] if k else None for f in fixed]
            new = [None if None in (a, b) else a - b for a, b in zip(now[:2], before)]
            lowered = any(r is not None and r > v for r, v in zip(days.get(d, []), now))
            expected[(*place, d)] = (*now, *new, d not in days, lowered)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in repair.repaired_series(current).collect()}
    assert found == expected
    for place, days in places.items():
        for c in range(3):
            kept = [found[(*place, d)][c] for d in sorted(d for *p, d in found if tuple(p) == place)]
            known = [v for v in kept if v is not None]
            assert known == sorted(known)
            last = [v[c] for _, v in sorted(days.items()) if v[c] is not None]
            assert not last or kept[-1] == last[-1]


def test_periods_never_touch_and_hold_every_high_day(spark, current):
    people = spark.createDataFrame([("A", 100_000), ("B", 20_000), ("B", 20_000), ("D", 5), ("C", None)],
                                   "country_region string, population long")
    report = repair.situation_report(repair.country_days(repair.repaired_series(current)), people)
    rows = {(r.country_region, r.obs_date): r for r in report.collect()}
    assert all(r.incidence_7d_per_100k is None for r in rows.values() if r.country_region == "C")
    high = {k for k, r in rows.items() if (r.incidence_7d_per_100k or 0) > 50}
    periods = repair.high_incidence_periods(report).collect()
    covered = [(p.country_region, p.start_date + dt.timedelta(days=k)) for p in periods for k in range(p.n_days)]
    assert high and len(covered) == len(set(covered)) and set(covered) == high
    for p in periods:
        assert (p.country_region, p.end_date + dt.timedelta(days=1)) not in high
        assert p.ongoing == (p.end_date == day(59))
        start = rows.get((p.country_region, p.start_date - dt.timedelta(days=1)))
        assert p.new_cases == rows[p.country_region, p.end_date].confirmed - (start.confirmed if start else 0)


def test_regions_add_up_to_the_world(spark, data_root):
    counts = ["confirmed", "deaths", "recovered", "n_countries"]
    report = situation.region_daily_report(spark, os.path.join(data_root, "sf0.001"))
    sums = report.groupBy("obs_date", "level").agg(*[F.sum(c).alias(c) for c in counts])
    assert sums.groupBy("obs_date", *counts).count().where("count <> 2").count() == 0


def test_forecast_ignores_later_reports_and_stays_near_the_weekly_mean(spark, data_root):
    rows = situation.case_forecast_job(spark, os.path.join(data_root, "sf0.1")).cache()
    last = rows.where("part = 'test'").agg(F.max("obs_date")).first()[0]
    counts = situation.current.counts(spark, os.path.join(data_root, "sf0.1"))
    split = last - dt.timedelta(days=14)
    known = forecast.daily_cases(counts, F.lit(last))
    means = (known.where(F.col("obs_date").between(split - dt.timedelta(days=6), split))
             .groupBy("country_region").agg(F.avg("new_cases").alias("mean")))
    errors = rows.where("part = 'test'").join(means, "country_region").agg(
        F.sum(F.abs(F.col("forecast_new_cases") - F.col("actual_new_cases"))),
        F.sum(F.abs(F.col("mean") - F.col("actual_new_cases")))).first()
    assert errors[0] <= 1.2 * errors[1]
    # Later counts are made up here; one report keeps the last day.
    changed = counts.where(F.col("obs_date") <= split).unionByName(
        counts.where(F.col("obs_date") == last).limit(1).withColumn("confirmed", F.lit(1).cast("long")))
    test = lambda df: sorted((r.country_region, r.obs_date, r.forecast_new_cases) for r in df.where("part = 'test'").collect())
    assert test(forecast.case_forecast(changed, F.lit(last))) == test(rows)


def test_later_arrivals_never_change_what_was_known(spark):
    at = lambda n: dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    schema = "country_region string, province_state string, obs_date date, ingested_at timestamp, confirmed long"
    early = [("A", None, day(3), at(4), 10), ("A", None, day(20), at(37.999), 15), ("A", "x", day(5), at(6), 7),
             ("A", None, day(40), at(41), 30), ("B", None, day(2), at(3), None)]
    # The first arrives at the cutoff of January itself, which is too late for it; one withdraws a count.
    late = [("A", None, day(20), at(38), 99), ("A", "x", day(5), at(50), None), ("A", None, day(40), at(90), 31)]

    def months(rows):
        found = revisions.month_end_revisions(spark.createDataFrame(rows, schema), F.lit(day(45)))
        return {(r.country_region, r.month_end.month): tuple(r)[2:] for r in found.collect()}

    before, after = months(early), months(early + late)
    assert before["A", 1] == (22, 22, 0, 0.0) and before["B", 2] == (None, None, None, None)
    assert after["A", 1] == (22, 99, 77, 350.0) and after["A", 2] == (30, 31, 1, 3.33)


@pytest.mark.parametrize("large", [0, 3, 100_000])  # all places, one of two, none
def test_sources_are_merged_by_value(spark, large):
    reports = spark.createDataFrame(
        [("A", None, "2021-01-01", None, 5, 1.5), ("A", None, None, dt.date(2021, 1, 2), 7, None), ("A", None, "n/a", None, 8, None)],
        "country_region string, province_state string, report_date string, date date, confirmed long, lon double")
    exports = spark.createDataFrame(
        [("A", None, dt.date(2021, 1, 1), 99, 2.5, 1), ("A", None, dt.date(2021, 1, 4), 20, 2.5, 2),
         ("A", None, dt.date(2021, 1, 4), None, 3.5, 3), ("A", "", dt.date(2021, 1, 4), 4, None, 4)],
        "`Country/Region` string, province_state string, Date date, confirmed long, Long double, line_id long"
    ).withColumnRenamed("Country/Region", "country_region")
    found = merge.with_place_trends(merge.merge_sources({"reports": reports, "exports": exports}, large)).collect()
    rows = {(r.province_state, r.obs_date.day): (r.source, r.confirmed, r.long, r.line_id, r.new_cases) for r in found}
    assert rows == {(None, 1): ("reports", 5, 1.5, None, None), (None, 2): ("reports", 7, None, None, 2),
                    (None, 4): ("exports", None, 3.5, 3, None), ("", 4): ("exports", 4, None, 4, None)}


def test_a_null_decision_withdraws_an_earlier_one(spark):
    at = lambda h: dt.datetime(2021, 1, 1, h, tzinfo=dt.timezone.utc)
    reviews = spark.createDataFrame(
        [(1, "P", "Q", "same", at(1)), (2, "P", "Q", None, at(2)), (3, "P", "R", "different", at(5)),
         (4, "P", "R", "same", at(5)), (5, "Gone", "R", "same", at(1)), (6, "P ", "Q", "same", at(9))],
        "review_id long, population_name string, case_name string, decision string, reviewed_at timestamp")
    people = spark.createDataFrame([("P", 5)], "country_region string, total_cases long")
    cases = spark.createDataFrame([("Q", 6), ("R", 7)], "country_region string, confirmed long")
    found = merge.reviewed_matches(reviews, people, cases).collect()
    assert [(r.population_name, r.case_name, r.total_cases, r.confirmed) for r in found] == [("P", "R", 5, 7)]


def test_a_missing_country_has_no_region(spark):
    days = spark.createDataFrame([(c, day(n), n + 1, 0, 0) for c in ("A", "B", None) for n in range(3)],
                                 "country_region string, obs_date date, confirmed long, deaths long, recovered long")
    regions = spark.createDataFrame([("A", "X"), (None, "Y")], "country_region string, who_region string")
    found = repair.region_daily_report(days, regions)
    rows = {(r.level, r.who_region, r.obs_date): (r.confirmed, r.new_cases) for r in found.collect()}
    assert rows == {(level, region, day(n)): (k * (n + 1), k * (n > 0)) for level, region, k in
                    (("region", "X", 1), ("region", None, 2), ("world", None, 3)) for n in range(3)}
    given = repair.region_daily_report(days, regions, days.select(F.min("obs_date")).scalar())
    assert sorted(map(str, given.collect())) == sorted(map(str, found.collect()))


def test_jobs_write_their_tables(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    rows = situation.series_repair_job(spark, folder, f"{tmp_path}/repair")
    assert spark.read.parquet(f"{tmp_path}/repair/repaired_series").count() == rows.count()
    undated = spark.read.parquet(f"{tmp_path}/repair/undated_reports")
    assert undated.count() == situation.series(spark, folder).where("obs_date is null").count() > 0
    merged.merged_sources_job(spark, folder, f"{tmp_path}/merged")
    invalid = spark.read.parquet(f"{tmp_path}/merged/invalid_lines")
    assert invalid.where("line_id is null or reason is null").count() == 0 < invalid.count()
