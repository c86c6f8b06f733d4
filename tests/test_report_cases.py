"""Report semantics on small made-up frames: thresholds, NULL order, joins, clipping."""

import datetime as dt

from pyspark.sql import functions as F

from epiframe.operators import carry, metrics, series as ops, trends

SERIES = ("obs_date date, country_region string, province_state string, confirmed long, "
          "deaths long, recovered long")
POP = ("country_region string, continent string, population long, new_cases long, "
       "total_cases long, new_deaths long, total_deaths long, total_recovered long, "
       "active_cases long, tot_cases_1m_pop double, deaths_1m_pop double, total_tests long")
CASES = ("country_region string, confirmed long, deaths long, recovered long, active long, "
         "new_cases long, deaths_per_100_cases double, who_region string")


def test_sums_are_case_days_and_summary_takes_peak(spark):
    days = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    s = spark.createDataFrame([(d, "A", None, v, 1000, 0) for d, v in zip(days, (10, 30, 28))],
                              SERIES)
    total = s.agg(F.sum("confirmed")).first()[0]
    assert total == 68
    full = s.withColumns({"active": F.lit(None).cast("long"),
                          "who_region": F.lit(None).cast("string"),
                          "lat": F.lit(None).cast("double"), "long": F.lit(None).cast("double"),
                          "ingested_at": F.lit(dt.datetime(2020, 2, 1)),
                          "new_cases": F.lit(None).cast("long")})
    summary = trends.trend_summary(trends.daily_trends(full)).first()
    assert summary["latest_confirmed"] == 30


def test_population_country_missing_from_case_snapshot_agrees_with_itself(spark):
    p = spark.createDataFrame([("A", "E", 100, 1, 50, None, 2, 3, None, None, None, 7)], POP) \
        .select("country_region", "population", "total_cases", "new_cases", "total_deaths",
                "total_recovered", "total_tests", "continent")
    c = spark.createDataFrame([], CASES)
    series = spark.createDataFrame([], SERIES)
    m = metrics.country_metrics(p, c, series).first()
    assert m["confirmed_final"] == 50 and m["pct_diff_wm_cwl"] == 0.0
    assert m["ts_sum_confirmed"] is None and m["pct_diff_wm_ts"] is None


def test_world_new_cases_clip_negative_country_changes(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    totals = spark.createDataFrame(
        [("A", d1, 100, 0, 0, 1), ("A", d2, 110, 0, 0, 1),
         ("B", d1, 50, 0, 0, 1), ("B", d2, 47, 0, 0, 1)],
        "country_region string, obs_date date, confirmed long, deaths long, recovered long, "
        "n_places long")
    clipped = {r["obs_date"]: r["new_cases"] for r in carry.global_daily(totals).collect()}
    plain = {r["obs_date"]: r["new_cases"]
             for r in carry.global_daily(totals, clip_new_cases=False).collect()}
    assert clipped == {d1: 0, d2: 10} and plain == {d1: 0, d2: 7}


def test_changes_sum_to_last_minus_first_and_ignore_partitioning(spark):
    start = dt.date(2020, 1, 1)
    values = [3, 9, 9, 15, 14, 30, 41, 41, 60]
    rows = [(start + dt.timedelta(days=i), "A", "P", v, 0, 0, None, "R", None, None,
             dt.datetime(2020, 3, 1)) for i, v in enumerate(values)]
    schema = ("obs_date date, country_region string, province_state string, confirmed long, "
              "deaths long, recovered long, active long, who_region string, lat double, "
              "long double, ingested_at timestamp")
    cur = ops.current_series(spark.createDataFrame(rows, schema))
    ch = ops.place_daily_changes(cur)
    assert ch.agg(F.sum("new_cases")).first()[0] == values[-1] - values[0]
    shuffled = ops.place_daily_changes(ops.current_series(
        spark.createDataFrame(list(reversed(rows)), schema).repartition(5)))
    assert sorted(map(tuple, ch.collect())) == sorted(map(tuple, shuffled.collect()))
