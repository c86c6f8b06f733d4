"""Edge cases of the column helpers and small operators, on invented rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from epiframe.functions import arith, dates, names
from epiframe.operators import conform, metrics, series as ops, trends


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rounded_ratio_is_exact_and_rounds_half_away(spark):
    df = spark.createDataFrame(
        [(23, 160), (-23, 160), (1, 8), (-1, 8), (5, 0), (None, 3), (0, 7), (2, 3)],
        "a long, b long")
    got = [r[0] for r in df.select(arith.rounded_ratio("a", "b", 100)).collect()]
    assert got == [14.38, -14.38, 12.5, -12.5, None, None, 0.0, 66.67]


def test_incidence_multiplies_before_dividing(spark):
    # 5.11 rather than 5.10: the product is formed before the division.
    df = spark.createDataFrame([(6631, 129711419)], "a long, b long")
    (v,) = df.select(arith.rounded_ratio("a", "b", 100_000)).first()
    assert v == round(6631 * 100_000 / 129711419, 2)


def test_outcome_ratio_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (3, 0), (1, 3), (None, 0)], "a long, b long")
    got = [r[0] for r in df.select(arith.outcome_ratio("a", "b")).collect()]
    assert got[0] == 0.0 and math.isinf(got[1]) and got[2] == 33.33 and got[3] is None


def test_per_million_keeps_one_significant_digit_below_one(spark):
    df = spark.createDataFrame(
        [(35, 1_000_000_000), (96, 1_000_000_000), (5, 10_000_000), (1234, 1_000_000),
         (1, 0), (None, 5), (3, None)],
        "c long, p long")
    got = [r[0] for r in df.select(arith.per_million("c", "p")).collect()]
    assert got == [0.04, 0.1, 0.5, 1234.0, None, None, None]


def test_parse_report_date_layouts(spark):
    texts = ["2020-01-05", "2020/1/5", "2020/12/31", "2020-02-30", "05/01/2020", "n/a", "",
             None, "2020-1-5", " 2020-01-05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows(df.select(dates.parse_report_date("t"), dates.date_layout("t")))
    assert got == [(dt.date(2020, 1, 5), "iso"), (dt.date(2020, 1, 5), "slash"),
                   (dt.date(2020, 12, 31), "slash"), (None, "invalid"), (None, "invalid"),
                   (None, "invalid"), (None, "invalid"), (None, "invalid"), (None, "invalid"),
                   (None, "invalid")]


def test_clean_name_keeps_underscore_runs_and_commas():
    assert names.clean_name("Deaths / 100 Cases") == "deaths___100_cases"
    assert names.clean_name("No. of countries") == "no__of_countries"
    assert names.clean_name("Serious,Critical") == "serious,critical"
    assert names.clean_name("Province/State") == "province_state"


def test_pick_column_prefers_existing_name_even_if_null(spark):
    df = spark.createDataFrame([(None, "A")], "country_region string, country string")
    assert df.select(conform.pick_column(df, ["country_region", "country"], "string")).first()[0] \
        is None
    missing = conform.pick_column(df, ["nope"], "long")
    assert df.select(missing).first()[0] is None


def test_count_coercion_truncates_text_decimals(spark):
    df = spark.createDataFrame([("3.7",), ("x",), ("3000000000",)], "confirmed string")
    out = conform.conform(df, {"confirmed": ("confirmed",)}, {})
    assert [r[0] for r in out.collect()] == [3, None, 3_000_000_000]


def _series(spark, values, country="A", province=None):
    # Made-up daily cumulative counts for one place.
    start = dt.date(2020, 1, 1)
    data = [(start + dt.timedelta(days=i), country, province, v, 0, None, None, None, None,
             None, None, dt.datetime(2020, 2, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, ",".join([
        "obs_date date", "country_region string", "province_state string", "confirmed long",
        "deaths long", "recovered long", "active long", "new_cases long", "who_region string",
        "lat double", "long double", "ingested_at timestamp"]))


def test_daily_change_and_rolling_mean_example(spark):
    s = _series(spark, [10, 15, None, 30, 28, 40, 40, 55, 75])
    out = trends.daily_trends(s).orderBy("obs_date").select("new_cases", "new_cases_7d")
    got = rows(out)
    assert [g[0] for g in got] == [None, 5, None, None, -2, 12, 0, 15, 20]
    assert [g[1] for g in got] == [None, 5, 5, 5, 1.5, 5, 3.75, 6, 9]


def test_trends_ignore_provinces_by_default(spark):
    p = _series(spark, [100, 110], province="P")
    q = _series(spark, [5, 7], province="Q")
    out = trends.daily_trends(p.unionByName(q)).orderBy("obs_date", "province_state")
    assert [r[0] for r in out.select("new_cases").collect()] == [None, -95, 105, -103]


def test_summed_first_gives_country_changes(spark):
    p = _series(spark, [100, 110], province="P")
    q = _series(spark, [5, 7], province="Q")
    totals = ops.country_day_totals(p.unionByName(q))
    out = ops.country_daily_smoothed(totals).orderBy("obs_date")
    assert [r[0] for r in out.select("new_cases").collect()] == [None, 12]


def test_supplied_daily_column_is_honoured(spark):
    s = _series(spark, [10, 20, 40]).withColumn(
        "new_cases", F.when(F.col("confirmed") == 20, F.lit(99)).cast("long"))
    out = trends.enriched_series(s).orderBy("obs_date")
    assert [r[0] for r in out.select("new_cases").collect()] == [None, 99, None]
    # Of rows without daily cases alone, the table they come from decides.
    some = trends.enriched_series(s.where("confirmed <> 20"), whole=s)
    assert [r[0] for r in some.select("new_cases").collect()] == [None, None]


def test_epidemiology_table_guards_negative_new_cases(spark):
    pop = spark.createDataFrame(
        [("A", 1000, 10, -5, 1, 2, 3, "X", 1)],
        "country_region string, population long, total_cases long, new_cases long, "
        "total_deaths long, total_recovered long, total_tests long, continent string, "
        "serious_critical long")
    cases = spark.createDataFrame(
        [("A", 10, 1, 2, 7, -5, 0, 1.0, "R")],
        "country_region string, confirmed long, deaths long, recovered long, active long, "
        "new_cases long, new_deaths long, deaths_per_100_cases double, who_region string")
    t = metrics.epidemiology_table(pop, cases).first()
    assert t["new_cases_per_100k"] is None
    m = metrics.country_metrics(pop, cases, spark.createDataFrame(
        [("A", 3)], "country_region string, confirmed long")).first()
    assert m["incidence_per_100k"] == -500.0
    assert m["ts_sum_confirmed"] == 3


def test_positivity_uses_rounded_testing_rate(spark):
    pop = spark.createDataFrame(
        [("A", 100_000_000, 1, 1, 0, 0, 1, "X")],
        "country_region string, population long, total_cases long, new_cases long, "
        "total_deaths long, total_recovered long, total_tests long, continent string")
    cases = spark.createDataFrame([], "country_region string, confirmed long, deaths long, "
                                  "recovered long, new_cases long, who_region string")
    t = metrics.epidemiology_table(pop, cases).first()
    assert t["tests_per_100k"] == 0.0 and t["positivity_proxy"] is None


def test_current_series_prefers_latest_then_larger_counts(spark):
    base = _series(spark, [10])
    later = base.withColumn("ingested_at", F.lit(dt.datetime(2020, 3, 1))) \
        .withColumn("confirmed", F.lit(8).cast("long"))
    tie_null = base.withColumn("confirmed", F.lit(None).cast("long"))
    cur = ops.current_series(base.unionByName(later).unionByName(tie_null).unionByName(base))
    assert rows(cur.select("confirmed")) == [(8,)]
    cur2 = ops.current_series(base.unionByName(tie_null))
    assert rows(cur2.select("confirmed")) == [(10,)]


def test_coalesce_aliases_merges_by_value(spark):
    df = spark.createDataFrame([(None, "A", "2020-01-02", 5), ("B", None, None, None)],
                               "country_region string, country string, date string, "
                               "total_cases long")
    out = conform.coalesce_aliases(df)
    assert out.columns == ["obs_date", "country_region", "province_state", "confirmed", "deaths"]
    assert rows(out) == [(dt.date(2020, 1, 2), "A", None, 5, None),
                         (None, "B", None, None, None)]
