"""Name keys, alias tables, the carried weekly change and the world comparison, on invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiframe.functions.names import country_key
from epiframe.operators import audits, carry, metrics


def test_country_key_folds_spelling_variants_only(spark):
    names = ["Divel", "The Divel", "DIVEL ", "Divel*", "Divel**", "  the   divel  ",
             "Galmi", "Galmiia", "Théra", "Caldogado, Republic of", "Other", "Motherland", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = dict(df.select("n", country_key("n").alias("k")).collect())
    assert {got[n] for n in names[:6]} == {"divel"}
    assert got["Galmi"] != got["Galmiia"]
    assert got["Théra"] == "théra"
    assert got["Caldogado, Republic of"] == "caldogado, republic of"
    # "the" is removed only as a leading word, never inside a name.
    assert got["Other"] == "other" and got["Motherland"] == "motherland"
    assert got[""] == ""


def test_alias_table_prefers_case_snapshot_spelling(spark):
    reports = spark.createDataFrame(
        [("Divel*",), ("Divel*",), ("Vaga",), ("Ship A",)], "country_region string")
    population = spark.createDataFrame(
        [("The Divel",), ("VAGA",), ("Vaga ",), ("Lone",)], "country_region string")
    cases = spark.createDataFrame([("Divel*",), ("Vaga",)], "country_region string")
    got = {r["country_region"]: r.asDict()
           for r in audits.country_name_aliases(reports, population, cases).collect()}
    assert set(got) == {"Divel*", "The Divel", "Vaga", "VAGA", "Vaga ", "Ship A", "Lone"}
    assert got["The Divel"]["canonical_name"] == "Divel*"
    assert got["The Divel"]["key_sources"] == 3 and got["The Divel"]["n_spellings"] == 2
    assert got["Divel*"]["series_rows"] == 2
    assert got["VAGA"]["canonical_name"] == got["Vaga "]["canonical_name"] == "Vaga"
    assert got["Vaga"]["n_spellings"] == 3
    assert got["Lone"]["key_sources"] == 1 and got["Lone"]["canonical_name"] == "Lone"
    assert got["Ship A"]["in_series"] and not got["Ship A"]["in_case"]


def test_aliased_agreement_is_one_row_per_key(spark):
    population = spark.createDataFrame(
        [("The Divel", 120, 6), ("VAGA", 50, None), ("Vaga ", 10, 1), ("Lone", 5, 1)],
        "country_region string, total_cases long, total_deaths long")
    cases = spark.createDataFrame([("Divel*", 100, 4), ("Vaga", 40, 0)],
                                  "country_region string, confirmed long, deaths long")
    got = {r["name_key"]: r.asDict()
           for r in metrics.aliased_snapshot_agreement(population, cases).collect()}
    assert set(got) == {"divel", "vaga"}
    assert got["divel"]["pct_diff_cases"] == pytest.approx(20.0)
    assert got["divel"]["pct_diff_deaths"] == pytest.approx(50.0)
    assert not got["divel"]["same_spelling"]
    # Two population spellings of one key are summed; a zero baseline gives NULL.
    assert got["vaga"]["n_population_names"] == 2 and got["vaga"]["total_cases"] == 60
    assert got["vaga"]["total_deaths"] == 1 and got["vaga"]["pct_diff_deaths"] is None


def _brute_carried(rows, day):
    """Total of the latest day at or before ``day`` - 7; 0 before the first day."""
    earlier = [(d, c) for d, c in rows if d <= day - dt.timedelta(days=7)]
    if not earlier:
        return None, 0
    d, c = max(earlier)
    return d, c


def test_carried_weekly_change_matches_brute_force(spark):
    d0 = dt.date(2020, 3, 1)
    days = {"A": [0, 1, 2, 5, 9, 10, 16, 17, 30], "B": [3, 11, 12]}
    values = {("A", 5): None, ("A", 16): 0}
    rows = [(k, d0 + dt.timedelta(days=i), values.get((k, i), 10 * i + 5))
            for k, ds in days.items() for i in ds]
    totals = spark.createDataFrame(rows, "country_region string, obs_date date, confirmed long")
    out = carry.carried_weekly_change(totals.repartition(3)).collect()
    assert len(out) == len(rows)
    for r in out:
        mine = [(d, c) for k, d, c in rows if k == r["country_region"]]
        when, carried = _brute_carried(mine, r["obs_date"])
        assert r["last_week_date"] == when
        assert r["confirmed_last_week"] == carried
        expect_change = None if r["confirmed"] is None or carried is None \
            else r["confirmed"] - carried
        assert r["week_change"] == expect_change
        if expect_change is not None and carried == 0:
            assert r["week_pct_increase"] == 0.0
        elif expect_change is not None:
            assert r["week_pct_increase"] == round(expect_change * 100 / carried, 2)


def test_series_world_agreement_full_joins_days(spark, tmp_path):
    from epiframe.plans import current

    # Invented reports: two countries over two days, and a world table that
    # also has a day the series lacks.
    ts = dt.datetime(2020, 3, 10, 12)
    reports = spark.createDataFrame(
        [(None, "A", 1.0, 2.0, "2020-03-01", 10, 1, 2, 7, "R1", ts),
         (None, "A", 1.0, 2.0, "2020-03-02", 14, 1, 3, 10, "R1", ts),
         (None, "B", 3.0, 4.0, "2020/3/2", 6, 0, 0, 6, "R2", ts)],
        "province_state string, country_region string, lat double, lon double, "
        "report_date string, confirmed long, deaths long, recovered long, active long, "
        "who_region string, ingested_at timestamp")
    world = spark.createDataFrame(
        [(dt.date(2020, 3, 1), 10, 2, 5), (dt.date(2020, 3, 2), 25, 1, 2),
         (dt.date(2020, 3, 3), 30, 1, 2)],
        "obs_date date, confirmed long, deaths long, n_countries long")
    for name in ("new_cases", "recovered"):
        world = world.withColumn(name, F.lit(None).cast("long"))
    reports.write.parquet(str(tmp_path / "case_reports.parquet"))
    world.write.parquet(str(tmp_path / "world_daily.parquet"))
    got = {r["obs_date"]: r.asDict()
           for r in current.series_world_agreement(spark, str(tmp_path)).collect()}
    assert set(got) == {dt.date(2020, 3, d) for d in (1, 2, 3)}
    assert got[dt.date(2020, 3, 1)]["series_confirmed"] == 10
    assert got[dt.date(2020, 3, 2)]["series_confirmed"] == 20
    assert got[dt.date(2020, 3, 2)]["pct_diff_confirmed"] == pytest.approx(-20.0)
    assert got[dt.date(2020, 3, 2)]["series_countries"] == 2
    assert got[dt.date(2020, 3, 3)]["series_confirmed"] is None
    assert got[dt.date(2020, 3, 3)]["world_confirmed"] == 30
    # A published deaths total of 2 against a series total of 1: -50%.
    assert got[dt.date(2020, 3, 1)]["pct_diff_deaths"] == pytest.approx(-50.0)


def test_aliased_source_comparison_keeps_every_key_once(spark, tmp_path):
    from epiframe.plans import current

    # Invented sources: "Divel*" in the series and the case snapshot is
    # "The Divel" in the population snapshot; "Ship" is only in the series,
    # "Lone" only in the population snapshot.
    ts = dt.datetime(2020, 3, 10, 12)
    reports = spark.createDataFrame(
        [(None, "Divel*", "2020-03-01", 10, 1, 2, "R1", ts),
         (None, "Divel*", "2020-03-02", 14, 2, 3, "R1", ts),
         (None, "Ship", "2020-03-02", 5, 0, 0, "R2", ts)],
        "province_state string, country_region string, report_date string, confirmed long, "
        "deaths long, recovered long, who_region string, ingested_at timestamp") \
        .withColumns({"lat": F.lit(None).cast("double"), "lon": F.lit(None).cast("double"),
                      "active": F.lit(None).cast("long")})
    population = spark.createDataFrame(
        [("The Divel", 20, 3), ("Lone", 7, 1)],
        "country_region string, total_cases long, total_deaths long")
    cases = spark.createDataFrame([("Divel*", 15, 2)],
                                  "country_region string, confirmed long, deaths long")
    reports.write.parquet(str(tmp_path / "case_reports.parquet"))
    population.write.parquet(str(tmp_path / "population_snapshot.parquet"))
    cases.write.parquet(str(tmp_path / "case_snapshot.parquet"))
    got = {r["name_key"]: r.asDict()
           for r in current.aliased_source_comparison(spark, str(tmp_path)).collect()}
    assert set(got) == {"divel", "ship", "lone"}
    divel = got["divel"]
    assert (divel["series_name"], divel["population_name"], divel["case_name"]) == \
        ("Divel*", "The Divel", "Divel*")
    assert (divel["series_confirmed"], divel["population_total_cases"],
            divel["case_confirmed"]) == (14, 20, 15)
    assert divel["in_all_sources"]
    assert got["ship"]["population_name"] is None and not got["ship"]["in_all_sources"]
    assert got["lone"]["series_name"] is None and got["lone"]["population_total_cases"] == 7
