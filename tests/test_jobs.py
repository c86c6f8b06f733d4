"""Jobs write their exports; approximate aggregates stay within their bounds."""

import json
import math
import os
import tempfile

from pyspark.sql import functions as F

from epiframe.operators import metrics
from epiframe.plans import audits, current, jobs, snapshots, trends
from tests.compare import normalize


def test_epi_table_job_exports(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="epi-job-")
    table = jobs.epi_table_job(spark, data_dir, out)
    assert sorted(os.listdir(out)) == ["epi_table", "fatality", "incidence", "mortality",
                                       "positivity"]
    back = (spark.read.option("header", "true").option("nullValue", "NA")
            .schema(table.schema).csv(os.path.join(out, "epi_table")))
    assert normalize(back.collect()) == normalize(table.collect())
    confirmed = [r["confirmed"] for r in back.collect()]
    present = [c for c in confirmed if c is not None]
    assert present == sorted(present, reverse=True)
    assert confirmed[len(present):] == [None] * (len(confirmed) - len(present))


def test_summary_and_trends_jobs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="summary-job-")
    m = jobs.summary_metrics_job(spark, data_dir, out)
    assert m.count() == 209
    assert {"summary_metrics", "enriched_series", "fatality", "incidence", "mortality",
            "trends_of_snapshot_leaders", "source_agreement"} <= set(os.listdir(out))
    out2 = tempfile.mkdtemp(prefix="trends-job-")
    s = jobs.trends_job(spark, data_dir, out2)
    assert normalize(s.collect()) == normalize(
        trends.country_trend_summary(spark, data_dir).collect())


def test_approx_quantiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    approx = {r["country_region"]: r for r in
              current.approx_new_case_quantiles(spark, data_dir).collect()}
    values = {}
    from epiframe.operators.series import place_daily_changes
    for r in (place_daily_changes(current.current(spark, data_dir))
              .where(F.col("new_cases").isNotNull()).select("country_region", "new_cases")
              .collect()):
        values.setdefault(r[0], []).append(r[1])
    assert set(approx) == set(values)
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[country]["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = approx[country][col]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            tol = max(1, math.ceil(0.01 * n))
            assert lo - tol <= target <= hi + tol


def test_approx_places_exact_when_small(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    approx = {r[0]: r[1] for r in audits.approx_places_per_country(spark, data_dir).collect()}
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{data_dir}/case_reports.parquet")
             .groupBy("country_region")
             .agg(F.count_distinct(F.coalesce("province_state", F.lit("\u0000"))))
             .collect()}
    for country, n in exact.items():
        if n <= 20:
            assert approx[country] == n
        else:
            assert abs(approx[country] - n) <= 0.05 * n


def test_column_presence_counts(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in audits.column_presence(spark, data_dir)
           .collect()}
    reports_df = spark.read.parquet(f"{data_dir}/case_reports.parquet")
    n = reports_df.count()
    for c in ("province_state", "lat", "confirmed"):
        nulls = reports_df.where(F.col(c).isNull()
                                 | (F.isnan(c) if c == "lat" else F.lit(False))).count()
        assert got[("case_reports", c)] == (n, nulls, nulls < n)
    assert len([k for k in got if k[0] == "world_daily"]) == 12


def test_series_epidemiology_table_uses_latest_snapshot(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    snap = current.latest_snapshot(spark, data_dir)
    pop = spark.read.parquet(f"{data_dir}/population_snapshot.parquet")
    direct = metrics.epidemiology_table(pop, snap)
    assert normalize(direct.collect()) == normalize(
        current.series_epidemiology_table(spark, data_dir).collect())
    assert snapshots.epidemiology_table(spark, data_dir).count() > 0
