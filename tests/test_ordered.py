"""The day-split window equals one window per group, on skewed random rows."""

import datetime as dt
import random

import pytest

from epiframe.operators.ordered import ordered_changes

SCHEMA = ("g string, day date, p string, v long, w long")


def _rows(seed, n=3000):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        # One group holds most rows; some rows are exact copies; some are NULL.
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c", None])
        day = None if rnd.random() < 0.05 else dt.date(2020, 1, 1) + dt.timedelta(
            days=rnd.randint(0, 40))
        p = rnd.choice(["x", "y", None])
        v = None if rnd.random() < 0.1 else rnd.randint(-5, 500)
        row = (g, day, p, v, rnd.randint(0, 9))
        out.append(row)
        if rnd.random() < 0.05:
            out.append(row)
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("width", [1, 7])
@pytest.mark.parametrize("split", ["day", "rows"])
def test_split_equals_single_window(spark, seed, width, split):
    df = spark.createDataFrame(_rows(seed), SCHEMA)
    kwargs = dict(group=["g"], order=["day", "p", "v", "w"],
                  changes={"dv": "v"}, means={"mv": "dv"}, width=width)
    parts = ordered_changes(df, split=split, **kwargs)
    whole = ordered_changes(df.repartition(3), split=None, **kwargs)

    def key(r):
        return tuple((x is None, x if x is not None else 0) for x in r)

    a = sorted([tuple(r) for r in parts.select("g", "day", "p", "v", "w", "dv", "mv").collect()],
               key=key)
    b = sorted([tuple(r) for r in whole.select("g", "day", "p", "v", "w", "dv", "mv").collect()],
               key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:6] == y[:6]
        assert (x[6] is None and y[6] is None) or abs(x[6] - y[6]) < 1e-9


def test_only_large_groups_are_cut(spark):
    # Over 1000 rows: "hot" with x, y and no p. NULL names are groups like others.
    df = spark.createDataFrame(_rows(3, 6000), SCHEMA)
    kwargs = dict(group=["g", "p"], order=["day", "v", "w"], changes={"dv": "v"}, means={"mv": "dv"}, position="at")
    found = ordered_changes(df, split="large", large=1000, **kwargs)
    cut = {(r.g, r.p) for r in found.where("at._bucket is not null").select("g", "p").distinct().collect()}
    assert cut == {("hot", "x"), ("hot", "y"), ("hot", None)}
    plain = lambda d: sorted(str((r.g, r.p, r.day, r.v, r.w, r.dv, round(r.mv or 0, 9))) for r in d.collect())
    assert plain(found) == plain(ordered_changes(df, split=None, **kwargs))


@pytest.fixture
def whole_partitions(spark):
    """Small partitions stay apart, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_of_one_hot_day_spread_over_tasks(spark, whole_partitions):
    # Half of the rows share one day and half have none; many are exact copies.
    rows = [("hot", day, "x", n % 50, 1) for n in range(4000) for day in (dt.date(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    kwargs = dict(group=["g"], order=["day", "p", "v", "w"], changes={"dv": "v"}, means={"mv": "dv"}, position="at")
    found = ordered_changes(df, split="rows", **kwargs)
    sizes = [r["count"] for r in found.groupBy("at._bucket").count().collect()]
    assert len(sizes) > 4 and max(sizes) < len(rows) / 3
    plain = lambda d: sorted((str(r.day), r.v, str(r.dv), round(r.mv or 0, 9)) for r in d.collect())
    assert plain(found) == plain(ordered_changes(df, split=None, **kwargs))
    ends = [(r.at, r.v) for r in found.where("day is null").collect()]
    assert max(ends)[1] == 49 and min(ends)[1] == 0
