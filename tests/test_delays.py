"""Delays between made-up cases and their outcomes."""

import datetime as dt

from epiframe.operators.delays import outcome_delays


def test_a_planted_delay_is_found(spark):
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(days=n)
    cases = [10 * n + 40 * (n // 17) ** 2 for n in range(120)]
    late = lambda n, k: cases[n - k] if n >= k else 0
    rows = [("A", day(n), cases[n], late(n, 9) // 10, late(n, 20)) for n in range(120)]
    rows += [("B", day(n), 0, 0, 0) for n in range(100, 120)]  # too few days, and no cases
    rows += [("C", day(n), 5 * n, 0, n) for n in range(50, 120)]
    table = spark.createDataFrame(rows, "country_region string, obs_date date, confirmed long, deaths long, recovered long")
    found = {(r.country_region, r.outcome): tuple(r)[2:] for r in outcome_delays(table.repartition(3)).collect()}
    last = cases[-1]
    assert found["A", "deaths"] == (9, cases[110] // 10 * 100 / last, cases[110] // 10 * 100 / cases[110])
    assert found["A", "recovered"] == (20, cases[99] * 100 / last, 100.0)
    assert found["B", "deaths"] == found["B", "recovered"] == (None, None, None)
    assert found["C", "deaths"] == (None, 0.0, None)
    assert outcome_delays(table.limit(0)).count() == 0
