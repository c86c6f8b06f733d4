"""Local outbreaks on made-up places, against a comparison of all pairs in plain Python."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from epiframe.operators import outbreaks

SUNDAY = dt.date(2021, 1, 10)
LOCATED = ("week_end date, country_region string, province_state string, new_cases long, previous_new_cases long, "
           "lat double, long double")


def kilometres(a, b):
    (lat, long), (lat2, long2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((long - long2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def plain_groups(places):
    """Sets of linked places, found by walking from place to place."""
    left, groups = set(range(len(places))), set()
    while left:
        seen, todo = set(), [min(left)]
        while todo:
            one = todo.pop()
            if one not in seen:
                seen.add(one)
                todo += [k for k in left - seen if places[k][0] == places[one][0]
                         and kilometres(places[one][5:], places[k][5:]) <= 100]
        left -= seen
        groups.add(frozenset(places[k][:3] for k in seen))
    return groups


@pytest.mark.parametrize("middle, spread", [((0, 0), 8), ((50, 180), 6), ((90, 0), 4), ((-33, 20), 0.5)])
def test_groups_equal_the_comparison_of_all_pairs(spark, middle, spread):
    """Around the date line and a pole, in sparse and dense areas, with places at one spot."""
    pick = random.Random(5)
    places = []
    for k in range(240):
        lat = middle[0] + pick.uniform(-spread, spread)
        long = middle[1] + pick.uniform(-spread, spread) * (45 if middle[0] == 90 else 1)
        if lat > 90:
            lat = 180 - lat
        at = places[-1][5:] if k % 10 == 9 else (lat, (long + 180) % 360 - 180)
        places.append((SUNDAY + dt.timedelta(7 * (k % 2)), f"c{k % 7}", None if k < 7 else f"p{k}", 20, 3, *at))
    found = outbreaks.outbreak_places(spark.createDataFrame(places, LOCATED).repartition(5)).collect()
    groups = {}
    for r in found:
        groups.setdefault((r.week_end, r.outbreak), set()).add(tuple(r)[:3])
    assert len(found) == len(places)
    assert {frozenset(g) for g in groups.values()} == plain_groups(places)


def test_cubes_apart_by_their_first_places_are_still_joined(spark):
    """Two clusters whose nearest places are 90 km apart although most are farther."""
    degree = math.pi * 6371 / 180
    places = [(SUNDAY, "a", str(k), 20, 0, 0.0, km / degree) for k, km in enumerate([0, 10, 20, 110, 120, 130, 231])]
    found = outbreaks.outbreak_places(spark.createDataFrame(places, LOCATED)).collect()
    sizes = Counter(r.outbreak for r in found)
    assert sorted(sizes.values()) == [1, 6]


def test_hot_weeks_positions_and_names(spark):
    """Growth counts from 0 before the first day; an outbreak is named after its largest place."""
    totals = {("a", None): [20, 60, 139, 300], ("a", "x"): [None, 20, 60, 60], ("b", "x"): [19, 19, 39, 100]}
    repaired = spark.createDataFrame(
        [(*place, SUNDAY + dt.timedelta(7 * k + d), v if d == 0 else 10 ** 6)
         for place, values in totals.items() for k, v in enumerate(values) for d in (0, 1)],
        "country_region string, province_state string, obs_date date, confirmed long")
    hot = outbreaks.hot_places(repaired)
    assert {((r.week_end - SUNDAY).days // 7, *tuple(r)[1:]) for r in hot.collect()} == {
        (0, "a", None, 20, 0), (1, "a", None, 40, 20), (3, "a", None, 161, 79),
        (1, "a", "x", 20, 0), (2, "a", "x", 40, 20), (2, "b", "x", 20, 0), (3, "b", "x", 61, 20)}
    current = spark.createDataFrame(
        [("a", None, SUNDAY, 1.0, 1.0), ("a", None, SUNDAY + dt.timedelta(1), 2.0, None),
         ("a", "x", SUNDAY, 1.0, 1.5), ("b", "x", SUNDAY, None, 1.0), ("b", "x", SUNDAY, float("nan"), 1.0)],
        "country_region string, province_state string, obs_date date, lat double, long double")
    places = outbreaks.located(hot, outbreaks.latest_positions(current))
    rows = outbreaks.outbreak_summary(outbreaks.outbreak_places(places)).collect()
    assert {((r.week_end - SUNDAY).days // 7, *tuple(r)[1:]) for r in rows} == {
        (0, "a", None, 1, 1, 20, 0), (1, "a", None, 2, 1, 60, 20), (2, "a", "x", 1, 1, 40, 20),
        (3, "a", None, 1, 1, 161, 79)}


def test_no_hot_place_gives_no_outbreak(spark):
    assert outbreaks.outbreak_summary(outbreaks.outbreak_places(spark.createDataFrame([], LOCATED))).count() == 0
