"""Weekly local outbreaks: places with fast growing cases, joined to groups by distance.

Places are put into cubes of space whose diagonal is below the linking distance, so
that places of one cube always belong together and only cubes have to be joined.  The
cubes that touch the Earth's surface are limited in number, however many places report.
Cubes have no seam at the date line or the poles, as cells of degrees would.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.series import PLACE

EARTH_RADIUS_KM = 6371.0
AXIS = 1 << 20  # cube numbers along one axis; three of them make one long
POINT = ("x", "y", "z")


def hot_places(repaired: DataFrame, least_cases: int = 20, growth: int = 2) -> DataFrame:
    """Places and Sundays with at least ``least_cases`` new cases in the week and ``growth`` times the week before.

    ``repaired`` has a row for every place and day (see ``repaired_series``);
    unknown totals and days before a place's first one count as 0.
    """
    w = Window.partitionBy(*PLACE).orderBy("obs_date")
    total = F.coalesce("confirmed", F.lit(0).cast("long"))
    weeks = repaired.where(F.dayofweek("obs_date") == 1).select(
        *PLACE, "obs_date", (total - F.lag(total, 1, 0).over(w)).alias("new_cases"))
    compared = weeks.select(F.col("obs_date").alias("week_end"), *PLACE, "new_cases",
                            F.lag("new_cases", 1, 0).over(w).alias("previous_new_cases"))
    return compared.where((F.col("new_cases") >= least_cases)
                          & (F.col("new_cases") >= growth * F.col("previous_new_cases")))


def latest_positions(current: DataFrame) -> DataFrame:
    """Each place's lat and long on its latest day of ``current`` that has both; others are left out."""
    both = current.where("lat is not null and long is not null and not isnan(lat) and not isnan(long)")
    last = both.groupBy(*PLACE).agg(F.max_by(F.struct("lat", "long"), "obs_date").alias("at"))
    return last.select(*PLACE, "at.lat", "at.long")


def located(hot: DataFrame, positions: DataFrame) -> DataFrame:
    """``hot`` places with their position; those without one are left out."""
    there = positions.withColumnsRenamed({c: f"_{c}" for c in PLACE})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE]
    return hot.join(there, same).drop(*[f"_{c}" for c in PLACE])


def _within(one: str, other: str, reach: float) -> Column:
    """Whether two points are at most ``reach`` apart on a straight line."""
    return sum((F.col(f"{one}.{c}") - F.col(f"{other}.{c}")) ** 2 for c in POINT) <= reach ** 2


def _with_groups(pairs: pd.DataFrame) -> pd.DataFrame:
    """Number the groups that one Sunday's linked pairs of cubes form, for both cubes of every pair."""
    cubes, ends = np.unique(pairs[["a", "b"]].to_numpy(), return_inverse=True)
    ends = ends.reshape(-1, 2)
    linked = ends[pairs["linked"].to_numpy(dtype=bool)]
    group = np.arange(len(cubes))
    while True:
        lowest = group[linked].min(axis=1)
        after = group.copy()
        for side in (0, 1):
            np.minimum.at(after, group[linked[:, side]], lowest)
        after = after[after]
        if (after == group).all():
            return pairs.assign(group_a=cubes[group[ends[:, 0]]], group_b=cubes[group[ends[:, 1]]])
        group = after


def outbreak_places(places: DataFrame, km: float = 100.0) -> DataFrame:
    """Add ``outbreak`` to the located hot places: equal for those of one Sunday that are linked.

    Places at most ``km`` apart on the great circle are linked, directly or
    through others.  Neighbouring cubes are first compared by one place each, which joins
    nearly all of a dense area; all their places are compared only where that leaves two
    cubes in different groups.  A Sunday's cubes are joined in one task: for 100 km these
    are at most some 4 million pairs.  ``places`` is read several times and should be stored.
    """
    reach = 2 * EARTH_RADIUS_KM * math.sin(km / (2 * EARTH_RADIUS_KM))
    side = reach / 1.75  # the diagonal, 1.733 sides, stays below the reach; partners are at most two cubes away
    lat, long = F.radians("lat"), F.radians("long")
    point = F.struct(*[(EARTH_RADIUS_KM * v).alias(c) for c, v in
                       zip(POINT, (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat)))])
    number = F.lit(0).cast("long")
    for c in POINT:
        number = number * AXIS + F.floor(F.col(f"point.{c}") / side) + AXIS // 2
    cubed = places.withColumn("point", point).withColumn("cube", number)
    points = cubed.select("week_end", "cube", "point").distinct()

    steps = range(-2, 3)
    onward = [s for s in ((i * AXIS + j) * AXIS + k for i in steps for j in steps for k in steps) if s > 0]
    cubes = points.groupBy("week_end", "cube").agg(F.min("point").alias("one"))
    neighbours = cubes.select("week_end", F.col("cube").alias("a"), "one",
                              F.explode(F.array(*[F.col("cube") + s for s in onward])).alias("b"))
    others = cubes.select("week_end", F.col("cube").alias("b"), F.col("one").alias("other"))
    alone = cubes.select("week_end", F.col("cube").alias("a"), F.col("cube").alias("b"), F.lit(True).alias("linked"))
    pairs = neighbours.join(others, ["week_end", "b"]).select(
        "week_end", "a", "b", _within("one", "other", reach).alias("linked")).union(alone)

    def grouped(links: DataFrame) -> DataFrame:
        return links.groupBy("week_end").applyInPandas(
            _with_groups, "week_end date, a long, b long, linked boolean, group_a long, group_b long")

    apart = grouped(pairs).where("not linked and group_a <> group_b").select("week_end", "a", "b")
    closer = (apart.join(points.select("week_end", F.col("cube").alias("a"), F.col("point").alias("one")), ["week_end", "a"])
              .join(points.select("week_end", F.col("cube").alias("b"), F.col("point").alias("other")), ["week_end", "b"])
              .where(_within("one", "other", reach)).select("week_end", "a", "b", F.lit(True).alias("linked")).distinct())
    groups = grouped(pairs.where("linked").union(closer)).where("a = b").select(
        "week_end", F.col("a").alias("cube"), F.col("group_a").alias("outbreak"))
    return cubed.join(groups, ["week_end", "cube"]).select(*places.columns, "outbreak")


def outbreak_summary(places: DataFrame) -> DataFrame:
    """One row per Sunday and outbreak of ``outbreak_places``, named after its place with most new cases.

    Of equal places the first in code-point order counts, NULL before all.
    """
    first = F.min(F.struct((-F.col("new_cases")).alias("order"), *PLACE))
    return places.groupBy("week_end", "outbreak").agg(
        first.alias("first"), F.count(F.lit(1)).alias("n_places"),
        F.count_distinct("country_region").alias("n_countries"),
        F.sum("new_cases").alias("new_cases"), F.sum("previous_new_cases").alias("previous_new_cases"),
    ).select("week_end", *[f"first.{c}" for c in PLACE], "n_places", "n_countries", "new_cases", "previous_new_cases")
