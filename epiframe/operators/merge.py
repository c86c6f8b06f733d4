"""One series from several sources whose columns have different names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.conform import coalesce_aliases
from epiframe.operators.ordered import by_size
from epiframe.operators.series import PLACE, change

# Columns of a merged series, the names under which sources hold them, and their types.
MERGED_ALIASES = {
    "country_region": ("country_region",), "province_state": ("province_state",),
    "obs_date": ("report_date", "date", "obs_date"), "source": ("source",), "_rank": ("_rank",),
    "confirmed": ("confirmed",), "deaths": ("deaths",), "recovered": ("recovered",), "active": ("active",),
    "who_region": ("who_region",), "lat": ("lat",), "long": ("lon", "long"), "ingested_at": ("ingested_at",),
    "line_id": ("line_id",), "file_name": ("file_name",),
}
MERGED_TYPES = {"country_region": "string", "province_state": "string", "obs_date": "date", "source": "string",
                "_rank": "int", "who_region": "string", "lat": "double", "long": "double", "ingested_at": "timestamp",
                "file_name": "string"}
# Which row of one source, place and day stands: the latest arrival or line, then as in the current series.
WINNER = ["_rank", "ingested_at", "line_id", "confirmed", "deaths", "recovered", "active", "who_region", "lat", "long",
          "file_name", "source"]


def merge_sources(sources: dict[str, DataFrame], large: int = 100_000) -> DataFrame:
    """One row per place and day found in any of ``sources``, the first source's row going first.

    Every output column takes the first value that is not NULL among its names, row by row, so a
    source may hold its days in either column.  The winner's own NULLs stay.  Columns that only one source has
    are NULL for the others.  Undated rows are left out.  Places of more than ``large`` rows are reduced before
    they are shuffled.
    """
    tagged = [df.withColumns({"source": F.lit(name), "_rank": F.lit(-k)}) for k, (name, df) in enumerate(sources.items())]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    usual, crowded = by_size(coalesce_aliases(together, MERGED_ALIASES, MERGED_TYPES), PLACE, large)
    # An aggregate before the shuffle sorts all rows of a scan task, though hardly any share a place and day.
    # Only crowded places are reduced first. The trends need the rows by place too, so they are not shuffled again.
    rows = usual.unionByName(_winners(crowded)).repartition(*PLACE)
    return _winners(rows).drop("_rank")


def _winners(rows: DataFrame) -> DataFrame:
    won = (rows.where("obs_date is not null").groupBy(*PLACE, "obs_date")
           .agg(F.max(F.struct(*WINNER)).alias("w")))
    return won.select(*[c if c in (*PLACE, "obs_date") else F.col(f"w.{c}").alias(c) for c in MERGED_ALIASES])


def with_place_trends(merged: DataFrame, width: int = 7) -> DataFrame:
    """Add each place's new cases and the trailing means of new cases and of new deaths over ``width`` rows."""
    w = Window.partitionBy(*PLACE).orderBy("obs_date")
    frame = w.rowsBetween(1 - width, Window.currentRow)
    changed = merged.withColumns({"new_cases": change("confirmed", w), "_new_deaths": change("deaths", w)})
    return changed.withColumns({"new_cases_7d": F.avg("new_cases").over(frame),
                                "deaths_7d": F.avg("_new_deaths").over(frame)}).drop("_new_deaths")


def reviewed_matches(reviews: DataFrame, populations: DataFrame, cases: DataFrame) -> DataFrame:
    """Pairs of snapshot country names that the latest review of the pair calls the same country.

    ``reviews`` lists every decision (population_name, case_name, decision, reviewed_at, review_id).  A later
    decision replaces earlier ones, also when it is NULL, which means undecided.  Names are compared exactly.
    """
    pair = ["population_name", "case_name"]
    standing = (reviews.groupBy(*pair).agg(F.max(F.struct("reviewed_at", "review_id", "decision")).alias("latest"))
                .where("latest.decision = 'same'"))
    return (standing.join(populations.select(F.col("country_region").alias("population_name"), "total_cases"),
                          "population_name")
            .join(cases.select(F.col("country_region").alias("case_name"), "confirmed"), "case_name")
            .select(*pair, F.col("latest.reviewed_at").alias("reviewed_at"), "total_cases", "confirmed"))
