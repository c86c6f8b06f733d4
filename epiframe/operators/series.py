"""The current series and the per-place and per-country views built on it.

Raw reports may repeat, arrive late and restate earlier counts.  The current
series keeps one row per place (country, province) and day: the report with
the latest ``ingested_at``, ties broken by the larger confirmed, deaths and
recovered (NULL lowest).  The winner is chosen with a ``max`` over a struct,
an ordinary aggregate with a map-side partial step, so a place or a group of
copies holding a large share of the rows is reduced before the shuffle.

Every window here is partitioned by place or by country over *current* rows,
so a window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["country_region", "province_state"]
CURRENT_COLUMNS = ["country_region", "province_state", "obs_date", "confirmed", "deaths",
                   "recovered", "active", "who_region", "lat", "long", "ingested_at"]

# Order in which a restatement wins: latest arrival, then larger counts; the
# remaining columns only make the choice deterministic between rows that
# agree on all of these.
WINNER_ORDER = ["ingested_at", "confirmed", "deaths", "recovered", "active", "who_region",
                "lat", "long"]


def winner_struct(order: list[str] = WINNER_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in order])


def current_series(series: DataFrame, carried: Sequence[str] = (),
                   columns: Sequence[str] = CURRENT_COLUMNS) -> DataFrame:
    """One row per place and parsed day; the latest restatement wins.

    ``series`` is a conformed series (see ``conform_series``); undated rows
    are left out.  Input order and batching do not matter.  ``carried``
    names columns that are functions of the day (a month partition column)
    to keep as grouping columns, so filters on them still reach the scan.
    ``columns`` names the columns of the result; the others are neither read
    nor shuffled, unless they decide between restatements.  Reports that tie
    on arrival and the three counts have equal counts, so a result of counts
    needs no further column.
    """
    needed = 1 + max(WINNER_ORDER.index(c) for c in (*columns, "recovered") if c in WINNER_ORDER)
    order = WINNER_ORDER[:needed]
    dated = series.where(F.col("obs_date").isNotNull())
    won = (dated.groupBy("country_region", "province_state", "obs_date", *carried)
           .agg(F.max(winner_struct(order)).alias("w")))
    return won.select("country_region", "province_state", "obs_date", *carried,
                      *[F.col(f"w.{c}").alias(c) for c in order[1:]],
                      F.col("w.ingested_at").alias("ingested_at")
                      ).select(*columns, *carried)


def country_day_totals(current: DataFrame) -> DataFrame:
    """Counts summed over a country's places per day (NULL when all are NULL)."""
    return (current.groupBy("country_region", "obs_date")
            .agg(F.sum("confirmed").alias("confirmed"),
                 F.sum("deaths").alias("deaths"),
                 F.sum("recovered").alias("recovered"),
                 F.count(F.lit(1)).alias("n_places")))


def _by_place() -> Window:
    return Window.partitionBy(*PLACE).orderBy("obs_date")


def change(col: str, w: Window) -> Column:
    """Value minus the previous row's value; NULL first or when either is NULL."""
    return F.col(col) - F.lag(col).over(w)


def place_daily_changes(current: DataFrame) -> DataFrame:
    """Daily new cases, deaths and recoveries per place; gaps are spanned."""
    w = _by_place()
    return current.select(*PLACE, "obs_date", "confirmed", "deaths", "recovered",
                          change("confirmed", w).alias("new_cases"),
                          change("deaths", w).alias("new_deaths"),
                          change("recovered", w).alias("new_recovered"))


def place_rolling_means(current: DataFrame, width: int = 7) -> DataFrame:
    """Trailing means of the non-NULL daily changes over ``width`` rows per place."""
    w = _by_place()
    frame = w.rowsBetween(1 - width, Window.currentRow)
    changes = current.select(*PLACE, "obs_date",
                             change("confirmed", w).alias("new_cases"),
                             change("deaths", w).alias("new_deaths"))
    return changes.select(*PLACE, "obs_date",
                          F.avg("new_cases").over(frame).alias("new_cases_7d"),
                          F.avg("new_deaths").over(frame).alias("new_deaths_7d"))


def calendar_rolling_means(current: DataFrame, days: int = 7) -> DataFrame:
    """Trailing means of daily new cases over ``days`` calendar days per place.

    Unlike a row frame, missing days shorten the window.
    """
    w = _by_place()
    frame = (Window.partitionBy(*PLACE).orderBy(F.unix_date("obs_date"))
             .rangeBetween(1 - days, Window.currentRow))
    changes = current.select(*PLACE, "obs_date", change("confirmed", w).alias("new_cases"))
    return changes.select(*PLACE, "obs_date",
                          F.avg("new_cases").over(frame).alias("new_cases_7d_cal"))


def cumulative_decreases(current: DataFrame) -> DataFrame:
    """Rows whose confirmed or deaths fell below the place's previous row."""
    w = _by_place()
    prev = current.select(*PLACE, "obs_date", "confirmed", "deaths",
                          F.lag("obs_date").over(w).alias("prev_date"),
                          F.lag("confirmed").over(w).alias("prev_confirmed"),
                          F.lag("deaths").over(w).alias("prev_deaths"))
    drop_c = F.coalesce(F.greatest(F.col("prev_confirmed") - F.col("confirmed"), F.lit(0)),
                        F.lit(0))
    drop_d = F.coalesce(F.greatest(F.col("prev_deaths") - F.col("deaths"), F.lit(0)), F.lit(0))
    return (prev.where((F.col("confirmed") < F.col("prev_confirmed"))
                       | (F.col("deaths") < F.col("prev_deaths")))
            .select(*PLACE, "obs_date", "prev_date", "confirmed", "deaths",
                    drop_c.cast("long").alias("drop_confirmed"),
                    drop_d.cast("long").alias("drop_deaths")))


def last_present_values(current: DataFrame) -> DataFrame:
    """Per place, the latest non-NULL value of each count and its date."""
    outs = []
    for c in ("confirmed", "deaths", "recovered"):
        when_present = F.when(F.col(c).isNotNull(), F.col("obs_date"))
        outs += [F.max_by(c, when_present).alias(c), F.max(when_present).alias(f"{c}_date")]
    return current.groupBy(*PLACE).agg(*outs)


def active_cases(current: DataFrame) -> DataFrame:
    """Active = confirmed - deaths - recovered, with NULL deaths counted as 0."""
    active = F.col("confirmed") - F.coalesce(F.col("deaths"), F.lit(0)) - F.col("recovered")
    reported = F.col("active")
    return current.select(
        *PLACE, "obs_date", "confirmed", "deaths", "recovered",
        active.alias("active_calc"), reported.alias("reported_active"),
    ).select(*PLACE, "obs_date", "confirmed", "deaths", "recovered",
             F.col("active_calc").alias("active"), "reported_active",
             F.when(F.col("active_calc").isNotNull() & F.col("reported_active").isNotNull(),
                    F.col("active_calc") == F.col("reported_active")).alias("matches"))


def country_daily_smoothed(totals: DataFrame, width: int = 7) -> DataFrame:
    """Daily changes and trailing row means per country on country-day totals."""
    w = Window.partitionBy("country_region").orderBy("obs_date")
    frame = w.rowsBetween(1 - width, Window.currentRow)
    ch = totals.select("country_region", "obs_date", "confirmed", "deaths",
                       change("confirmed", w).alias("new_cases"),
                       change("deaths", w).alias("new_deaths"))
    return ch.select("*", F.avg("new_cases").over(frame).alias("new_cases_7d"),
                     F.avg("new_deaths").over(frame).alias("new_deaths_7d"))


def doubling_time(totals: DataFrame) -> DataFrame:
    """Days back from each country's last date to a total of at most half.

    The smallest k >= 1 with a date D - k whose total is at most C / 2, where
    C is the total on the last date D; NULL when none, or C is NULL or 0.
    """
    whole = Window.partitionBy("country_region")
    with_last = totals.select(
        "country_region", "obs_date", "confirmed",
        F.max("obs_date").over(whole).alias("last_date"),
        F.max_by("confirmed", "obs_date").over(whole).alias("last_confirmed"))
    half = F.when((F.col("obs_date") < F.col("last_date"))
                  & (F.col("confirmed") * 2 <= F.col("last_confirmed")), F.col("obs_date"))
    agg = (with_last.groupBy("country_region")
           .agg(F.first("last_date").alias("last_date"),
                F.first("last_confirmed").alias("confirmed"),
                F.max(half).alias("half_date")))
    days = F.datediff("last_date", "half_date").cast("long")
    return agg.select("country_region", "last_date", "confirmed",
                      F.when(F.col("confirmed").isNotNull() & (F.col("confirmed") != 0), days)
                      .alias("doubling_days"))
