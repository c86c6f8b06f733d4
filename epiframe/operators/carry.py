"""World and per-country figures built from carried country-day totals.

A country's *carried* value on day d is its total on the latest of its
days up to d, or 0 before its first day.  World totals sum carried values
over countries.  Instead of filling a country x day grid, each country's
carried value is treated as a step function: a row contributes the step
from its previous total, the steps are summed per day, and a running sum
over days gives the world total.  The per-day table has one row per
calendar day, so its ordered window is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.arith import outcome_ratio, rounded_ratio

COUNTS = ("confirmed", "deaths", "recovered")

GLOBAL_DAILY_COLUMNS = ["obs_date", "confirmed", "deaths", "recovered", "active", "new_cases",
                        "new_deaths", "new_recovered", "deaths_per_100_cases",
                        "recovered_per_100_cases", "deaths_per_100_recovered",
                        "country_count"]


def week_pct_increase(change: Column, last_week: Column) -> Column:
    """r2(change x 100 / last week); 0 when last week is 0; NULL when either is NULL."""
    return (F.when(change.isNull() | last_week.isNull(), F.lit(None).cast("double"))
            .when(last_week == 0, F.lit(0.0))
            .otherwise(rounded_ratio(change, last_week, 100)))


def weekly_change(totals: DataFrame) -> DataFrame:
    """Per country and day: confirmed exactly seven calendar days earlier."""
    w = (Window.partitionBy("country_region").orderBy(F.unix_date("obs_date"))
         .rangeBetween(-7, -7))
    lw = totals.select("country_region", "obs_date", "confirmed",
                       F.max("confirmed").over(w).alias("confirmed_last_week"))
    change = F.col("confirmed") - F.col("confirmed_last_week")
    return lw.select("*", change.alias("week_change"),
                     week_pct_increase(change, F.col("confirmed_last_week"))
                     .alias("week_pct_increase"))


def carried_weekly_change(totals: DataFrame) -> DataFrame:
    """Per country and day D: the carried total of D - 7 and the change since.

    Where D - 7 is missing from a country's days, its total comes from the
    latest day before it (``last_week_date``), as ``latest_snapshot`` carries
    totals; before the country's first day the carried total is 0.  The
    frame is unbounded only in the past of one country's own days, which the
    calendar bounds.
    """
    frame = (Window.partitionBy("country_region").orderBy(F.unix_date("obs_date"))
             .rangeBetween(Window.unboundedPreceding, -7))
    last_week_date = F.max("obs_date").over(frame)
    carried = (F.when(last_week_date.isNull(), F.lit(0).cast("long"))
               .otherwise(F.last("confirmed").over(frame)))
    lw = totals.select("country_region", "obs_date", "confirmed",
                       last_week_date.alias("last_week_date"),
                       carried.alias("confirmed_last_week"))
    change = F.col("confirmed") - F.col("confirmed_last_week")
    return lw.select("*", change.alias("week_change"),
                     week_pct_increase(change, F.col("confirmed_last_week"))
                     .alias("week_pct_increase"))


def outcome_ratios(totals: DataFrame) -> DataFrame:
    """Deaths and recoveries per 100 cases and deaths per 100 recovered."""
    return totals.select("country_region", "obs_date", "confirmed", "deaths", "recovered",
                         outcome_ratio("deaths", "confirmed").alias("deaths_per_100_cases"),
                         outcome_ratio("recovered", "confirmed").alias("recovered_per_100_cases"),
                         outcome_ratio("deaths", "recovered").alias("deaths_per_100_recovered"))


def global_daily(totals: DataFrame, clip_new_cases: bool = True) -> DataFrame:
    """World totals per day from carried country totals.

    ``new_cases`` sums each country's carried change from the previous day,
    with negative changes counted as 0 when ``clip_new_cases``; deaths and
    recoveries change as plain differences of world totals.  All three are
    0 on the first day.
    """
    w = Window.partitionBy("country_region").orderBy("obs_date")
    first = F.lag("obs_date").over(w).isNull()
    steps = []
    for c in COUNTS:
        prev = F.lag(c).over(w)
        # Before its first day a country carries a known 0.
        prev_known = F.when(first, F.lit(1)).otherwise(prev.isNotNull().cast("int"))
        prev_value = F.when(first, F.lit(0)).otherwise(F.coalesce(prev, F.lit(0)))
        steps.append((F.coalesce(F.col(c), F.lit(0)) - prev_value).alias(f"_d_{c}"))
        steps.append((F.col(c).isNotNull().cast("int") - prev_known).alias(f"_k_{c}"))
    prev_conf = F.when(first, F.lit(0)).otherwise(F.lag("confirmed").over(w))
    case_step = F.col("confirmed") - prev_conf
    if clip_new_cases:
        case_step = F.greatest(case_step, F.lit(0))
    pos_now = F.coalesce(F.col("confirmed") > 0, F.lit(False)).cast("int")
    pos_prev = F.when(first, F.lit(0)).otherwise(
        F.coalesce(F.lag("confirmed").over(w) > 0, F.lit(False)).cast("int"))
    per_row = totals.select("obs_date", *steps, case_step.alias("_new_cases"),
                            (pos_now - pos_prev).alias("_d_pos"),
                            first.cast("int").alias("_starts"))
    per_day = per_row.groupBy("obs_date").agg(
        *[F.sum(c).alias(c) for c in per_row.columns if c != "obs_date"])

    # Every country carries a known 0 before its first day, so a world total
    # is NULL only when every country has started and carries NULL.  The
    # running sum of the known-steps is minus the number of started countries
    # carrying NULL; the number of countries is the final started count.  The
    # per-day table has one row per calendar day, so these windows are small.
    run = Window.orderBy("obs_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = per_day.select("*", F.sum("_starts").over(run).alias("_started"))
    n_countries = F.max("_started").over(Window.partitionBy())
    world = started.select(
        "obs_date", "_new_cases",
        *[F.when(n_countries + F.sum(f"_k_{c}").over(run) > 0, F.sum(f"_d_{c}").over(run))
          .alias(c) for c in COUNTS],
        F.sum("_d_pos").over(run).alias("country_count"))
    order = Window.orderBy("obs_date")
    is_first = F.lag("obs_date").over(order).isNull()

    def change(c: str) -> Column:
        return F.when(is_first, F.lit(0)).otherwise(F.col(c) - F.lag(c).over(order))

    out = world.select(
        "obs_date", *COUNTS,
        (F.col("confirmed") - F.col("deaths") - F.col("recovered")).alias("active"),
        F.when(is_first, F.lit(0)).otherwise(F.coalesce("_new_cases", F.lit(0)))
        .alias("new_cases"),
        change("deaths").alias("new_deaths"), change("recovered").alias("new_recovered"),
        "country_count")
    return out.select(
        "obs_date", *[F.col(c).cast("long").alias(c) for c in
                      ("confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths",
                       "new_recovered")],
        outcome_ratio("deaths", "confirmed").alias("deaths_per_100_cases"),
        outcome_ratio("recovered", "confirmed").alias("recovered_per_100_cases"),
        outcome_ratio("deaths", "recovered").alias("deaths_per_100_recovered"),
        F.col("country_count").cast("long").alias("country_count"))


LATEST_SNAPSHOT_COLUMNS = ["country_region", "confirmed", "deaths", "recovered", "active",
                           "new_cases", "new_deaths", "new_recovered", "deaths_per_100_cases",
                           "recovered_per_100_cases", "deaths_per_100_recovered",
                           "confirmed_last_week", "week_change", "week_pct_increase",
                           "who_region"]


def latest_snapshot(current: DataFrame, last_day: Column | None = None) -> DataFrame:
    """Country totals on the last series day D with changes and weekly figures.

    D is a scalar subquery, by default over ``current``; callers holding the
    raw reports pass a cheaper one (the largest parsed day of the reports,
    which is the same day).  The current series is read once: one
    grouping-sets aggregate yields both the country-day totals and the
    per-country region counts, and one per-country aggregate then takes the
    carried values on D, D - 1 and D - 7 and the most frequent region.
    """
    if last_day is None:
        last_day = current.select(F.max("obs_date")).scalar()
    prev_day = F.date_sub(last_day, 1)
    week_day = F.date_sub(last_day, 7)
    both = current.groupingSets(
        [["country_region", "obs_date"], ["country_region", "who_region"]],
        "country_region", "obs_date", "who_region",
    ).agg(*[F.sum(c).alias(c) for c in COUNTS], F.count(F.lit(1)).alias("_n"),
          F.grouping_id().alias("_set"))
    # _set is 1 for (country, day) rows and 2 for (country, region) rows.
    region_rank = F.when((F.col("_set") == 2) & F.col("who_region").isNotNull(),
                         F.struct((-F.col("_n")).alias("m"), F.col("who_region").alias("r")))
    day_rows = F.col("_set") == 1

    def carried(c: str, day: Column) -> Column:
        on_or_before = F.when(day_rows & (F.col("obs_date") <= day), F.col("obs_date"))
        return F.when(F.max(on_or_before).isNull(), F.lit(0)).otherwise(
            F.max_by(c, on_or_before))

    agg = both.groupBy("country_region").agg(
        *[carried(c, last_day).alias(c) for c in COUNTS],
        *[carried(c, prev_day).alias(f"_p_{c}") for c in COUNTS],
        carried("confirmed", week_day).alias("confirmed_last_week"),
        F.max(day_rows.cast("int")).alias("_dated"),
        F.min_by("who_region", region_rank).alias("who_region"))
    week_change = F.col("confirmed") - F.col("confirmed_last_week")
    out = agg.where(F.col("_dated") == 1).select(
        "country_region", *COUNTS,
        (F.col("confirmed") - F.coalesce("deaths", F.lit(0)) - F.col("recovered")).alias("active"),
        # Unknown where a total is: the greatest of NULL and 0 would be 0.
        F.when((F.col("confirmed") - F.col("_p_confirmed")).isNotNull(),
               F.greatest(F.col("confirmed") - F.col("_p_confirmed"), F.lit(0))).alias("new_cases"),
        (F.col("deaths") - F.col("_p_deaths")).alias("new_deaths"),
        (F.col("recovered") - F.col("_p_recovered")).alias("new_recovered"),
        outcome_ratio("deaths", "confirmed").alias("deaths_per_100_cases"),
        outcome_ratio("recovered", "confirmed").alias("recovered_per_100_cases"),
        outcome_ratio("deaths", "recovered").alias("deaths_per_100_recovered"),
        "confirmed_last_week", week_change.alias("week_change"),
        week_pct_increase(week_change, F.col("confirmed_last_week")).alias("week_pct_increase"),
        "who_region")
    return out.select(*LATEST_SNAPSHOT_COLUMNS)
