"""Every version of the series, and the checks that reports pass before they count."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_report_date
from epiframe.operators.series import PLACE

FIGURES = ["confirmed", "deaths", "recovered"]
HISTORY_COLUMNS = [*PLACE, "obs_date", "revision", "valid_from", "valid_to", *FIGURES]


def series_history(series: DataFrame) -> DataFrame:
    """One row per place, day and span of time in which its three figures stayed the same.

    ``series`` is a conformed series; undated rows are left out.  The latest arrival counts, of those at one
    instant the one with the larger counts, as in the current series.  ``valid_to`` is the first instant
    of the next span, NULL for the last.
    """
    key = [*PLACE, "obs_date"]
    arrivals = (series.where("obs_date is not null").groupBy(*key, F.col("ingested_at").alias("valid_from"))
                .agg(F.max(F.struct(*FIGURES)).alias("now")))
    w = Window.partitionBy(*key).orderBy("valid_from")
    before = arrivals.select("*", F.lag("now").over(w).alias("before"))
    changed = before.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    return changed.select(*key, F.row_number().over(w).alias("revision"), "valid_from",
                          F.lead("valid_from").over(w).alias("valid_to"), "now.*").select(*HISTORY_COLUMNS)


def series_as_of(history: DataFrame, instant: datetime.datetime) -> DataFrame:
    """The figures of every place and day that counted at ``instant``."""
    at = F.lit(instant)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select(*PLACE, "obs_date", *FIGURES))


def report_rules() -> dict[str, Column]:
    """Contradictions within a case report; a rule holds where the report breaks it, and NULL breaks none."""
    day = parse_report_date("report_date")
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
    confirmed, deaths, recovered = map(F.col, FIGURES)
    outcomes = F.coalesce(deaths, F.lit(0)) + F.coalesce(recovered, F.lit(0))
    negative = [F.coalesce(c < 0, F.lit(False)) for c in (confirmed, deaths, recovered)]
    return {"no_date": day.isNull(), "future_date": day > arrived, "no_confirmed": confirmed.isNull(),
            "negative_count": negative[0] | negative[1] | negative[2], "outcomes_exceed_cases": outcomes > confirmed,
            "active_mismatch": F.col("active") != confirmed - deaths - recovered}


def judged_reports(reports: DataFrame) -> DataFrame:
    """Every report with the names of all rules that it breaks, in ``broken_rules``."""
    names = [F.when(broken, F.lit(name)) for name, broken in report_rules().items()]
    return reports.withColumn("broken_rules", F.array_compact(F.array(*names)))


def broken_rule_counts(judged: DataFrame) -> DataFrame:
    """Reports per country, and how many break each rule; one row per country and rule, zeros included."""
    rules = list(report_rules())
    counted = judged.groupBy("country_region").agg(
        F.count(F.lit(1)).alias("n_reports"),
        *[F.sum(F.array_contains("broken_rules", r).cast("long")).alias(r) for r in rules])
    return counted.select("country_region", "n_reports", F.explode(F.array(
        *[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_broken")) for r in rules])).alias("r")
    ).select("country_region", "r.rule", "n_reports", "r.n_broken")
