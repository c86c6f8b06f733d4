"""Totals as they were known at past dates, for all months in one pass.

Reports have two dates: the day they describe and the day they arrive.  Every version
of a place and day counts from the first month whose cutoff it meets until a
later version takes its place.  Of versions that count over the same months only the
latest day matters, which leaves about one row per place and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.arith import rounded_ratio
from epiframe.operators.series import PLACE

DAY_MICROS = 86_400_000_000


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def month_end(number: Column) -> Column:
    return F.last_day(F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1)))


def month_end_revisions(series: DataFrame, last_day: Column, delay_days: int = 7) -> DataFrame:
    """Each country's confirmed total at every month's end as known ``delay_days`` full days later, and as known now.

    ``series`` is a conformed series and ``last_day`` its latest day.  A place counts with
    its latest known count up to the month's end.  Months run from the country's first day to
    ``last_day``; a total without any count is NULL.
    """
    dated = series.where("obs_date is not null")
    last = month_number(last_day)
    # The first month's end M with arrival before M + delay_days + 1 days, 00:00 UTC.
    arrival = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(DAY_MICROS)).cast("int"))
    versions = (dated.groupBy(*PLACE, "obs_date", month_number(F.date_sub(arrival, delay_days)).alias("known"))
                .agg(F.max(F.struct("ingested_at", "confirmed")).alias("newest")))
    replaced = F.lead("known").over(Window.partitionBy(*PLACE, "obs_date").orderBy("known"))
    own = month_number(F.col("obs_date"))
    then = F.struct(F.lit(True).alias("then"), F.greatest("known", own).alias("start"), F.col("replaced").alias("until"))
    now = F.struct(F.lit(False).alias("then"), own.alias("start"), F.col("replaced").alias("until"))
    spans = (versions.withColumn("replaced", replaced)
             .select(*PLACE, F.struct("obs_date", F.col("newest.confirmed").alias("confirmed")).alias("latest"),
                     F.explode(F.when(F.col("replaced").isNull(), F.array(then, now)).otherwise(F.array(then))).alias("s"))
             .where("latest.confirmed is not null").groupBy(*PLACE, "s").agg(F.max("latest").alias("latest"))
             .select(*PLACE, "s.*", "latest"))
    # Versions never replaced follow each other, so each is carried to the next one's start.
    w = Window.partitionBy(*PLACE, "then", F.col("until").isNull()).orderBy("start")
    lasting = F.col("until").isNull()
    months = (spans.select(
        *PLACE, "then", "start", F.when(lasting, F.max("latest").over(w)).otherwise(F.col("latest")).alias("latest"),
        F.least(F.coalesce(F.when(lasting, F.lead("start").over(w)).otherwise(F.col("until")), last + 1), last + 1)
        .alias("end"))
        .where("start < end").select("*", F.explode(F.sequence("start", F.col("end") - 1)).alias("month"))
        .groupBy(*PLACE, "then", "month").agg(F.max("latest").alias("latest")))
    totals = months.groupBy("country_region", "month").agg(
        F.sum(F.when(F.col("then"), F.col("latest.confirmed"))).alias("confirmed_then"),
        F.sum(F.when(~F.col("then"), F.col("latest.confirmed"))).alias("confirmed_now"))
    calendar = dated.groupBy("country_region").agg(F.min("obs_date").alias("first")).select(
        "country_region", F.explode(F.sequence(month_number(F.col("first")), last)).alias("month"))
    revision = F.col("confirmed_now") - F.col("confirmed_then")
    return calendar.join(totals, ["country_region", "month"], "left").select(
        "country_region", month_end(F.col("month")).alias("month_end"), "confirmed_then", "confirmed_now",
        revision.alias("revision"), rounded_ratio(revision, F.col("confirmed_then"), 100).alias("revision_pct"))
