"""Data-quality views of the raw reports and the sources they are compared with."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.dates import date_layout, hours_after_day_end, parse_report_date
from epiframe.functions.names import country_key
from epiframe.operators.series import winner_struct


def date_text_audit(reports: DataFrame) -> DataFrame:
    """Every distinct day text with its parsed day, layout and row count."""
    counted = reports.groupBy(F.col("report_date").alias("date_text")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counted.select("date_text", parse_report_date("date_text").alias("obs_date"),
                          date_layout("date_text").alias("layout"), "n_rows")


def unmatched_country_names(reports: DataFrame, population: DataFrame,
                            cases: DataFrame) -> DataFrame:
    """Names not spelled identically in all three sources, and where each occurs."""
    s = reports.groupBy("country_region").agg(F.count(F.lit(1)).alias("series_rows"))
    p = population.select("country_region", F.lit(True).alias("in_population")).distinct()
    c = cases.select("country_region", F.lit(True).alias("in_case")).distinct()
    j = s.join(p, "country_region", "full").join(c, "country_region", "full")
    out = j.select("country_region",
                   F.col("series_rows").isNotNull().alias("in_series"),
                   F.coalesce("in_population", F.lit(False)).alias("in_population"),
                   F.coalesce("in_case", F.lit(False)).alias("in_case"),
                   F.coalesce("series_rows", F.lit(0)).cast("long").alias("series_rows"))
    return out.where(~(F.col("in_series") & F.col("in_population") & F.col("in_case")))


def country_name_aliases(reports: DataFrame, population: DataFrame,
                         cases: DataFrame) -> DataFrame:
    """Every country name of the three sources with its matching key.

    Names sharing a key (see ``country_key``) are spellings of one country.
    The canonical spelling of a key is the case snapshot's, which the series
    also uses, else the population snapshot's, else the series'; the smallest
    name breaks a tie within one source.  ``key_sources`` counts the sources
    in which some spelling of the key occurs, so a name with ``key_sources``
    of 3 joins all three sources through its key even where its own spelling
    does not.  The series is reduced to its distinct names before any join.
    """
    s = reports.groupBy("country_region").agg(F.count(F.lit(1)).alias("series_rows"))
    p = population.select("country_region", F.lit(True).alias("in_population")).distinct()
    c = cases.select("country_region", F.lit(True).alias("in_case")).distinct()
    j = s.join(p, "country_region", "full").join(c, "country_region", "full")
    names = j.select("country_region",
                     country_key("country_region").alias("name_key"),
                     F.col("series_rows").isNotNull().alias("in_series"),
                     F.coalesce("in_population", F.lit(False)).alias("in_population"),
                     F.coalesce("in_case", F.lit(False)).alias("in_case"),
                     F.coalesce("series_rows", F.lit(0)).cast("long").alias("series_rows"))
    by_key = Window.partitionBy("name_key")
    preference = (F.when(F.col("in_case"), F.lit(0)).when(F.col("in_population"), F.lit(1))
                  .otherwise(F.lit(2)))
    canonical = F.min(F.struct(preference.alias("p"), F.col("country_region").alias("n")))
    present = [F.max(F.col(f).cast("int")).over(by_key)
               for f in ("in_series", "in_population", "in_case")]
    return names.select(
        "country_region", "name_key",
        canonical.over(by_key)["n"].alias("canonical_name"),
        F.count(F.lit(1)).over(by_key).alias("n_spellings"),
        "in_series", "in_population", "in_case", "series_rows",
        (present[0] + present[1] + present[2]).alias("key_sources"))


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies."""
    cols = reports.columns
    return (reports.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


def restated_reports(reports: DataFrame) -> DataFrame:
    """Places and days reported more than once with differing values.

    Exact repeats count once (a distinct over the raw rows, reduced map-side
    first).  The first version is the earliest arrival (ties: smallest
    confirmed); the last is the row the current series keeps.
    """
    distinct = reports.distinct()
    dated = (distinct.select("*", parse_report_date("report_date").alias("obs_date"),
                             F.col("lon").alias("long"))
             .where(F.col("obs_date").isNotNull()))
    key = ["country_region", "province_state", "obs_date"]
    agg = dated.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.min(F.struct("ingested_at", "confirmed")).alias("_first"),
        F.max(winner_struct()).alias("_last"))
    return (agg.where(F.col("n_versions") >= 2)
            .select(*key, "n_versions", "first_ingested", "last_ingested",
                    F.col("_first.confirmed").alias("first_confirmed"),
                    F.col("_last.confirmed").alias("last_confirmed")))


def report_latency(series: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per country, hours from the end of the described day to arrival."""
    dated = series.where(F.col("obs_date").isNotNull())
    lag = hours_after_day_end("ingested_at", "obs_date")
    return (dated.select("country_region", lag.alias("lag"))
            .groupBy("country_region")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("lag") > late_hours, 1)).alias("n_late"),
                 F.max("lag").alias("max_lag_hours"),
                 F.avg("lag").alias("mean_lag_hours")))


def column_presence(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every column of every table: rows, NULLs (NaN counts too), presence.

    One aggregate pass per table computes all its counts; the result is
    unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__n")]
        for field in df.schema.fields:
            c = F.col(f"`{field.name}`")
            missing = c.isNull()
            if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
                missing = missing | F.isnan(c)
            aggs.append(F.sum(missing.cast("long")).alias(field.name))
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.lit(name).alias("table_name"), F.col("__n").alias("n_rows"),
            F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                         F.coalesce(F.col(f"`{f.name}`"), F.lit(0))
                                         .cast("long").alias("n_null"))
                                for f in df.schema.fields])).alias("c"))
        parts.append(stacked.select("table_name", "c.column_name", "n_rows", "c.n_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("present", F.col("n_null") < F.col("n_rows"))


def approx_places_per_country(reports: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct provinces per country; a NULL province counts once.

    A mergeable HLL sketch per country is built map-side and merged after the
    shuffle.  The sketch stores small cardinalities as an exact list, so
    counts up to a few hundred are exact; larger ones have a relative
    standard error of about 1.04 / sqrt(2^lg_config_k).
    """
    agg = reports.groupBy("country_region").agg(
        # Sketches skip empty and missing text, so every value gets a letter in front.
        F.hll_sketch_agg(F.coalesce(F.concat(F.lit("v"), "province_state"), F.lit("n")), lg_config_k)
        .alias("sk"))
    return agg.select("country_region",
                      F.hll_sketch_estimate("sk").cast("long")
                      .alias("places_approx"))
