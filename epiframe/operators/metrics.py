"""Per-country rate tables built from the two snapshots and the series.

Similar names carry different definitions in different tables; each table
keeps its own:

* ``epidemiology_table`` rates are rounded to 2 places, percentages, and
  negative new cases or deaths give NULL incidence or mortality.
* ``country_metrics`` rates are unrounded fractions (cfr, recovery_pct) or
  per-100,000 values, and negatives are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.arith import percent_difference, rounded_ratio
from epiframe.functions.names import country_key

EPI_TABLE_COLUMNS = ["country_region", "population", "confirmed", "deaths", "recovered",
                     "new_cases", "total_tests", "continent", "new_cases_per_100k",
                     "deaths_per_100k", "cfr_pct", "recovery_pct", "tests_per_100k",
                     "positivity_proxy"]


def merge_snapshots(population: DataFrame, cases: DataFrame) -> DataFrame:
    """Full join of the snapshots on the exact name, with merged counts.

    The case snapshot wins for confirmed, deaths and recovered; the
    population snapshot wins for new cases; continent falls back to the case
    snapshot's region.  Names differing by a space or case stay separate.
    """
    p = population.alias("p")
    c = cases.alias("c")
    j = p.join(c, F.col("p.country_region") == F.col("c.country_region"), "full")
    return j.select(
        F.coalesce("p.country_region", "c.country_region").alias("country_region"),
        F.col("p.population").alias("population"),
        F.coalesce("c.confirmed", "p.total_cases").alias("confirmed"),
        F.coalesce("c.deaths", "p.total_deaths").alias("deaths"),
        F.coalesce("c.recovered", "p.total_recovered").alias("recovered"),
        F.coalesce("p.new_cases", "c.new_cases").alias("new_cases"),
        F.col("p.total_tests").alias("total_tests"),
        F.coalesce("p.continent", "c.who_region").alias("continent"))


def positivity_proxy(new_cases: Column, tests_per_100k: Column, population: Column) -> Column:
    """New cases as a percentage of tests rebuilt from the *rounded* testing rate."""
    tests = tests_per_100k * population.cast("double") / F.lit(100_000.0)
    return F.when(tests_per_100k.isNotNull() & (tests_per_100k != 0),
                  F.try_divide(new_cases.cast("double") * F.lit(100.0), tests))


def epidemiology_rates(merged: DataFrame) -> DataFrame:
    """Five rounded rates and the positivity proxy over merged snapshot rows."""
    pos_pop = F.col("population") > 0
    pos_conf = F.col("confirmed") > 0
    tests_rate = F.when(pos_pop, rounded_ratio("total_tests", "population", 100_000))
    out = merged.select(
        "*",
        F.when(pos_pop & (F.col("new_cases") >= 0),
               rounded_ratio("new_cases", "population", 100_000)).alias("new_cases_per_100k"),
        F.when(pos_pop & (F.col("deaths") >= 0),
               rounded_ratio("deaths", "population", 100_000)).alias("deaths_per_100k"),
        F.when(pos_conf, rounded_ratio("deaths", "confirmed", 100)).alias("cfr_pct"),
        F.when(pos_conf, rounded_ratio("recovered", "confirmed", 100)).alias("recovery_pct"),
        tests_rate.alias("tests_per_100k"))
    return out.select(*EPI_TABLE_COLUMNS[:-1],
                      positivity_proxy(F.col("new_cases"), F.col("tests_per_100k"),
                                       F.col("population")).alias("positivity_proxy"))


def epidemiology_table(population: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per name in either snapshot with merged counts and rates."""
    return epidemiology_rates(merge_snapshots(population, cases))


COUNTRY_METRICS_COLUMNS = [
    "country_region", "population", "total_cases", "new_cases", "total_deaths",
    "total_recovered", "total_tests", "continent", "confirmed", "deaths", "recovered",
    "active", "new_cases_cwl", "confirmed_final", "deaths_final", "recovered_final", "cfr",
    "incidence_per_100k", "deaths_per_100k", "recovery_pct", "positivity",
    "ts_sum_confirmed", "pct_diff_wm_cwl", "pct_diff_wm_ts"]


def series_peaks(series: DataFrame) -> DataFrame:
    """Largest non-NULL confirmed per series country (a peak, not a sum)."""
    return series.groupBy("country_region").agg(F.max("confirmed").alias("ts_sum_confirmed"))


def _ratio(num: str, den: str, scale: float = 1.0) -> Column:
    return F.col(num).cast("double") * F.lit(scale) / F.col(den).cast("double")


def country_metrics(population: DataFrame, cases: DataFrame, series: DataFrame) -> DataFrame:
    """One row per population-snapshot country with unrounded rates.

    Counts prefer the case snapshot and fall back to the population
    snapshot's totals; the series contributes only its per-country peak, so
    this table never depends on the windowed trend computation.
    """
    p = population.select("country_region", "population", "total_cases", "new_cases",
                          "total_deaths", "total_recovered", "total_tests", "continent")
    c = cases.select("country_region", "confirmed", "deaths", "recovered", "active",
                     F.col("new_cases").alias("new_cases_cwl"))
    joined = (p.join(c, "country_region", "left")
              .join(series_peaks(series), "country_region", "left"))
    with_final = joined.select(
        "*",
        F.coalesce("confirmed", "total_cases").alias("confirmed_final"),
        F.coalesce("deaths", "total_deaths").alias("deaths_final"),
        F.coalesce("recovered", "total_recovered").alias("recovered_final"))
    pos_conf = F.col("confirmed_final") > 0
    pos_pop = F.col("population") > 0
    out = with_final.select(
        "*",
        F.when(pos_conf, _ratio("deaths_final", "confirmed_final")).alias("cfr"),
        F.when(pos_pop, _ratio("new_cases", "population", 100_000.0)).alias("incidence_per_100k"),
        F.when(pos_pop, _ratio("deaths_final", "population", 100_000.0)).alias("deaths_per_100k"),
        F.when(pos_conf, _ratio("recovered_final", "confirmed_final")).alias("recovery_pct"),
        F.lit(None).cast("double").alias("positivity"),
        percent_difference("total_cases", "confirmed_final").alias("pct_diff_wm_cwl"),
        percent_difference("total_cases", "ts_sum_confirmed").alias("pct_diff_wm_ts"))
    return out.select(*COUNTRY_METRICS_COLUMNS)


def snapshot_agreement(population: DataFrame, cases: DataFrame) -> DataFrame:
    """Both snapshots' counts for identically spelled countries, with % gaps."""
    p = population.select("country_region", "total_cases", "total_deaths")
    c = cases.select("country_region", "confirmed", "deaths")
    j = p.join(c, "country_region")
    return j.select("country_region", "total_cases", "confirmed", "total_deaths", "deaths",
                    percent_difference("total_cases", "confirmed").alias("pct_diff_cases"),
                    percent_difference("total_deaths", "deaths").alias("pct_diff_deaths"))


def aliased_snapshot_agreement(population: DataFrame, cases: DataFrame) -> DataFrame:
    """Both snapshots' counts per country-name key, spelling differences folded.

    Each snapshot is first reduced to one row per key (counts summed over the
    key's spellings, which are almost always one), so the join emits one row
    per key found in both, never a pair per spelling.
    """
    key = country_key("country_region").alias("name_key")
    p = population.groupBy(key).agg(
        F.min("country_region").alias("population_name"),
        F.count(F.lit(1)).alias("n_population_names"),
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_deaths").alias("total_deaths"))
    c = cases.groupBy(key).agg(
        F.min("country_region").alias("case_name"),
        F.count(F.lit(1)).alias("n_case_names"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"))
    j = p.join(c, "name_key")
    return j.select("name_key", "population_name", "case_name",
                    (F.col("population_name") == F.col("case_name")).alias("same_spelling"),
                    "n_population_names", "n_case_names",
                    "total_cases", "confirmed", "total_deaths", "deaths",
                    percent_difference("total_cases", "confirmed").alias("pct_diff_cases"),
                    percent_difference("total_deaths", "deaths").alias("pct_diff_deaths"))
