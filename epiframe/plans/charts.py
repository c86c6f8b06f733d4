"""Chart datasets: the rows behind each ranking and scatter chart.

Each dataset is a function of an already computed table (so a job can
compute the table once and derive all its charts), plus a query of
(spark, data_dir) that builds that table first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.plans import snapshots


def top_values(df: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest non-NULL ``value``; ties by country."""
    return (df.where(F.col(value).isNotNull())
            .orderBy(F.col(value).desc(), F.col("country_region").asc_nulls_first())
            .limit(k).select("country_region", value))


def fatality_chart(metrics: DataFrame, k: int = 20) -> DataFrame:
    """Highest case fatality in percent, from country metrics (a fraction)."""
    return top_values(metrics.select("country_region", (F.col("cfr") * 100).alias("cfr_pct")),
                      "cfr_pct", k)


def incidence_chart(metrics: DataFrame, k: int = 20) -> DataFrame:
    """Most new cases per 100,000 people."""
    return top_values(metrics, "incidence_per_100k", k)


def mortality_chart(metrics: DataFrame, k: int = 20) -> DataFrame:
    """Most deaths per 100,000 people."""
    return top_values(metrics, "deaths_per_100k", k)


def agreement_chart(metrics: DataFrame) -> DataFrame:
    """Merged confirmed against population-snapshot total cases, log10 scales."""

    def log10(c: str):
        return F.when(F.col(c) > 0, F.log10(F.col(c).cast("double")))

    return (metrics.where(F.col("pct_diff_wm_cwl").isNotNull())
            .select("country_region", "confirmed_final", "total_cases",
                    log10("confirmed_final").alias("log10_confirmed_final"),
                    log10("total_cases").alias("log10_total_cases")))


def positivity_chart(epi_table: DataFrame) -> DataFrame:
    """Testing rate against positivity proxy where both exist (may be empty)."""
    return (epi_table.where(F.col("tests_per_100k").isNotNull()
                            & F.col("positivity_proxy").isNotNull())
            .select("country_region", "tests_per_100k", "positivity_proxy"))


def fatality_leaders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Countries with the highest case fatality in percent."""
    return fatality_chart(snapshots.country_metrics(spark, data_dir), k)


def incidence_leaders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Countries with the most new cases per 100,000 people."""
    return incidence_chart(snapshots.country_metrics(spark, data_dir), k)


def mortality_leaders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Countries with the most deaths per 100,000 people."""
    return mortality_chart(snapshots.country_metrics(spark, data_dir), k)


def _leaders_sql(expr: str, name: str, k: int = 20) -> str:
    return (f"SELECT country_region, {name} FROM (SELECT country_region, {expr} AS {name} "
            f"FROM ({snapshots.COUNTRY_METRICS_SQL}) m) q WHERE {name} IS NOT NULL "
            f"ORDER BY {name} DESC, country_region LIMIT {k}")


FATALITY_LEADERS_SQL = _leaders_sql("cfr * 100", "cfr_pct")
INCIDENCE_LEADERS_SQL = _leaders_sql("incidence_per_100k", "incidence_per_100k")
MORTALITY_LEADERS_SQL = _leaders_sql("deaths_per_100k", "deaths_per_100k")


def source_agreement_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged confirmed against population-snapshot total cases, on log scales."""
    return agreement_chart(snapshots.country_metrics(spark, data_dir))


SOURCE_AGREEMENT_POINTS_SQL = f"""
SELECT country_region, confirmed_final, total_cases,
       CASE WHEN confirmed_final > 0 THEN log10(confirmed_final) END AS log10_confirmed_final,
       CASE WHEN total_cases > 0 THEN log10(total_cases) END AS log10_total_cases
FROM ({snapshots.COUNTRY_METRICS_SQL}) m WHERE pct_diff_wm_cwl IS NOT NULL"""


def positivity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Testing rate against positivity proxy where both exist (may be empty)."""
    return positivity_chart(snapshots.epidemiology_table(spark, data_dir))


POSITIVITY_POINTS_SQL = f"""
SELECT country_region, tests_per_100k, positivity_proxy
FROM ({snapshots.EPIDEMIOLOGY_TABLE_SQL}) t
WHERE tests_per_100k IS NOT NULL AND positivity_proxy IS NOT NULL"""
