"""End-to-end jobs: compute a table once, export it and its chart datasets.

Each job writes into ``out_dir`` (by default a fresh folder under the
shared checkpoint folder) and returns its main table.  That table is written
once and read back, so the export and every chart dataset derived from it
share the same rows and no executor memory stays occupied after the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import metrics as metric_ops
from epiframe.operators import trends as trend_ops
from epiframe.plans import charts, reports, trends
from epiframe.session import work_path
from epiframe.sources.files import write_csv_export
from epiframe.sources.tables import query_scan, read_table


def _computed(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def epi_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge both snapshots, derive rates, export the table and four charts.

    Writes ``epi_table`` (sorted by confirmed, NULL last) and the
    ``fatality``, ``incidence``, ``mortality`` and ``positivity`` datasets
    as CSV exports with a header and NA for NULL.
    """
    out = out_dir or work_path(spark, "epi_table_job")
    table = _computed(metric_ops.epidemiology_table(read_table(spark, data_dir, "population_snapshot"),
                                                    read_table(spark, data_dir, "case_snapshot")), "epi_rates")
    write_csv_export(table.orderBy(F.col("confirmed").desc_nulls_last()), f"{out}/epi_table")
    write_csv_export(charts.top_values(table, "cfr_pct", 20), f"{out}/fatality")
    write_csv_export(charts.top_values(table, "new_cases_per_100k", 20), f"{out}/incidence")
    write_csv_export(charts.top_values(table, "deaths_per_100k", 20), f"{out}/mortality")
    write_csv_export(charts.positivity_chart(table), f"{out}/positivity")
    return table


def summary_metrics_job(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Conform three sources, compute country metrics and trends, export.

    Writes ``summary_metrics`` as a CSV export, the enriched series as a
    Parquet table, and the chart datasets ``fatality``, ``incidence``,
    ``mortality``, ``trends_of_snapshot_leaders`` and ``source_agreement``.
    The metrics use only the series peak, so they never wait for the
    windowed trend computation.
    """
    out = out_dir or work_path(spark, "summary_metrics_job")
    m = _computed(metric_ops.country_metrics(read_table(spark, data_dir, "population_snapshot"),
                                             read_table(spark, data_dir, "case_snapshot"),
                                             read_table(spark, data_dir, "case_reports")), "country_metrics")
    write_csv_export(m, f"{out}/summary_metrics")
    write_csv_export(charts.fatality_chart(m), f"{out}/fatality")
    write_csv_export(charts.incidence_chart(m), f"{out}/incidence")
    write_csv_export(charts.mortality_chart(m), f"{out}/mortality")
    write_csv_export(charts.agreement_chart(m), f"{out}/source_agreement")
    enriched_path = f"{out}/enriched_series"
    trend_ops.enriched_series(trends.series(spark, data_dir)).write.mode("errorifexists") \
        .parquet(enriched_path)
    leaders = (m.orderBy(F.col("confirmed_final").desc_nulls_last(),
                         F.col("country_region").asc_nulls_first())
               .limit(6).select("country_region"))
    chart = (spark.read.parquet(enriched_path)
             .join(F.broadcast(leaders), "country_region", "left_semi")
             .where(F.col("obs_date").isNotNull())
             .select("obs_date", "country_region", "new_cases_7d"))
    write_csv_export(chart, f"{out}/trends_of_snapshot_leaders", single_file=False)
    return m


def trends_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily changes and 7-day means, a per-country summary and chart data.

    Writes ``country_summary`` as a CSV export and the six-country chart
    dataset ``trends_of_series_leaders``.
    """
    out = out_dir or work_path(spark, "trends_job")
    summary = trend_ops.trend_summary(trend_ops.daily_trends(trends.series(spark, data_dir)))
    summary = _computed(summary, "trend_summary")
    write_csv_export(summary, f"{out}/country_summary")
    write_csv_export(trends.trends_of_series_leaders(spark, data_dir),
                     f"{out}/trends_of_series_leaders", single_file=False)
    return summary


def sql_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five ranked reports, each written as its own table, and together
    as (report, rank, row_json) rows."""
    out = out_dir or work_path(spark, "sql_reports_job")
    series = read_table(spark, data_dir, "case_reports")
    population = read_table(spark, data_dir, "population_snapshot")
    cases = read_table(spark, data_dir, "case_snapshot")
    built = {
        "top_death_rates": reports.rank_death_rates(series, rank_col="rank"),
        "top_total_cases": reports.rank_total_cases(population, rank_col="rank"),
        "top_confirmed": reports.rank_confirmed(cases, rank_col="rank"),
        "source_comparison": reports.compare_sources(series, population, cases,
                                                     rank_col="rank"),
        "epidemiology_stats": reports.rank_epidemiology(series, population, cases,
                                                        rank_col="rank"),
    }
    parts = []
    for name, df in built.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        df = spark.read.schema(df.schema).parquet(f"{out}/{name}")
        cols = [c for c in df.columns if c != "rank"]
        parts.append(df.select(
            F.lit(name).alias("report"), F.col("rank").cast("int").alias("rank"),
            F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row_json")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# A user-editable statement over the loaded tables: reports and places per
# country beside both snapshots' totals.
DEFAULT_USER_SQL = """
SELECT r.country_region, count(*) AS n_reports,
       count(DISTINCT r.province_state) AS n_named_places,
       max(r.confirmed) AS peak_confirmed, max(p.total_cases) AS population_total_cases,
       max(c.confirmed) AS case_snapshot_confirmed
FROM case_reports r
LEFT JOIN population_snapshot p ON r.country_region = p.country_region
LEFT JOIN case_snapshot c ON r.country_region = c.country_region
GROUP BY r.country_region
"""


def user_sql_query(spark: SparkSession, data_dir: str, sql: str = DEFAULT_USER_SQL) -> DataFrame:
    """Run a user-edited SQL statement over the loaded tables."""
    return query_scan(spark, data_dir, sql)
