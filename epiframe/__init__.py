"""epiframe: epidemiological surveillance analytics on Apache Spark.

The package turns raw case reports (cumulative counts per place and day),
raw CSV exports and two per-country snapshots into a current series,
daily changes, rolling means, rates, source comparisons, ranked reports
and chart-ready tables.  Every transformation is a DataFrame function built
from Spark's own expressions, so the same code runs on a laptop or a cluster.

Layout:
  functions/  Column -> Column helpers (dates, exact rounding, rates, names)
  sources/    table, CSV and JDBC readers and writers
  operators/  DataFrame -> DataFrame building blocks (conform, series, windows)
  plans/      the reports and jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming ingestion and monitors
"""

__version__ = "0.1.0"
