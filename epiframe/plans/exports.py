"""Loading raw CSV exports of the series: strict with quarantine, lenient, preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import exports
from epiframe.session import work_path
from epiframe.sources.files import append_table
from epiframe.sources.tables import read_table
from epiframe.sql_text import sql_parse_date


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "report_lines")


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header field of the exports with its cleaned column name."""
    return exports.clean_header_names(_lines(spark, data_dir))


CLEAN_COLUMN_NAMES_SQL = r"""
WITH h AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '^\x{feff}', ''), '\r$', ''), ',')
         AS f
  FROM report_lines WHERE line_no = 1),
e AS (SELECT DISTINCT CAST(generate_subscripts(f, 1) AS INTEGER) AS position,
             unnest(f) AS raw_name FROM h)
SELECT position, raw_name, lower(regexp_replace(raw_name, '\s+|/|\.', '_', 'g')) AS clean_name
FROM e"""


def bulk_load(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append valid export lines to a typed series table and set bad ones aside.

    Both outputs are appended, so loading further exports adds to them;
    no bad line fails the load.
    """
    rows, quarantine = exports.parse_export_lines(lines)
    append_table(rows, table_path)
    append_table(quarantine, quarantine_path)


def csv_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the exports into a typed series table; return its rows."""
    table = work_path(spark, "series_load")
    quarantine = work_path(spark, "series_quarantine")
    bulk_load(_lines(spark, data_dir), table, quarantine)
    return spark.read.parquet(table).select(*exports.SERIES_LOAD_COLUMNS)


def csv_lenient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently parse the exports: unreadable values become NULL."""
    return exports.parse_export_lines_lenient(_lines(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid export lines counted by file and reason."""
    _, quarantine = exports.parse_export_lines(_lines(spark, data_dir))
    return exports.quarantine_summary(quarantine)


def csv_preview(spark: SparkSession, data_dir: str,
                files: Sequence[str] | None = None, n: int = 3) -> DataFrame:
    """First ``n`` data lines of each export file, split into fields.

    With ``files``, only those files are previewed; a named file that does
    not exist simply gives no rows.
    """
    lines = _lines(spark, data_dir)
    if files is not None:
        lines = lines.where(F.col("file_name").isin(list(files)))
    return exports.preview_lines(lines, n)


# Data lines split into fields: every field follows a comma once the line is
# prefixed with one; a quoted field may hold commas and doubled quotes.
_SQL_FIELD = r',("(?:[^"]|"")*"|[^,"]*)'
_SQL_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_SQL_COUNT = r"[+-]?[0-9]+"

SQL_EXPORT_FIELDS = f"""
WITH l AS (SELECT line_id, file_name, line_no, regexp_replace(line, '\r$', '') AS t
           FROM report_lines WHERE line_no > 1),
s AS (SELECT *, regexp_extract_all(',' || t, '{_SQL_FIELD}', 1) AS raw,
             regexp_full_match(',' || t, '({_SQL_FIELD})*') AS well_quoted FROM l)
SELECT line_id, file_name, line_no, well_quoted, len(raw) AS n,
       list_transform(raw, lambda x: CASE WHEN regexp_full_match(x, '"((?:[^"]|"")*)"')
                                     THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                     ELSE x END) AS f
FROM s"""


def _sql_bad_count(i: int) -> str:
    return (f"(f[{i}] <> '' AND (NOT regexp_full_match(f[{i}], '{_SQL_COUNT}') "
            f"OR TRY_CAST(f[{i}] AS BIGINT) IS NULL))")


def _sql_bad_coord(i: int) -> str:
    return f"(f[{i}] <> '' AND NOT regexp_full_match(f[{i}], '{_SQL_DECIMAL}'))"


SQL_EXPORT_JUDGED = f"""
SELECT *, CASE
  WHEN n <> 10 OR NOT well_quoted THEN 'field_count'
  WHEN NOT regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       OR try_strptime(f[5], '%Y-%m-%d') IS NULL THEN 'bad_date'
  WHEN {' OR '.join(_sql_bad_count(i) for i in range(6, 10))} THEN 'bad_count'
  WHEN {_sql_bad_coord(3)} OR {_sql_bad_coord(4)} THEN 'bad_coordinate' END AS reason
FROM ({SQL_EXPORT_FIELDS}) x"""


def _sql_typed(count, date) -> str:
    return f"""
SELECT line_id, nullif(f[1], '') AS province_state, nullif(f[2], '') AS country_region,
  CASE WHEN regexp_full_match(f[3], '{_SQL_DECIMAL}') THEN TRY_CAST(f[3] AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match(f[4], '{_SQL_DECIMAL}') THEN TRY_CAST(f[4] AS DOUBLE) END AS long,
  {date('f[5]')} AS obs_date,
  {count('f[6]')} AS confirmed, {count('f[7]')} AS deaths, {count('f[8]')} AS recovered,
  {count('f[9]')} AS active, nullif(f[10], '') AS who_region"""


def _sql_strict_count(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{_SQL_COUNT}') THEN TRY_CAST({v} AS BIGINT) END"


def _sql_lenient_count(v: str) -> str:
    whole = f"coalesce(nullif(regexp_extract({v}, '^[+-]?([0-9]*)', 1), ''), '0')"
    return (f"CASE WHEN regexp_full_match({v}, '{_SQL_COUNT}') THEN TRY_CAST({v} AS BIGINT) "
            f"WHEN regexp_full_match({v}, '{_SQL_DECIMAL}') "
            f"THEN TRY_CAST(regexp_extract({v}, '^([+-]?)', 1) || {whole} AS BIGINT) END")


def _sql_iso_date(v: str) -> str:
    return f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE)"


CSV_BULK_LOAD_SQL = (_sql_typed(_sql_strict_count, _sql_iso_date)
                     + f" FROM ({SQL_EXPORT_JUDGED}) j WHERE reason IS NULL")

CSV_LENIENT_LOAD_SQL = (_sql_typed(_sql_lenient_count, sql_parse_date)
                        + f" FROM ({SQL_EXPORT_FIELDS}) j WHERE n >= 5")

QUARANTINE_SUMMARY_SQL = f"""
SELECT file_name, reason, count(*) AS n_lines, min(line_no) AS first_line_no
FROM ({SQL_EXPORT_JUDGED}) j WHERE reason IS NOT NULL GROUP BY file_name, reason"""

CSV_PREVIEW_SQL = f"""
SELECT file_name, line_no, f AS fields, CAST(len(f) AS INTEGER) AS n_fields
FROM ({SQL_EXPORT_FIELDS}) j WHERE line_no BETWEEN 2 AND 4"""
