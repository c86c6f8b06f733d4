"""Parsing raw CSV exports of the series, one text line per row.

Each export file is a group of rows of ``report_lines`` (file name, line
number, text).  Line 1 is the header.  Parsing is a per-line projection of
built-in expressions, so it runs wherever the lines are and needs no
shuffle; only the per-file summaries aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.csvline import (
    malformed,
    parse_fields,
    split_fields,
    strip_byte_order_mark,
    strip_line_end,
    unquote,
)
from epiframe.functions.dates import ISO_DATE_REGEX, parse_report_date
from epiframe.functions.names import clean_name_column

# Header fields of an export, in order.
EXPORT_HEADER = ["Province/State", "Country/Region", "Lat", "Long", "Date", "Confirmed",
                 "Deaths", "Recovered", "Active", "WHO Region"]

SERIES_LOAD_COLUMNS = ["line_id", "province_state", "country_region", "lat", "long",
                       "obs_date", "confirmed", "deaths", "recovered", "active", "who_region"]

COUNT_REGEX = r"^[+-]?[0-9]+\z"
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Reasons a data line is set aside, in the order they are tested.
REASONS = ("field_count", "bad_date", "bad_count", "bad_coordinate")


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _text(v: Column) -> Column:
    return F.when(v != "", v)


def clean_header_names(lines: DataFrame) -> DataFrame:
    """Each distinct header field position and raw name with its cleaned form."""
    header = lines.where(F.col("line_no") == 1).select(
        F.posexplode(split_fields(strip_line_end(strip_byte_order_mark(F.col("line")))))
        .alias("pos", "raw"))
    named = header.select((F.col("pos") + 1).cast("int").alias("position"),
                          unquote(F.col("raw")).alias("raw_name")).distinct()
    return named.select("position", "raw_name", clean_name_column("raw_name").alias("clean_name"))


def _split_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their raw and unquoted fields, split once per line.

    The split is produced by a generator (one element per line): filters on
    values derived from the fields cannot be pushed below a generator, so
    the optimizer does not copy the split into every later reference.
    """
    data = lines.where(F.col("line_no") > 1)
    raw = split_fields(strip_line_end(F.col("line")))
    parsed = F.struct(raw.alias("raw"), F.transform(raw, unquote).alias("fields"))
    return (data.select("line_id", "file_name", "line_no", "line",
                        F.explode(F.array(parsed)).alias("_p"))
            .select("line_id", "file_name", "line_no", "line",
                    F.col("_p.raw").alias("_raw"), F.col("_p.fields").alias("_f")))


def _strict_reason(n: Column) -> Column:
    date = _field(4)
    counts = [_field(i) for i in range(5, 9)]
    coords = [_field(2), _field(3)]
    bad_quote = F.exists("_raw", malformed)
    bad_date = ~date.rlike(ISO_DATE_REGEX) | parse_report_date(date).isNull()
    bad_count = None
    for c in counts:
        bad = (c != "") & (~c.rlike(COUNT_REGEX) | c.try_cast("long").isNull())
        bad_count = bad if bad_count is None else (bad_count | bad)
    bad_coord = None
    for c in coords:
        bad = (c != "") & ~c.rlike(DECIMAL_REGEX)
        bad_coord = bad if bad_coord is None else (bad_coord | bad)
    return (F.when((n != len(EXPORT_HEADER)) | bad_quote, F.lit("field_count"))
            .when(bad_date, F.lit("bad_date"))
            .when(bad_count, F.lit("bad_count"))
            .when(bad_coord, F.lit("bad_coordinate")))


def _typed(count_parser, date_parser) -> list[Column]:
    return [
        F.col("line_id"),
        _text(_field(0)).alias("province_state"),
        _text(_field(1)).alias("country_region"),
        F.when(_field(2).rlike(DECIMAL_REGEX), _field(2).try_cast("double")).alias("lat"),
        F.when(_field(3).rlike(DECIMAL_REGEX), _field(3).try_cast("double")).alias("long"),
        date_parser(_field(4)).alias("obs_date"),
        *[count_parser(_field(i)).alias(name) for i, name in
          zip(range(5, 9), ("confirmed", "deaths", "recovered", "active"))],
        _text(_field(9)).alias("who_region"),
    ]


def _strict_count(v: Column) -> Column:
    return F.when(v.rlike(COUNT_REGEX), v.try_cast("long"))


def _iso_date(v: Column) -> Column:
    return F.when(v.rlike(ISO_DATE_REGEX), parse_report_date(v))


def parse_export_lines(lines: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Strictly parsed series rows and the quarantined lines, with reasons.

    A valid line has exactly the ten header fields, a real ``yyyy-MM-dd``
    day, counts that are an optional sign and digits within 64 bits, and
    decimal coordinates; empty fields are NULL.  Every other data line goes
    to the quarantine with its line id and the first failing reason.
    Returns ``(rows, quarantine)``; both come from the same split lines.
    ``keep`` names columns of the lines (``file_name``, ``line_no``) that the rows keep.
    """
    split = _split_data_lines(lines)
    judged = split.withColumn("reason", _strict_reason(F.size("_raw")))
    rows = judged.where(F.col("reason").isNull()).select(*_typed(_strict_count, _iso_date), *keep)
    quarantine = judged.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason")
    return rows, quarantine


def _lenient_count(v: Column) -> Column:
    whole = F.regexp_extract(v, r"^([+-]?)([0-9]*)\.[0-9]*$", 2)
    sign = F.regexp_extract(v, r"^([+-]?)", 1)
    truncated = F.concat(sign, F.when(whole == "", F.lit("0")).otherwise(whole))
    return (F.when(v.rlike(COUNT_REGEX), v.try_cast("long"))
            .when(v.rlike(DECIMAL_REGEX), truncated.try_cast("long")))


def parse_export_lines_lenient(lines: DataFrame, min_fields: int = 5) -> DataFrame:
    """Leniently parsed rows: unreadable values become NULL.

    Every data line with at least ``min_fields`` fields gives a row; absent
    trailing fields are NULL; a decimal count keeps its integer part; a day
    is read in either accepted layout.
    """
    split = _split_data_lines(lines).where(F.size("_raw") >= min_fields)
    return split.select(*_typed(_lenient_count, parse_report_date))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Invalid lines counted per file and reason, with the first line number."""
    return quarantine.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"))


def preview_lines(lines: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` data lines of every file, split into fields."""
    head = lines.where((F.col("line_no") >= 2) & (F.col("line_no") <= n + 1))
    fields = parse_fields(F.col("line"))
    return head.select("file_name", "line_no", fields.alias("fields")).select(
        "*", F.size("fields").cast("int").alias("n_fields"))
