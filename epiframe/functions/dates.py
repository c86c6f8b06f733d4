"""Parsing of the day a report describes.

Reports name their day as ``yyyy-MM-dd`` (two-digit month and day) or as
``yyyy/M/d`` (one or two digits).  Anything else, including impossible
calendar days such as 2020-02-30 and day-first text, parses to NULL instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts, anchored so that padding or trailing text fails.
ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SLASH_DATE_REGEX = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(text: Column | str) -> Column:
    """Date named by ``text`` in either accepted layout, else NULL.

    The regular expressions fix the layout, so the text (zero-padded into
    ``yyyy-MM-dd`` for the slash layout) goes through a plain date cast,
    which is much cheaper than pattern-based parsing and yields NULL for
    impossible days.
    """
    t = _col(text)
    parts = F.split(t, "/")
    padded = F.concat_ws("-", F.get(parts, 0), F.lpad(F.get(parts, 1), 2, "0"),
                         F.lpad(F.get(parts, 2), 2, "0"))
    return (F.when(t.rlike(ISO_DATE_REGEX), t.try_cast("date"))
            .when(t.rlike(SLASH_DATE_REGEX), padded.try_cast("date")))


def date_layout(text: Column | str) -> Column:
    """``iso`` or ``slash`` when ``text`` parses in that layout, else ``invalid``."""
    t = _col(text)
    parsed = parse_report_date(t)
    return (F.when(parsed.isNull(), F.lit("invalid"))
            .when(t.rlike(ISO_DATE_REGEX), F.lit("iso"))
            .otherwise(F.lit("slash")))


def end_of_day_micros(day: Column | str) -> Column:
    """Microseconds since the epoch of the midnight (UTC) that ends ``day``."""
    return (F.unix_date(_col(day)).cast("long") + 1) * F.lit(86_400_000_000)


def hours_after_day_end(instant: Column | str, day: Column | str) -> Column:
    """Hours from the end of ``day`` (UTC) to ``instant``; negative when earlier."""
    return (F.unix_micros(_col(instant)) - end_of_day_micros(day)) / F.lit(3_600_000_000.0)
