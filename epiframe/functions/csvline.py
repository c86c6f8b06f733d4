"""Splitting CSV text lines held in a string column, on the executors.

Fields are separated by commas outside double quotes; a quoted field may
hold commas and doubled quotes.  One pass of a regular expression finds all
fields; its possessive quantifiers never go back, so the work grows with the
length of the line and long fields need no deep stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the field after it: quoted stretches, other text, and stray quotes.
FIELD_REGEX = r',((?:[^",]++|"[^"]*+(?:""[^"]*+)*+"|")*+)'
# A complete quoted field: quotes around text whose own quotes are doubled.
QUOTED_FIELD_REGEX = r'^"([^"]*+(?:""[^"]*+)*+)"\z'
BYTE_ORDER_MARK = "﻿"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_byte_order_mark(line: Column) -> Column:
    """The line without one leading byte-order mark."""
    return F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")


def split_fields(line: Column) -> Column:
    """Raw fields of one CSV line (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_REGEX), 1)


def unquote(field: Column) -> Column:
    """Field text with surrounding quotes removed and doubled quotes undone."""
    inner = F.regexp_extract(field, QUOTED_FIELD_REGEX, 1)
    return F.when(field.rlike(QUOTED_FIELD_REGEX), F.regexp_replace(inner, '""', '"')) \
        .otherwise(field)


def malformed(field: Column) -> Column:
    """True when a field holds a quote but is not a complete quoted field."""
    return field.contains('"') & ~field.rlike(QUOTED_FIELD_REGEX)


def parse_fields(line: Column) -> Column:
    """Unquoted fields of one CSV line, empty fields as empty strings."""
    return F.transform(split_fields(strip_line_end(line)), unquote)
