"""Column -> Column helpers built from Spark's own expressions."""

from epiframe.functions.arith import (
    outcome_ratio,
    percent_difference,
    per_million,
    rounded_ratio,
)
from epiframe.functions.dates import date_layout, parse_report_date
from epiframe.functions.names import clean_name, clean_name_column, country_key

__all__ = [
    "clean_name",
    "clean_name_column",
    "country_key",
    "date_layout",
    "outcome_ratio",
    "parse_report_date",
    "per_million",
    "percent_difference",
    "rounded_ratio",
]
