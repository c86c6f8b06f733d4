"""Schema discovery: map differently named sources onto canonical columns.

Column names are first cleaned (see ``epiframe.functions.names``); each
canonical output then takes the first of its candidate names that exists as
a column, even when that column is entirely NULL, or an all-NULL column when
none exists.  Resolution happens once, against ``df.columns``, and produces a
single ``select``, so Catalyst still prunes and pushes down as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.dates import parse_report_date
from epiframe.functions.names import clean_name

# Canonical population-snapshot columns and their candidate names, in order.
POPULATION_ALIASES: dict[str, tuple[str, ...]] = {
    "country_region": ("country_region", "country", "countryregion", "country_name"),
    "population": ("population", "population_size"),
    "total_cases": ("total_cases", "totalcases", "confirmed"),
    "new_cases": ("new_cases", "newcases"),
    "total_deaths": ("total_deaths", "totaldeaths", "deaths"),
    "total_recovered": ("total_recovered", "totalrecovered", "recovered"),
    "total_tests": ("total_tests", "totaltests", "tests"),
    "serious_critical": ("serious_critical", "seriouscritical"),
    "continent": ("continent",),
}
POPULATION_TYPES = {"country_region": "string", "continent": "string"}

# Canonical case-snapshot columns and their candidate names, in order.
CASE_ALIASES: dict[str, tuple[str, ...]] = {
    "country_region": ("country_region", "country", "country_name", "countryregion"),
    "confirmed": ("confirmed", "confirmed_final", "confirmed_cases", "total_cases"),
    "deaths": ("deaths",),
    "recovered": ("recovered",),
    "active": ("active", "active_cases"),
    "new_cases": ("new_cases", "new_cases_cwl", "newcases"),
    "new_deaths": ("new_deaths", "newdeaths"),
    "deaths_per_100_cases": ("deaths_per_100_cases", "deaths_per_100_recovered"),
    "who_region": ("who_region",),
}
CASE_TYPES = {"country_region": "string", "deaths_per_100_cases": "double",
              "who_region": "string"}

# Canonical series columns and their candidate names, in order.  The last
# date candidate is the raw report text of the case reports.
SERIES_ALIASES: dict[str, tuple[str, ...]] = {
    "obs_date": ("obs_date", "observation_date", "date", "dt", "report_date"),
    "country_region": ("country_region", "country", "country_name"),
    "province_state": ("province_state", "province", "state"),
    "confirmed": ("confirmed", "total_cases", "confirmed_cases"),
    "deaths": ("deaths", "total_deaths"),
    "recovered": ("recovered", "total_recovered"),
    "active": ("active", "active_cases"),
    "new_cases": ("new_cases", "newcases"),
    "who_region": ("who_region",),
    "lat": ("lat", "latitude"),
    "long": ("long", "lon", "longitude"),
}
SERIES_TYPES = {"obs_date": "date", "country_region": "string", "province_state": "string",
                "who_region": "string", "lat": "double", "long": "double"}


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned form (``toDF`` handles dotted names)."""
    return df.toDF(*[clean_name(c) for c in df.columns])


def find_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """First candidate that exists as a column of ``df``, compared exactly."""
    present = set(df.columns)
    for name in candidates:
        if name in present:
            return name
    return None


def coerce(col: Column, source_type: T.DataType, target: str) -> Column:
    """Cast to ``target``; unparsable text becomes NULL instead of an error.

    Counts are 64-bit integers: text such as ``3.7`` keeps its integer part,
    as integer conversion of a decimal number does.
    """
    if target == "long":
        if isinstance(source_type, T.StringType):
            return F.coalesce(col.try_cast("long"), col.try_cast("double").try_cast("long"))
        return col.try_cast("long")
    if target == "date":
        if isinstance(source_type, T.StringType):
            return parse_report_date(col)
        return col.try_cast("date")
    return col.try_cast(target)


def pick_column(df: DataFrame, candidates: Sequence[str], target: str = "long",
                fields: dict[str, T.DataType] | None = None) -> Column:
    """The first existing candidate cast to ``target``, or a typed NULL column.

    ``fields`` (name to type of ``df``'s columns) saves a schema lookup when
    many columns are picked from one frame.
    """
    if fields is None:
        fields = {f.name: f.dataType for f in df.schema.fields}
    name = next((c for c in candidates if c in fields), None)
    if name is None:
        return F.lit(None).cast(target)
    return coerce(F.col(f"`{name}`"), fields[name], target)


def conform(df: DataFrame, aliases: dict[str, tuple[str, ...]],
            types: dict[str, str], keep_rest: bool = False) -> DataFrame:
    """Map ``df`` onto canonical columns in one projection."""
    cleaned = clean_column_names(df)
    fields = {f.name: f.dataType for f in cleaned.schema.fields}
    outputs = [pick_column(cleaned, cands, types.get(name, "long"), fields).alias(name)
               for name, cands in aliases.items()]
    if keep_rest:
        rest = [F.col(f"`{c}`") for c in cleaned.columns if c not in aliases]
        outputs = outputs + rest
    return cleaned.select(*outputs)


def conform_population_snapshot(df: DataFrame) -> DataFrame:
    """Population snapshot as nine canonical columns; other columns dropped."""
    return conform(df, POPULATION_ALIASES, POPULATION_TYPES)


def conform_case_snapshot(df: DataFrame) -> DataFrame:
    """Case snapshot as nine canonical columns; other columns dropped."""
    return conform(df, CASE_ALIASES, CASE_TYPES)


SERIES_COLUMNS = ["obs_date", "country_region", "province_state", "confirmed", "deaths",
                  "recovered", "active", "new_cases", "who_region", "lat", "long",
                  "ingested_at"]


def conform_series(df: DataFrame) -> DataFrame:
    """Case reports as the canonical typed series, one row per input row.

    The day text is parsed (see ``parse_report_date``); names are kept exactly
    as stored; ``new_cases`` is NULL when the source carries no daily column.
    """
    aliases = dict(SERIES_ALIASES)
    aliases["ingested_at"] = ("ingested_at",)
    types = dict(SERIES_TYPES)
    types["ingested_at"] = "timestamp"
    out = conform(df, aliases, types)
    return out.select(*SERIES_COLUMNS)


# Candidate names the trend query merges by value, in order.  Unlike
# ``SERIES_ALIASES`` (first existing name wins), the first non-NULL value
# among the present aliases wins, row by row.
TREND_VALUE_ALIASES: dict[str, tuple[str, ...]] = {
    "obs_date": ("observation_date", "date", "dt", "obs_date", "report_date"),
    "country_region": ("country_region", "country", "countryregion", "country_name"),
    "province_state": ("province_state", "province", "state"),
    "confirmed": ("confirmed", "total_cases", "confirmed_cases"),
    "deaths": ("deaths", "total_deaths"),
}


def coalesce_aliases(df: DataFrame, aliases: dict[str, tuple[str, ...]] = TREND_VALUE_ALIASES,
                     types: dict[str, str] | None = None) -> DataFrame:
    """One column per canonical name: the first non-NULL value among its aliases.

    Aliases absent from ``df`` are skipped; a name with no present alias is
    an all-NULL column.  Values are cast as ``conform`` casts them.
    """
    types = types or {"obs_date": "date", "country_region": "string",
                      "province_state": "string"}
    cleaned = clean_column_names(df)
    fields = {f.name: f.dataType for f in cleaned.schema.fields}
    outputs = []
    for name, cands in aliases.items():
        target = types.get(name, "long")
        present = [coerce(F.col(f"`{c}`"), fields[c], target) for c in cands if c in fields]
        value = F.coalesce(*present) if present else F.lit(None).cast(target)
        outputs.append(value.alias(name))
    return cleaned.select(*outputs)
