"""Column-name cleaning used for schema discovery.

A cleaned name replaces every run of white space, every ``/`` and every ``.``
with ``_`` and lower-cases the result.  Runs of underscores are kept and
commas stay, so ``Deaths / 100 Cases`` becomes ``deaths___100_cases``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One replacement per white-space run, slash or dot.
NAME_SEPARATOR_REGEX = r"\s+|/|\."


def clean_name(name: str) -> str:
    """Cleaned form of one column name (driver-side, for schemas)."""
    return re.sub(NAME_SEPARATOR_REGEX, "_", name).lower()


def clean_name_column(name: Column | str) -> Column:
    """Cleaned form of names held in a string column (executor-side)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, NAME_SEPARATOR_REGEX, "_"))


# Spelling differences that a country-name key ignores: letter case, runs of
# white space, surrounding spaces, a leading "The " and trailing "*" marks.
NAME_SPACE_REGEX = r"\s+"
NAME_ARTICLE_REGEX = r"^the "
NAME_MARK_REGEX = r"\*+$"


def country_key(name: Column | str) -> Column:
    """Matching key of a country name: ``The Divel``, ``DIVEL `` and ``Divel*`` agree.

    Only spelling variants are folded; different words (``Galmi`` and
    ``Galmiia``) keep different keys, so no two real countries merge.
    """
    c = F.col(name) if isinstance(name, str) else name
    spaced = F.trim(F.regexp_replace(F.lower(c), NAME_SPACE_REGEX, " "))
    bare = F.regexp_replace(F.regexp_replace(spaced, NAME_ARTICLE_REGEX, ""), NAME_MARK_REGEX, "")
    return F.trim(bare)
