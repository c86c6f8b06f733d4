"""Exact rounded ratios and the rates built on them.

Rates are rounded from the exact quotient, halves away from zero.  Double
arithmetic would give 14.37 for 23 / 160 x 100 where the exact answer rounds
to 14.38, so the quotient is formed on 38-digit decimals, multiplied before
it is divided, and rounded with an exact integer division:

    round(a * s / b, d) = sign * floor((2 * 10^d * |a| * s + |b|) / (2 * |b|)) / 10^d

Only the final value becomes a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"

# Decimal places that a per-million value below one may need: one person among 2^63.
MAX_SMALL_DIGITS = 13


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_floor_div(n: Column, d: Column) -> Column:
    """floor(n / d) for non-negative 38-digit integers, without rounding error."""
    return ((n - n % d) / d).cast("long")


def rounded_units(num: Column | str, den: Column | str, scale: int = 1,
                  digits: int = 2) -> Column:
    """round(num * scale / den, digits) * 10^digits as a long.

    NULL when an operand is NULL or ``den`` is zero.
    """
    num, den = _col(num), _col(den)
    a = F.abs(num.cast(_DEC))
    b = F.abs(den.cast(_DEC))
    n = (a * F.lit(Decimal(2 * scale * 10 ** digits))).cast(_DEC) + b
    d = (b * F.lit(2)).cast(_DEC)
    q = _exact_floor_div(n, d)
    negative = (num < 0) != (den < 0)
    return F.when(den != 0, F.when(negative, -q).otherwise(q))


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 1,
                  digits: int = 2) -> Column:
    """Exact ``num * scale / den`` rounded half away from zero, as a double.

    NULL when an operand is NULL or ``den`` is zero; callers add their own
    guards (positive denominators, non-negative numerators) with ``F.when``.
    """
    return rounded_units(num, den, scale, digits).cast("double") / F.lit(float(10 ** digits))


def outcome_ratio(num: Column | str, den: Column | str, scale: int = 100) -> Column:
    """Stored-ratio rule of the snapshots: ``num * scale / den`` to 2 places.

    A zero denominator gives 0 when the numerator is 0 and positive infinity
    otherwise; a NULL operand gives NULL.
    """
    num, den = _col(num), _col(den)
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
            .when(den == 0, F.when(num == 0, F.lit(0.0)).otherwise(F.lit(float("inf"))))
            .otherwise(rounded_ratio(num, den, scale)))


def per_million(count: Column | str, population: Column | str) -> Column:
    """``count`` per million people, rounded as the population snapshot stores it.

    Whole numbers, halves away from zero; a value strictly between 0 and 1
    keeps one significant digit instead.  NULL when an operand is NULL or the
    population is not positive.
    """
    count, population = _col(count), _col(population)
    a = count.cast(_DEC)
    p = population.cast(_DEC)
    below_one = (a > 0) & (a * F.lit(1_000_000) < p)
    # Smallest k with count * 10^(6 + k) >= population gives the position of
    # the first significant digit of a value below one.
    small = None
    for k in range(1, MAX_SMALL_DIGITS + 1):
        branch = rounded_ratio(count, population, 1_000_000 * 10 ** k, 0) / F.lit(float(10 ** k))
        cond = (a * F.lit(Decimal(10 ** (6 + k)))).cast(_DEC) >= p
        small = F.when(cond, branch) if small is None else small.when(cond, branch)
    whole = rounded_ratio(count, population, 1_000_000, 0)
    return F.when(count.isNotNull() & (population > 0),
                  F.when(below_one, small).otherwise(whole))


def percent_difference(value: Column | str, baseline: Column | str) -> Column:
    """(value / baseline - 1) x 100 when the baseline is positive, unrounded."""
    value, baseline = _col(value), _col(baseline)
    return F.when(value.isNotNull() & (baseline > 0),
                  (value.cast("double") / baseline.cast("double") - F.lit(1.0)) * F.lit(100.0))
