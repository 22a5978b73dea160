"""Helpers for missing values, rounding and percentages. Both null and NaN count as missing."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnan, least, lit, when

MAX_FINITE_VALUE = 1e30


def is_known(name: str) -> Column:
    """Return whether the column is neither null nor NaN. The result is never null."""
    return col(name).isNotNull() & ~isnan(name)


def all_present(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null and non-NaN."""
    return reduce(and_, map(is_known, columns))


def nan_to_null(name: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(name), col(name))


def clip_infinities(value: Column | str) -> Column:
    """Clip values to +/- ``MAX_FINITE_VALUE``, since MLlib rejects infinities."""
    return least(greatest(value, lit(-MAX_FINITE_VALUE)), lit(MAX_FINITE_VALUE))


def row_sum(columns: Iterable[str]) -> Column:
    """Sum the columns row-wise, from left to right."""
    return reduce(add, map(col, columns))


def two_decimals(total: Column) -> Column:
    """Round a sum of doubles half up to two decimal places.

    Rounding to eight places first removes floating-point error caused by summation order: 1.005
    rounds to 1.01 even if it was computed as 1.00499999999.
    """
    return F.round(F.round(total, 8), 2)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is not positive."""
    return when(denominator > 0, 100.0 * numerator / denominator)
