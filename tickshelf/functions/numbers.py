"""Numeric checks and arithmetic that stay well-defined for NaN, infinity and negative values."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    greatest,
    isnan,
    least,
    lit,
    log,
    pmod,
    when,
)

from tickshelf.functions.columns import ColumnLike, as_column


def is_finite(value: ColumnLike) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnLike, upper_bound: float = math.inf) -> Column:
    """Return true for finite values strictly between zero and ``upper_bound``."""
    value = as_column(value)
    return (value > 0) & (value < upper_bound)


def is_above(value: ColumnLike, threshold: Column | float) -> Column:
    """Return ``value > threshold``, but false for NaN, which Spark orders above every number."""
    value = as_column(value)
    return (value > threshold) & ~isnan(value)


def clamp(value: ColumnLike, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null maps to ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def log_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the natural log of a ratio of positive values, even if it overflows or underflows."""
    ratio = as_column(numerator) / as_column(denominator)
    return when(is_positive(ratio), log(ratio)).otherwise(
        log(numerator) - log(denominator)
    )


def floor_to(value: ColumnLike, step: Column | int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def floor_div(value: ColumnLike, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))
