"""Arithmetic that returns null for undefined results instead of raising an error or returning NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, isnan, lit, nullif, try_divide, when


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN, which Spark sorts above infinity. Supports Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(100.0 * part, total)


def percent_change(new: Column, old: Column) -> Column:
    return percent(new - old, old)


def floor_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding toward negative infinity without floating-point error."""
    divisor = nullif(denominator, lit(0))
    is_rounded_up = (numerator % divisor != 0) & ((numerator < 0) != (divisor < 0))
    return call_function("div", numerator, divisor) - is_rounded_up.cast("int")
