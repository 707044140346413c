"""Aggregate expressions for forecast errors and correlation. All support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# 95% of a normal distribution lies within this many standard deviations of its mean.
NORMAL_QUANTILE_95 = 1.96


def has_multiple_values(value: Column) -> Column:
    """Check for at least two distinct values. Variance merged across partitions is not reliably 0 for a constant."""
    return F.min(value) < F.max(value)


def mae(actual: Column, prediction: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(actual - prediction))


def rmse(actual: Column, prediction: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(_mse(actual, prediction))


def mape(actual: Column, prediction: Column) -> Column:
    """Compute the mean absolute percentage error. Counts are often 0, so the denominator is clamped to at least 1."""
    return 100 * avg(F.abs(actual - prediction) / greatest(actual, lit(1)))


def r2(actual: Column, prediction: Column) -> Column:
    """Compute R-squared: null for fewer than two rows; for constant actuals, 1 if predictions are exact, else 0."""
    return (
        when(count(actual) < 2, None)
        .when(
            has_multiple_values(actual),
            1 - try_divide(_mse(actual, prediction), var_pop(actual)),
        )
        .otherwise((mae(actual, prediction) == 0).cast("double"))
    )


def correlation(a: Column, b: Column) -> Column:
    """Compute Pearson correlation over rows where both values are non-null; null where `corr` would divide by zero."""
    a, b = when(b.isNotNull(), a), when(a.isNotNull(), b)
    stddev_product = sqrt(var_pop(a) * var_pop(b))
    return when(
        has_multiple_values(a) & has_multiple_values(b),
        try_divide(covar_pop(a, b), stddev_product),
    )


def _mse(actual: Column, prediction: Column) -> Column:
    error = (actual - prediction).cast("double")
    return avg(error * error)


ERROR_METRICS = {"mae": mae, "rmse": rmse, "mape": mape, "r2": r2}
