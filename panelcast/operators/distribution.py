"""Compute exact quantiles and moments for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from panelcast.functions.numbers import is_finite
from panelcast.functions.statistics import has_multiple_values
from panelcast.operators.ordering import RangePartitionedTable


def describe_values(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row of summary statistics per group, using only finite values. Keys must not be null.

    The columns are `n`, `mean`, `mean_abs`, `rms`, `std` (sample standard deviation), `min`, `max` and one per
    entry of `quantiles`, interpolated linearly at position `(n - 1) * q`.

    Spark's `percentile` holds all of a group's distinct values in one task. This function instead aggregates value
    counts map-side, computes cumulative counts across range partitions, and selects the values at the required ranks.
    """
    x, weight = col("_value"), col("_weight")
    value_counts_df = (
        df.select(*keys, value.cast("double").alias("_value"))
        .where(is_finite(x))
        .groupBy(*keys, "_value")
        .agg(count("*").alias("_weight"))
    )
    ranked = RangePartitionedTable.cut(
        value_counts_df, keys, ["_value"]
    ).with_running_totals({"_n": weight, "_sum": weight * x})

    n = F.sum(weight)
    deviation = x - col("_sum_total") / col("_n_total")
    sum_of_squares = when(
        has_multiple_values(x), F.sum(weight * deviation * deviation)
    ).otherwise(0.0)
    return ranked.rows.groupBy(*keys).agg(
        n.alias("n"),
        (F.sum(weight * x) / n).alias("mean"),
        (F.sum(weight * F.abs(x)) / n).alias("mean_abs"),
        sqrt(F.sum(weight * x * x) / n).alias("rms"),
        sqrt(try_divide(sum_of_squares, n - 1)).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        *[_quantile(q).alias(name) for name, q in quantiles.items()],
    )


def _quantile(q: float) -> Column:
    position = (col("_n_total") - 1) * q
    lower = F.max(when(col("_n_before") <= floor(position), col("_value")))
    upper = F.max(when(col("_n_before") <= ceil(position), col("_value")))
    return lower + (upper - lower) * F.max(position - floor(position))
