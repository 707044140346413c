"""Equal-frequency binning of features using exact quantiles.

Each value is assigned to the bin that contains its mid-rank, and each threshold is the midpoint between adjacent bins.
Values that are equal in single precision are treated as identical, so that no split depends on a rounding error.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr, posexplode, sort_array

from panelcast.functions.numbers import is_finite
from panelcast.operators.ordering import RangePartitionedTable


def quantile_thresholds(
    rows: DataFrame, features: Column, n_features: int, max_bins: int
) -> np.ndarray:
    """Return `max_bins - 1` ascending thresholds for each element of the `features` array, padded with infinity.

    Values are counted map-side and ranked across range partitions, so only the bin edges are collected.
    """
    value_counts = (
        rows.select(posexplode(features.cast("array<float>")).alias("feature", "value"))
        .where(is_finite(col("value")))
        .groupBy("feature", "value")
        .count()
    )
    ranked = (
        RangePartitionedTable.cut(value_counts, ["feature"], ["value"])
        .with_running_totals({"n": col("count")})
        .rows
    )
    bins = ranked.groupBy(
        "feature", expr(f"(2 * n_before + count) * {max_bins} DIV (2 * n_total)")
    )
    edges = bins.agg(array(F.min("value"), F.max("value")).alias("edges"))
    thresholds = np.full((n_features, max_bins - 1), np.inf)
    for feature, ranges in (
        edges.groupBy("feature").agg(sort_array(collect_list("edges"))).collect()
    ):
        bin_mins, bin_maxes = np.array(ranges).T
        thresholds[feature, : len(ranges) - 1] = (bin_maxes[:-1] + bin_mins[1:]) / 2
    return thresholds


def series_thresholds(features: np.ndarray, max_bins: int) -> np.ndarray:
    """NumPy equivalent of `quantile_thresholds` for one series inside a task. `features` has one row per feature."""
    thresholds = np.full((len(features), max_bins - 1), np.inf)
    for feature_thresholds, values in zip(thresholds, features.astype(np.float32)):
        distinct, counts = np.unique(
            values[np.isfinite(values)].astype(float), return_counts=True
        )
        bin_ends = np.flatnonzero(
            np.diff((2 * np.cumsum(counts) - counts) * max_bins // (2 * counts.sum()))
        )
        feature_thresholds[: len(bin_ends)] = (
            distinct[bin_ends] + distinct[bin_ends + 1]
        ) / 2
    return thresholds


def to_bins(features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Map feature values to bin indices. A value's bin is at most k if the value is at most threshold k."""
    return np.array(
        [np.searchsorted(*pair) for pair in zip(thresholds, features)], np.uint8
    )
