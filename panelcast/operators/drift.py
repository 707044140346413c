"""Measure data drift between the training years and the holdout years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from panelcast.cluster import materialize
from panelcast.operators.ordering import RangePartitionedTable
from panelcast.spec import HOLDOUT_SPLITS, TRAIN, PanelSpec

_KEYS = ["year", "column_name"]


def compute_yearly_drift(
    features_df: DataFrame, spec: PanelSpec, columns: Sequence[str]
) -> DataFrame:
    """Compare the distribution of each column's non-null values in each holdout year with the full training split.

    Returns counts, means, `ks_distance` (the exact Kolmogorov-Smirnov distance) and `share_outside` (the fraction of
    the year's values outside the training range). The last two are null if either sample is empty.
    """
    # Training rows get a null year so that they are pooled into a single sample.
    year = when(col("split") != TRAIN, F.year(spec.time))
    value = col("value")
    count = col("count")
    value_counts_df = materialize(
        features_df.where(col("split").isin(TRAIN, *HOLDOUT_SPLITS))
        .select(year.alias("year"), *(col(name).cast("double") for name in columns))
        .unpivot("year", list(columns), "column_name", "value")
        .groupBy(*_KEYS, "value")
        .count()
    )
    n = F.sum(when(value.isNotNull(), count).otherwise(0))
    stats_df = value_counts_df.groupBy(_KEYS).agg(
        n.alias("n"),
        (F.sum(count) - n).alias("n_null"),
        try_divide(F.sum(value * count), n).alias("year_mean"),
    )
    train_stats_df = stats_df.where(col("year").isNull()).selectExpr(
        "column_name", "n AS n_train", "year_mean AS train_mean"
    )
    return (
        stats_df.where(col("year").isNotNull())
        .join(train_stats_df, "column_name", "left")
        .join(
            _compute_ks_distances(value_counts_df.where(value.isNotNull())),
            _KEYS,
            "left",
        )
        .withColumn("n_train", zeroifnull("n_train"))
        .select(
            *_KEYS,
            "n",
            "n_null",
            "n_train",
            "year_mean",
            "train_mean",
            "ks_distance",
            "share_outside",
        )
    )


def _compute_ks_distances(value_counts_df: DataFrame) -> DataFrame:
    """Compute `ks_distance` and `share_outside` for each holdout year and column.

    Two empirical CDFs differ most at, or just before, a step of either one, so checking the year's steps is enough.
    """
    is_train = col("year").isNull()
    values_df = value_counts_df.groupBy("column_name", "value").agg(
        F.sum(when(is_train, col("count")).otherwise(0)).alias("train"),
        collect_list(when(~is_train, struct("year", col("count").alias("own")))).alias(
            "years"
        ),
    )
    ranked_df = (
        RangePartitionedTable.cut(values_df, ["column_name"], ["value"])
        .with_running_totals({"train": col("train")})
        .rows
    )
    cdf_steps_df = ranked_df.where(col("train_total") > 0).select(
        "column_name", "value", "train", "train_before", "train_total", inline("years")
    )
    cdf_steps_df = (
        RangePartitionedTable.cut(materialize(cdf_steps_df), _KEYS, ["value"])
        .with_running_totals({"own": col("own")})
        .rows
    )
    cdf_diff_before = col("own_before") / col("own_total") - col("train_before") / col(
        "train_total"
    )
    cdf_diff_after = (
        cdf_diff_before
        + col("own") / col("own_total")
        - col("train") / col("train_total")
    )
    is_out_of_range = (col("train_before") + col("train") == 0) | (
        col("train_before") == col("train_total")
    )
    return cdf_steps_df.groupBy(_KEYS).agg(
        least(
            F.max(greatest(F.abs(cdf_diff_before), F.abs(cdf_diff_after))), lit(1.0)
        ).alias("ks_distance"),
        (F.sum(when(is_out_of_range, col("own")).otherwise(0)) / F.sum("own")).alias(
            "share_outside"
        ),
    )
