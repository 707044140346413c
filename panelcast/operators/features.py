"""Lag, rolling and calendar features, time-based splits and model input arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    least,
    lit,
    stddev_samp,
    struct,
    transform,
    year,
)

from panelcast.cluster import materialize
from panelcast.functions.calendar import (
    calendar_features,
    quarter_start,
    season_indicators,
    split_label,
)
from panelcast.functions.numbers import nan_to_null, percent
from panelcast.operators import ordering
from panelcast.operators.columns import quoted_col, require_columns
from panelcast.operators.panel import value_at_month_offset, series_window
from panelcast.spec import EXTRA_VALUES, PanelSpec


def get_origin_year(df: DataFrame, time_column: str) -> DataFrame:
    """Return a single-row DataFrame with the earliest year, the baseline for `year_trend`."""
    return df.agg(F.min(year(time_column)).alias("origin_year"))


def add_row_lags(
    df: DataFrame, spec: PanelSpec, skewed_entities: Sequence = ()
) -> DataFrame:
    """Add the target from `k` rows earlier within each entity, for each lag `k`. Drop rows with a null entity.

    The series of `skewed_entities` are range-partitioned across multiple tasks.
    """
    valid_df = df.where(col(spec.entity).isNotNull())
    value = col(spec.target).cast("double")
    lags = dict(zip(spec.lag_columns, spec.lags))
    return ordering.with_lags(
        valid_df, spec.entity, [spec.time, *spec.tiebreak], value, lags, skewed_entities
    )


def add_calendar_lags(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add the target from exactly `k` months earlier, for each lag `k`, or null if that month is missing."""
    value = col(spec.target).cast("double")
    return panel.withColumns(
        {
            spec.lag_column(lag): value_at_month_offset(value, spec, -lag)
            for lag in spec.lags
        }
    )


def add_rolling_features(
    panel: DataFrame, spec: PanelSpec, window_sizes: Sequence[int] = (3, 12)
) -> DataFrame:
    """Add the target's rolling mean for each window size, and its standard deviation and count for the largest.

    Window sizes are in calendar months. Each window excludes the current month to prevent target leakage.
    """
    y = col(spec.target)
    max_size = max(window_sizes)
    windows = {
        size: series_window(spec).rangeBetween(-size, -1) for size in window_sizes
    }
    return panel.withColumns(
        {
            **{
                f"rolling_mean_{size}": avg(y).over(window)
                for size, window in windows.items()
            },
            f"rolling_std_{max_size}": stddev_samp(y).over(windows[max_size]),
            f"rolling_n_{max_size}": count(y).over(windows[max_size]),
        }
    )


def build_features(
    df: DataFrame, spec: PanelSpec, origin_year: Column | int | None = None
) -> DataFrame:
    """Add row lags, calendar features and `quarter`, and drop rows with any missing lag.

    `origin_year` defaults to the earliest year in `df`, computed before any rows are dropped.
    """
    require_columns(
        df,
        [spec.entity, spec.time, spec.target, *spec.tiebreak, *spec.covariate_columns],
    )
    summary, skewed_entities = df, []
    if spec.tiebreak:
        # With multiple rows per date, entity size is unbounded. Find skewed entities and the earliest year in one pass.
        summary = materialize(
            df.groupBy(spec.entity).agg(
                count("*").alias("n"), F.min(spec.time).alias(spec.time)
            )
        )
        skewed_entities = ordering.find_skewed_keys(summary, spec.entity, "n")
    origin = (
        get_origin_year(summary, spec.time).scalar()
        if origin_year is None
        else lit(origin_year)
    )
    date = col(spec.time)
    seasons = season_indicators(date) if spec.seasons else {}
    return (
        add_row_lags(df, spec, skewed_entities)
        .dropna(subset=spec.lag_columns)
        .withColumns(
            {
                **calendar_features(date, origin),
                **seasons,
                "quarter": quarter_start(date),
            }
        )
    )


def assign_splits(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add `split` unless it already exists. Call this after computing lags, which cross split boundaries."""
    return (
        df
        if "split" in df.columns
        else df.withColumn("split", split_label(col(spec.time), spec))
    )


def is_labelled(spec: PanelSpec, *splits: str) -> Column:
    """Return a predicate for rows that belong to one of `splits` and have a non-null target."""
    return col("split").isin(*splits) & col(spec.target).isNotNull()


def imputed_feature(name: str) -> Column:
    """Cast a feature to double for model input, imputing missing values with 0."""
    return _to_double_or_zero(quoted_col(name))


def feature_array(features: Sequence[str]) -> Column:
    return array(*map(imputed_feature, features))


def extra_feature_array(spec: PanelSpec) -> Column:
    """Return `spec.extras` as an array of imputed doubles. Null or short arrays are zero-padded."""
    zeros = array_repeat(lit(0.0), len(spec.extras))
    return (
        transform(zeros, lambda _, i: _to_double_or_zero(get(EXTRA_VALUES, i)))
        if spec.extras
        else zeros
    )


def model_input_array(spec: PanelSpec) -> Column:
    """Return all features as a single array, in `spec.features` order."""
    column_features = feature_array(spec.column_features)
    return (
        concat(extra_feature_array(spec), column_features)
        if spec.extras
        else column_features
    )


def carry_forward_inputs(spec: PanelSpec) -> dict[str, Column]:
    """Return the imputed covariates and extras that a forecast carries forward, keyed by column name."""
    extras = {EXTRA_VALUES: extra_feature_array(spec)} if spec.extras else {}
    return {name: imputed_feature(name) for name in spec.covariates} | extras


def _to_double_or_zero(value: Column) -> Column:
    return coalesce(nan_to_null(value.cast("double")), lit(0.0))


def summarize_splits(features: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return each split's size, date range, mean target and covariate null counts (`n_without_<covariate>`)."""
    return features.groupBy("split").agg(
        count("*").alias("n_rows"),
        count(spec.target).alias("n_labelled"),
        *[
            count_if(quoted_col(name).isNull()).alias(f"n_without_{name}")
            for name in spec.covariates
        ],
        count_distinct(spec.entity).alias("n_entities"),
        F.min(spec.time).alias("first_month"),
        F.max(spec.time).alias("last_month"),
        avg(spec.target).alias("mean_y"),
    )


def audit_row_lags(monthly_counts: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count, per entity and lag, the row lags that would read the same month, the intended one, another or none.

    `monthly_counts` holds `n_rows` per entity and month for a table with multiple rows per month. A month's rows
    are contiguous in date order, so the result is derived from these counts without building the full table.
    """
    n, window = col("n_rows"), series_window(spec)
    lag_counts = []
    for lag in spec.lags:
        # As offsets back from the current month's first row, the intended month covers (near_offset, far_offset],
        # and the current month's lags read from (lag - n, lag].
        far_offset = F.sum(n).over(window.rangeBetween(-lag, 0)) - n
        near_offset = F.sum(n).over(window.rangeBetween(1 - lag, 0)) - n
        n_intended = least(far_offset, lit(lag)) - greatest(near_offset, lag - n)
        lag_counts.append(
            struct(
                lit(lag).alias("lag"),
                greatest(n - lag, lit(0)).alias("same_month"),
                greatest(n_intended, lit(0)).alias("intended"),
            )
        )
    per_month = monthly_counts.withColumn("_verdicts", array(*lag_counts)).select(
        spec.entity, "n_rows", inline("_verdicts")
    )
    n_total = F.sum(n)
    n_same_month = F.sum("same_month")
    n_intended = F.sum("intended")
    n_without_lag = least(n_total, col("lag"))
    return per_month.groupBy(spec.entity, "lag").agg(
        n_total.alias("n_rows"),
        n_without_lag.alias("n_none"),
        n_same_month.alias("n_same_month"),
        n_intended.alias("n_intended"),
        (n_total - n_without_lag - n_same_month - n_intended).alias("n_other"),
        percent(n_same_month, n_total).alias("leak_pct"),
    )
