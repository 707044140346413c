"""Time series statistics for a panel: coverage, level, seasonality, trend, outliers and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lit,
    map_from_entries,
    percentile,
    regr_count,
    regr_slope,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from panelcast.functions.calendar import month_index, months_since
from panelcast.functions.statistics import NORMAL_QUANTILE_95, correlation
from panelcast.operators.panel import repartition_by_entity, series_window
from panelcast.spec import PanelSpec


def drop_null_targets(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the rows with a non-null target."""
    return panel.where(col(spec.target).isNotNull())


def compute_coverage(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return each entity's date range, null target count and statistics on missing months."""
    previous_month = lag(spec.time).over(
        Window.partitionBy(spec.entity).orderBy(spec.time)
    )
    gap = col("_gap")
    return (
        panel.withColumn(
            "_gap",
            zeroifnull(months_since(col(spec.time), previous_month) - 1).cast("bigint"),
        )
        .groupBy(spec.entity)
        .agg(
            F.min(spec.time).alias("first_month"),
            F.max(spec.time).alias("last_month"),
            count("*").alias("n_months"),
            count_if(col(spec.target).isNull()).alias("n_null_y"),
            F.sum(gap).alias("n_absent"),
            count_if(gap > 0).alias("n_gaps"),
            F.max(gap).alias("longest_gap"),
        )
    )


def compute_yearly_totals(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the target sum, non-null target count and distinct entity count per year."""
    return panel.groupBy(year(spec.time).alias("year")).agg(
        zeroifnull(F.sum(spec.target)).alias("total_y"),
        count(spec.target).alias("n_values"),
        count_distinct(spec.entity).alias("n_entities"),
    )


def compute_monthly_means(panel: DataFrame, spec: PanelSpec, label: str) -> DataFrame:
    """Return the mean target across entities for each month and non-null value of `label`."""
    return (
        drop_null_targets(panel, spec)
        .where(col(label).isNotNull())
        .groupBy(label, spec.time)
        .agg(count("*").alias("n"), avg(spec.target).alias("mean_y"))
    )


def compute_mean_band(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the monthly mean target across entities, with a 95% confidence interval from its standard error."""
    mean = avg(spec.target)
    margin = NORMAL_QUANTILE_95 * stddev_samp(spec.target) / sqrt(count("*"))
    return (
        drop_null_targets(panel, spec)
        .groupBy(spec.time)
        .agg(
            count("*").alias("n"),
            mean.alias("mean_y"),
            (mean - margin).alias("band_low"),
            (mean + margin).alias("band_high"),
        )
    )


def compute_seasonal_profile(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the mean target and seasonal index (ratio to the entity's overall mean) per entity and month of year."""
    monthly_totals = (
        repartition_by_entity(drop_null_targets(panel, spec), spec)
        .groupBy(spec.entity, F.month(spec.time).alias("month"))
        .agg(
            count("*").alias("n"), F.sum(col(spec.target).cast("double")).alias("_sum")
        )
    )
    window = Window.partitionBy(spec.entity)
    mean = col("_sum") / col("n")
    overall_mean = F.sum("_sum").over(window) / F.sum("n").over(window)
    return monthly_totals.withColumns(
        {"mean_y": mean, "seasonal_index": try_divide(mean, overall_mean)}
    ).drop("_sum")


def fit_linear_trends(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Fit a least-squares trend to each entity's target and return its annual slope and R-squared."""
    y = col(spec.target)
    month = month_index(col(spec.time))
    return (
        drop_null_targets(panel, spec)
        .groupBy(spec.entity)
        .agg(
            count("*").alias("n"),
            avg(y).alias("mean_y"),
            (12 * regr_slope(y, month)).alias("slope_per_year"),
            (correlation(y, month) ** 2).alias("r2"),
        )
    )


def find_outliers(
    panel: DataFrame, spec: PanelSpec, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return rows whose target is more than `iqr_multiplier` interquartile ranges outside their entity's quartiles."""
    quartiles = percentile(spec.target, [0.25, 0.75]).over(
        Window.partitionBy(spec.entity)
    )
    y = col(spec.target)
    q25 = col("_quartiles")[0]
    q75 = col("_quartiles")[1]
    margin = iqr_multiplier * (q75 - q25)
    side = when(y > q75 + margin, "high").when(y < q25 - margin, "low")
    return (
        drop_null_targets(panel, spec)
        .withColumn("_quartiles", quartiles)
        .select(
            spec.entity,
            spec.time,
            y,
            q25.alias("q25"),
            q75.alias("q75"),
            side.alias("side"),
        )
        .where(col("side").isNotNull())
    )


def compute_lag_correlations(
    panel: DataFrame, spec: PanelSpec, columns: Sequence[str], max_lag: int = 12
) -> DataFrame:
    """Correlate each entity's target with each of `columns` lagged by 1 to `max_lag` months.

    A single window collects each row's history, and the aggregation reuses the window's partitioning.
    """
    month = month_index(col(spec.time))
    history = collect_list(
        struct(month.alias("month"), struct(*columns).alias("values"))
    )
    lagged = (
        panel.withColumn(
            "_past",
            map_from_entries(
                history.over(series_window(spec).rangeBetween(-max_lag, -1))
            ),
        )
        .select(spec.entity, spec.target, "_past", month.alias("_month"))
        .withColumn("lag", explode(lit(list(range(1, max_lag + 1)))))
        .withColumn("_earlier", try_element_at("_past", col("_month") - col("lag")))
    )
    y = col(spec.target)
    results = [
        struct(
            lit(name).alias("series"),
            regr_count(y, col("_earlier")[name]).alias("n"),
            correlation(y, col("_earlier")[name]).alias("correlation"),
        )
        for name in columns
    ]
    return (
        lagged.groupBy(spec.entity, "lag")
        .agg(array(*results).alias("_results"))
        .select(spec.entity, "lag", inline("_results"))
        .select(spec.entity, "series", "lag", "n", "correlation")
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one correlation row per column pair, computed in a single pass over pairwise-complete observations."""
    pairs = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            col(a).cast("double").alias("a"),
            col(b).cast("double").alias("b"),
        )
        for a, b in combinations(columns, 2)
    ]
    # An all-null row does not affect the statistics, but ensures every pair appears even if the input is empty.
    null_row = df.sparkSession.range(0, 1, 1, 1).select(
        *[lit(None).alias(name) for name in columns]
    )
    a, b = col("a"), col("b")
    return (
        df.select(*columns)
        .union(null_row)
        .select(inline(array(*pairs)))
        .groupBy("column_a", "column_b")
        .agg(regr_count(a, b).alias("n"), correlation(a, b).alias("correlation"))
    )
