"""Profile any table: missing values, summary statistics, quantiles and distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from panelcast.cluster import local_frame
from panelcast.functions.numbers import finite_or_null, percent
from panelcast.operators.columns import quoted_col
from panelcast.operators.distribution import describe_values

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# The KLL quantile sketch is exact up to this many values, with about 0.03% rank error beyond that.
QUANTILE_SKETCH_SIZE = 10_000
# A Theta sketch with 2**14 entries is exact up to that many distinct values, with about 0.8% error beyond that.
DISTINCT_SKETCH_BITS = 14
# Each input partition produces its own sketches. Pre-merge them in this many groups to avoid a single-task bottleneck.
MERGE_GROUPS = 256


def is_missing(field: StructField) -> Column:
    """Return a predicate for null or NaN values. Empty strings do not count as missing."""
    value = quoted_col(field.name)
    return (
        value.isNull() | isnan(value)
        if isinstance(field.dataType, DoubleType | FloatType)
        else value.isNull()
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def preview(df: DataFrame, row_id: str, n_rows: int) -> DataFrame:
    """Return the `n_rows` rows with the lowest IDs. Each task keeps only its top N, which avoids a full sort."""
    return df.orderBy(row_id).limit(n_rows)


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-missing and missing counts, in a single pass."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString().removesuffix("_ntz")).alias("data_type"),
            count_if(~is_missing(field)).alias("n_filled"),
            count_if(is_missing(field)).alias("n_missing"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return _aggregate_and_unpivot(df, [], column_stats)


def count_missing_by_period(df: DataFrame, period: Column) -> DataFrame:
    """Count missing values per period and column."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(is_missing(field)).alias("n_missing"),
        )
        for field in df.schema
    ]
    counts = _aggregate_and_unpivot(
        df.withColumn("period", period), ["period"], column_stats
    )
    return counts.withColumn("missing_pct", percent(col("n_missing"), col("n_rows")))


def describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each numeric column's finite values.

    All columns of all tables share one ranking job.
    """
    # Tag values with their index in `column_index` to avoid shuffling table and column name strings.
    column_index, value_dfs = [], []
    for table, df in tables.items():
        columns = numeric_columns(df)
        unpivoted = df.select(
            posexplode(
                array(*[quoted_col(column).cast("double") for column in columns])
            )
        )
        value_dfs.append(
            unpivoted.select(
                (col("pos") + len(column_index)).alias("place"),
                col("col").alias("value"),
            )
        )
        column_index += [
            (i, table, column)
            for i, column in enumerate(columns, start=len(column_index))
        ]

    stats = describe_values(
        reduce(DataFrame.union, value_dfs), ["place"], col("value"), QUARTILES
    )
    return (
        local_frame(
            stats.sparkSession,
            column_index,
            "place int, table_name string, column_name string",
        )
        .join(stats, "place", "left")
        .select(
            "table_name",
            "column_name",
            zeroifnull("n").alias("n"),
            "mean",
            "std",
            "min",
            *QUARTILES,
            "max",
        )
    )


def approximate_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of each numeric column in a single pass using KLL sketches.

    Each estimate is a value that occurs in the data. The sketches are randomised, so a rerun may return a
    neighbouring value. `percentile_approx` is not randomised, but its merge time is quadratic in the partition count.
    """
    values = {
        name: finite_or_null(quoted_col(name).cast("double"))
        for name in numeric_columns(df)
    }
    sketches = df.groupBy(_merge_group()).agg(
        *[
            kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE).alias(name)
            for name, value in values.items()
        ]
    )
    probabilities = lit([percentile / 100 for percentile in percentiles])
    column_stats = []
    for name in values:
        sketch = kll_merge_agg_double(quoted_col(name), QUANTILE_SKETCH_SIZE)
        n = kll_sketch_get_n_double(sketch)
        estimates = when(n > 0, kll_sketch_get_quantile_double(sketch, probabilities))
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                n.alias("n"),
                estimates.alias("estimates"),
            )
        )
    return (
        _aggregate_and_unpivot(sketches, [], column_stats)
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .select(
            "column_name", "percent", "n", get("estimates", "index").alias("estimate")
        )
    )


def approximate_distinct(
    df: DataFrame, period: Column, columns: Mapping[str, str]
) -> DataFrame:
    """Return row counts and approximate distinct counts per non-null period, plus an overall `all` row.

    `columns` maps output names to input columns. The overall row merges the per-period sketches, not the raw rows.
    """
    sketches = (
        df.withColumn("period", period)
        .where(col("period").isNotNull())
        .groupBy("period", _merge_group())
        .agg(
            count("*").alias("n_rows"),
            *[
                theta_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
                for name, column in columns.items()
            ],
        )
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(name)
        for name in columns
    ]
    aggregates = [zeroifnull(F.sum("n_rows")).alias("n_rows"), *estimates]
    return (
        sketches.groupBy("period")
        .agg(*aggregates)
        .union(sketches.agg(lit("all"), *aggregates))
    )


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")


def _aggregate_and_unpivot(
    df: DataFrame, keys: list[str], structs: list[Column]
) -> DataFrame:
    """Evaluate all structs in a single aggregation, then unpivot to one row per struct."""
    return (
        df.groupBy(*keys)
        .agg(array(*structs).alias("_rows"))
        .select(*keys, inline("_rows"))
    )
