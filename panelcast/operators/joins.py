"""Joins that handle key skew on either side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
)

from panelcast.cluster import fits_broadcast, materialize, task_count
from panelcast.operators.columns import any_null

PAIRS_PER_CELL = 50_000


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row counts `n_left` and `n_right` for every non-null join key on either side."""
    combined_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    return (
        combined_keys.where(~any_null(keys))
        .groupBy(*keys)
        .agg(
            count_if("_is_left").alias("n_left"),
            count_if(~col("_is_left")).alias("n_right"),
        )
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed data to a narrow, materialized lookup table: broadcast if it fits, otherwise salt."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(materialize(df), lookup, keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    pairs_per_cell: int = PAIRS_PER_CELL,
) -> DataFrame:
    """Compute `left.join(right, keys, how)` with skewed keys salted. Supports inner and left joins.

    Adaptive query execution (AQE) cannot split the right side of a left join, and detects skew by input size rather
    than output size. Rows are therefore counted per key first, and each hot key gets its own salt grid. A left row
    is replicated across one grid row and a right row across one grid column, so each pair matches in exactly one cell.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    keys = list(keys)
    n_tasks = task_count(left.sparkSession)
    salt_grids = broadcast(
        _compute_salt_grids(left, right, keys, n_tasks, pairs_per_cell)
    )
    # Left rows with a null key never match, but can still cause skew.
    height = when(any_null(keys), n_tasks).otherwise(coalesce("_height", lit(1)))
    width = coalesce("_width", lit(1))

    salted_left = (
        left.withColumn("_salt", _salt())
        .join(salt_grids, keys, "left")
        .select(
            "*",
            _salt_bucket(height).alias("_row"),
            _explode_salt_buckets(width).alias("_column"),
        )
    )
    salted_right = (
        right.where(~any_null(keys))
        .withColumn("_salt", _salt())
        .join(salt_grids, keys, "left")
        .select(
            "*",
            _explode_salt_buckets(height).alias("_row"),
            _salt_bucket(width).alias("_column"),
        )
        .drop("_salt", "_height", "_width")
        .withColumn("_matched", lit(True))
    )
    join_keys = [*keys, "_row", "_column"]
    # The output can be much larger than the input, so fix the partition count to prevent AQE from coalescing.
    joined = salted_left.repartition(n_tasks, *join_keys).join(
        salted_right.repartition(n_tasks, *join_keys).hint("merge"), join_keys, how
    )
    # Width exceeds 1 only for keys with right rows, so drop their unmatched replicas: those rows match in another cell.
    return joined.where(col("_matched") | (width == 1)).drop(
        "_salt", "_height", "_width", "_row", "_column", "_matched"
    )


def _compute_salt_grids(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    n_tasks: int,
    pairs_per_cell: int,
) -> DataFrame:
    """Compute salt grid dimensions for the top `n_tasks` hot keys, few enough to broadcast at any data size.

    The remaining keys each produce less than one task's share of the output and are joined unsalted.
    """
    n_left = col("n_left").cast("double")
    n_right = greatest("n_right", lit(1))
    n_pairs = n_left * n_right
    n_cells = least(ceil(n_pairs / pairs_per_cell), lit(4 * n_tasks))
    # Equal numbers of left and right rows per cell minimize replication.
    width = least(ceil(sqrt(n_cells * n_right / n_left)), n_cells, n_right)
    hot_keys = (
        count_rows_per_key(left, right, keys)
        .where(n_pairs > pairs_per_cell)
        .orderBy(n_pairs.desc())
        .limit(n_tasks)
        .select(
            *keys,
            ceil(n_cells / width).cast("int").alias("_height"),
            width.cast("int").alias("_width"),
        )
    )
    return left.sparkSession.createDataFrame(hot_keys.toArrow())


def _salt() -> Column:
    """Return a retry-safe salt that ignores row order. The partition ID spreads duplicate rows across buckets."""
    return F.hash("*").cast("bigint") + spark_partition_id()


def _salt_bucket(n_buckets: Column) -> Column:
    return pmod("_salt", n_buckets).cast("int")


def _explode_salt_buckets(n_buckets: Column) -> Column:
    return explode(sequence(lit(0), n_buckets - 1))
