"""Row numbers, running totals and lags over groups that are too large for one task.

A window function processes each group in a single task. To avoid this, the table is first range-partitioned into
slices by its sort order. Windows run within each slice, and only a summary of the groups that span a slice boundary
is exchanged. Only the first and last group of a slice can span a boundary, so the summary is bounded by the number
of slices and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    lead,
    least,
    lit,
    size,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from panelcast.cluster import materialize, task_count, tasks_for_rows

SLICE_COLUMN = "_slice"

# Below this row count, the overhead of splitting a group outweighs the benefit.
LARGE_GROUP_ROWS = 250_000

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table range-partitioned into slices by its keys, then by the sort order within each key.

    Attributes:
        stored: The materialized table, with a slice ID on every row.
        rows: The same rows with slice i in partition i, plus any columns added so far.
    """

    stored: DataFrame
    rows: DataFrame
    keys: Sequence[str]
    order: Order

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Order,
        n_slices: int | None = None,
    ) -> RangePartitionedTable:
        """Range-partition `df` into `n_slices` slices. By default, adaptive query execution picks the number."""
        # Using the source partition ID as the last sort key lets long runs of identical rows be split across slices.
        tagged = df.withColumn(SLICE_COLUMN, spark_partition_id())
        sort_keys = [*_asc_nulls_last(keys), *order, SLICE_COLUMN]
        partitioned = (
            tagged.repartitionByRange(n_slices, *sort_keys)
            if n_slices
            else tagged.repartitionByRange(*sort_keys)
        )
        # Range boundaries are sampled, so materialize once to keep them consistent for all downstream reads.
        stored = materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))
        return cls(
            stored,
            stored.repartitionById(max(stored.rdd.getNumPartitions(), 1), SLICE_COLUMN),
            keys,
            order,
        )

    def as_one_group(self) -> RangePartitionedTable:
        """Return the same slices as a single group, with the keys moved into the sort order."""
        return replace(self, keys=(), order=[*_asc_nulls_last(self.keys), *self.order])

    def with_running_totals(
        self, weights: Mapping[str, Column]
    ) -> RangePartitionedTable:
        """Add each weight's sum over the group's preceding rows (`<name>_before`) and all its rows (`<name>_total`).

        Rows with a null key are not treated as a group, and their sums are undefined.
        """
        group_window = Window.partitionBy(*self.keys)
        preceding_slices = group_window.orderBy(SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_totals = self.stored.groupBy(SLICE_COLUMN, *self.keys).agg(
            *[F.sum(w).alias(name) for name, w in weights.items()]
        )
        boundary_summary = slice_totals.select(
            SLICE_COLUMN,
            *self.keys,
            struct(
                *[F.sum(name).over(preceding_slices).alias(name) for name in weights]
            ).alias("_earlier"),
            struct(
                *[F.sum(name).over(group_window).alias(name) for name in weights]
            ).alias("_whole"),
            count("*").over(group_window).alias("_n_slices"),
        ).where(col("_n_slices") > 1)

        preceding_rows = self._part.rowsBetween(Window.unboundedPreceding, -1)
        all_rows = self._part.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {}
        for name, weight in weights.items():
            totals[f"{name}_before"] = zeroifnull(f"_earlier.{name}") + zeroifnull(
                F.sum(weight).over(preceding_rows)
            )
            totals[f"{name}_total"] = coalesce(
                f"_whole.{name}", F.sum(weight).over(all_rows)
            )
        return self._with_columns(totals, boundary_summary)

    def with_lags(
        self, value: Column, lags: Mapping[str, int]
    ) -> RangePartitionedTable:
        """Add lags of `value` within each group. `lags` maps output column names to row offsets."""
        window, max_lag = self._part, max(lags.values())
        row_number = F.row_number().over(window)
        last_values = array(
            *[F.lag(value, offset).over(window) for offset in reversed(range(max_lag))]
        )
        n_values = least(row_number, lit(max_lag))
        tails = self.rows.select(
            SLICE_COLUMN,
            *self.keys,
            F.slice(last_values, -n_values, n_values).alias("_tail"),
            lead(SLICE_COLUMN).over(window).isNull().alias("_is_last"),
        ).where("_is_last")
        # A group has at least one row in each of its slices, so `max_lag` preceding slices cover every lag.
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(-max_lag, -1)
        )
        preceding_values = flatten(collect_list("_tail").over(preceding_slices))
        boundary_summary = tails.select(
            SLICE_COLUMN, *self.keys, preceding_values.alias("_carried")
        ).where(size("_carried") > 0)

        def build_lag_column(lag: int) -> Column:
            cross_slice_value = try_element_at("_carried", row_number - lag - 1)
            return when(row_number > lag, F.lag(value, lag).over(window)).otherwise(
                cross_slice_value
            )

        return self._with_columns(
            {name: build_lag_column(lag) for name, lag in lags.items()},
            boundary_summary,
        )

    @property
    def _part(self) -> WindowSpec:
        """The ordered window over one group within one slice."""
        return Window.partitionBy(SLICE_COLUMN, *self.keys).orderBy(*self.order)

    def _with_columns(
        self, columns: Mapping[str, Column], boundary_summary: DataFrame
    ) -> RangePartitionedTable:
        joined = self.rows.join(
            broadcast(boundary_summary), [SLICE_COLUMN, *self.keys], "left"
        )
        return replace(
            self, rows=joined.withColumns(columns).select(*self.rows.columns, *columns)
        )


def find_skewed_keys(key_counts: DataFrame, key: str, count_column: str) -> list:
    """Return the non-null keys whose row count exceeds both one task's share and `LARGE_GROUP_ROWS`.

    There are always fewer such keys than tasks.
    """
    rows_per_task = key_counts.agg(
        F.sum(count_column) / task_count(key_counts.sparkSession)
    ).scalar()
    skewed = key_counts.where(
        col(key).isNotNull()
        & (col(count_column) > greatest(rows_per_task, lit(LARGE_GROUP_ROWS)))
    )
    return [row[0] for row in skewed.select(key).collect()]


def with_lags(
    df: DataFrame,
    key: str,
    order: Order,
    value: Column,
    lags: Mapping[str, int],
    skewed_keys: Sequence = (),
) -> DataFrame:
    """Add row lags per non-null key. Only the groups in `skewed_keys` incur the cost of range partitioning."""
    window = Window.partitionBy(key).orderBy(*order)
    lag_columns = {name: F.lag(value, lag).over(window) for name, lag in lags.items()}
    if not skewed_keys:
        return df.withColumns(lag_columns)
    is_skewed = col(key).isin(*skewed_keys)
    partitioned = RangePartitionedTable.cut(
        df.where(is_skewed), [key], order, task_count(df.sparkSession)
    ).with_lags(value, lags)
    return (
        df.where(~is_skewed)
        .withColumns(lag_columns)
        .unionByName(partitioned.rows.drop(SLICE_COLUMN))
    )


def add_row_numbers(df: DataFrame, key: str, order: Order) -> DataFrame:
    """Sort a table and add zero-based row numbers: `row_no` globally and `series_no` within each non-null key.

    The result is ordered by `row_no` across and within partitions. The partition count scales with the table size.
    """
    n_slices = tasks_for_rows(df.sparkSession, df.count())
    numbered_by_key = RangePartitionedTable.cut(
        df, [key], order, n_slices
    ).with_running_totals({"_series": lit(1)})
    numbered = numbered_by_key.as_one_group().with_running_totals({"_table": lit(1)})
    return numbered.rows.select(
        col("_table_before").alias("row_no"),
        when(col(key).isNotNull(), col("_series_before")).alias("series_no"),
        *df.columns,
    ).sortWithinPartitions("row_no")


def _asc_nulls_last(keys: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(key) for key in keys]
