"""Audit the data quality of every row in a source that contains duplicates, corrections and invalid keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from panelcast.cluster import task_count, tasks_for_rows
from panelcast.functions.numbers import percent
from panelcast.operators.columns import any_null

BAD_PERIOD, NO_KEY = "bad_period", "no_key"


def rejection_reason(period: Column, keys: Sequence[str]) -> Column:
    """Return the reason a row is rejected (null period or null key), or null if the row is valid."""
    return when(period.isNull(), BAD_PERIOD).when(any_null(keys), NO_KEY)


def get_rejected_rows(
    raw_df: DataFrame, period: Column, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rejected rows with their original columns and the `rejection_reason` as `verdict`."""
    return (
        raw_df.withColumn("verdict", rejection_reason(period, keys))
        .where(col("verdict").isNotNull())
        .distinct()
    )


def count_quality_verdicts(
    raw_df: DataFrame, id_col: str, period: Column, keys: Sequence[str]
) -> DataFrame:
    """Return the row count and percentage for each verdict present in the data.

    Duplicates of an id count as `repeat`. Of the remaining valid rows, one per key and period is `used` and the
    rest are `superseded`. Only counts are needed, so no rows are ranked.
    """
    reason = rejection_reason(col("_period"), keys)
    row_count = col("_rows")
    id_count = col("_ids")
    # Any number of rows can have a null period or key, and they never supersede each other, so also group them by id.
    keyed_df = raw_df.select(period.alias("_period"), *keys, id_col).withColumn(
        "_own", when(reason.isNotNull(), col(id_col))
    )
    # Group keys are nearly unique, so repartition first: map-side aggregation would just hold whole files in memory.
    group_cols = ["_period", *keys, "_own"]
    n_partitions = tasks_for_rows(raw_df.sparkSession, raw_df.count())
    repartitioned_df = keyed_df.repartition(
        n_partitions or task_count(raw_df.sparkSession), *group_cols
    )
    group_counts_df = repartitioned_df.groupBy(*group_cols).agg(
        F.count("*").alias("_rows"), count_distinct(id_col).alias("_ids")
    )
    verdict_counts = {
        "repeat": row_count - id_count,
        BAD_PERIOD: when(reason == BAD_PERIOD, id_count),
        NO_KEY: when(reason == NO_KEY, id_count),
        "superseded": when(reason.isNull(), id_count - 1),
        "used": when(reason.isNull(), 1),
    }
    return (
        group_counts_df.agg(
            F.sum(row_count).alias("_all"),
            *[F.sum(count).alias(name) for name, count in verdict_counts.items()],
        )
        .unpivot("_all", list(verdict_counts), "verdict", "n_rows")
        .where(col("n_rows") > 0)
        .select("verdict", "n_rows", percent(col("n_rows"), col("_all")).alias("pct"))
    )
