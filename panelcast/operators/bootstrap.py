"""A bootstrap of group means that never needs a whole group in one place."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    least,
    pandas_udf,
    percentile,
    pmod,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from panelcast.cluster import materialize, task_count

VALUES_PER_BLOCK = 4096


def bootstrap_mean_band(
    df: DataFrame,
    key: str,
    value: str,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = 42,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Per key: `n`, `mean_y` and the band that holds `level` of the means of resamples with replacement.

    Equal values are counted first, and a group's distinct values are dealt into blocks. A resample is then
    drawn in two steps: how many of its n draws fall in each block, and which values they hit there. All blocks
    of a group take the first step from the same seed, so they agree without talking to each other. The result
    depends on the data and the seed only, not on the partitioning.
    """
    x, count = col("value"), col("count")
    counted = materialize(
        df.select(key, col(value).cast("double").alias("value"))
        .dropna()
        .groupBy(key, x)
        .count()
    )
    draw = _make_block_sampler(resamples, seed)
    sums = (
        _blocks(counted, key, values_per_block)
        # Blocks are small but costly to draw from. By their plain keys, this shuffle would be dropped as redundant.
        .repartition(task_count(df.sparkSession), xxhash64(key, "block"))
        .withColumn(
            "sums",
            draw(F.hash(key), "sizes", "index", "entries.value", "entries.count"),
        )
        .select(key, posexplode_outer("sums").alias("resample", "sum"))
        .groupBy(key, "resample")
        .agg(F.sum("sum").alias("sum"))
    )
    bands = sums.groupBy(key).agg(
        percentile("sum", [(1 - level) / 2, (1 + level) / 2]).alias("band")
    )
    totals = counted.groupBy(key).agg(
        F.sum(count).alias("n"),
        (F.sum(x * count) / F.sum(count)).alias("mean_y"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    # Interpolating between equal sums can stray from them in the last digit.
    low, high = [
        least(greatest(col("band")[i] / col("n"), "min"), "max") for i in (0, 1)
    ]
    return totals.join(bands, key).select(
        key, "n", "mean_y", low.alias("band_low"), high.alias("band_high")
    )


def _blocks(counted: DataFrame, key: str, values_per_block: int) -> DataFrame:
    """Per block: its sorted `entries`, the row counts of all its group's blocks as `sizes`, and its `index` there."""
    most_values = counted.groupBy(key).count().agg(F.max("count")).first()[0] or 1
    block = pmod(xxhash64("value"), math.ceil(most_values / values_per_block))
    blocks = counted.groupBy(key, block.alias("block"))
    in_order = Window.partitionBy(key).orderBy("block")
    whole_group = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    places = blocks.agg(F.sum("count").alias("size")).withColumns(
        {
            "index": row_number().over(in_order) - 1,
            "sizes": collect_list("size").over(whole_group),
        }
    )
    entries = sort_array(collect_list(struct("value", "count")))
    return blocks.agg(entries.alias("entries")).join(places, [key, "block"])


def _make_block_sampler(resamples: int, seed: int) -> Callable[..., Column]:
    """A function that gives, for each block, the sum of the values that each resample draws from it."""

    def block_sums(
        group: int,
        sizes: np.ndarray,
        index: int,
        values: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        shared, own = [
            np.random.default_rng([seed, group % 2**32, stream])
            for stream in (0, index + 1)
        ]
        draws = shared.multinomial(sizes.sum(), sizes / sizes.sum(), size=resamples)[
            :, index
        ]
        return (own.multinomial(draws, counts / counts.sum()) * values).sum(axis=1)

    @pandas_udf("array<double>")
    def draw(*columns: pd.Series) -> pd.Series:
        return pd.Series([block_sums(*block) for block in zip(*columns)])

    return draw
