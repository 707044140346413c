"""Pairwise comparisons within arbitrarily large groups, partitioned into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    xxhash64,
)

from panelcast.cluster import broadcast_if_small, materialize, task_count
from panelcast.llm.support.arrays import run_bounds


def compare_in_tiles(
    members: DataFrame,
    id_columns: Sequence[str],
    block_rows: int,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run `compare` over all pairs of rows that share a `key`, without loading a whole large group into one task.

    Groups larger than `block_rows` are hash-partitioned into blocks of about that size. Each pair of blocks forms a
    tile, as does each block on its own. `compare` receives batches of complete tiles, sorted by `tile` and
    `id_columns`. Two rows in a tile count as a pair only if their `side` values sum to zero, so each pair belongs to
    exactly one tile. `members` is scanned twice.
    """
    block_counts = members.groupBy("key").agg(
        ceil(count("*") / block_rows).alias("n_blocks")
    )
    large_groups = broadcast_if_small(
        materialize(block_counts.where(col("n_blocks") > 1))
    )
    n_blocks = coalesce("n_blocks", lit(1))
    block = pmod(xxhash64(*id_columns), n_blocks)
    other_block = col("other_block")
    tiled = (
        members.join(large_groups, "key", "left")
        .withColumn("other_block", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn(
            "tile",
            xxhash64("key", least(block, other_block), greatest(block, other_block)),
        )
        .withColumn("side", sign(block - other_block).cast("tinyint"))
        .drop("n_blocks", "other_block")
    )
    # Small inputs can still be expensive to compare, so set the partition count to stop AQE from coalescing them.
    sorted_tiles = tiled.repartition(
        task_count(members.sparkSession), "tile"
    ).sortWithinPartitions("tile", *id_columns)
    return sorted_tiles.mapInArrow(
        lambda batches: map(compare, _align_batches_to_tiles(batches)), schema
    )


def tile_extents(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each row's tile."""
    bounds = run_bounds(batch["tile"].to_numpy())
    return np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(
        bounds[1:], np.diff(bounds)
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no tile spans a batch boundary."""
    pending = None
    for batch in batches:
        if pending is not None:
            split_index = np.searchsorted(
                batch["tile"].to_numpy(), pending["tile"][-1].as_py(), side="right"
            )
            pending = pa.concat_batches([pending, batch[:split_index]])
            batch = batch[split_index:]
            if not batch.num_rows:
                continue
            yield pending
        pending = batch
    if pending is not None:
        yield pending
