"""Training rows for tree ensembles, binned once and materialised, and the Spark jobs that read them."""

from __future__ import annotations

import base64
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, xxhash64

from panelcast import cluster
from panelcast.models.binning import quantile_thresholds, to_bins
from panelcast.models.examples import LabeledDataset
from panelcast.models.histograms import (
    SubsampleSpec,
    TreeParams,
    Histogram,
    NodeAssignments,
    Residuals,
    TreeBatch,
    residual_quantization_step,
)

# The task count scales with the data, so that each task aggregates roughly this many feature values or more per job.
VALUES_PER_TASK = 2 << 20

# Tasks outnumber cores only if each would otherwise hold more values than this (110 MB with seven features).
MAX_VALUES_PER_TASK = 1 << 25

# Up to this many feature values per core, job startup dominates the time spent on a tree level.
SHORT_JOB_VALUES_PER_CORE = 4 << 20

# Executors may still be registering when a fit starts, so assume the cluster has at least this many cores.
_MIN_CORES = 6

# Blocks are large enough to amortise NumPy's per-call overhead but fit in the CPU cache, unless rows are very wide.
_BLOCK_ROWS, _BLOCK_VALUES = 1 << 16, 1 << 24

# Partial histograms are collected directly up to this many cells in total. Above that, executors merge them first.
MAX_COLLECTED_CELLS = 50_000

# Cached residuals are checkpointed to shared storage at this interval to truncate their lineage.
_GENERATIONS_PER_CHECKPOINT = 8

# One core aggregates this many feature values in roughly the fixed overhead of a Spark job.
SMALL_DATASET_VALUES = 1 << 22

# Each record is a block of training rows. A training row takes one byte per feature, and eight each for key and residual.
_BLOCK_SCHEMA = "bins binary, keys binary, residuals binary"

# The Spark local property that passes the histogram request to tasks.
_HISTOGRAM_REQUEST_KEY = "panelcast.histogram"

Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BinnedRows:
    """Blocks of binned rows with their residuals, which are initialised to `(label - base) / unit`.

    Attributes:
        digest: Content checksum of the rows, independent of their order and partitioning.
        count_blocks, subtract_trees: The task functions used during a fit, each shipped to the executors once.
        pending: Trees not yet subtracted from the stored residuals, which every job must therefore apply first.
        cached: The blocks cached on the executors by the last call to `settled`. A fit runs a thousand short jobs
            on them, and using an RDD avoids query planning for each.
        counts: The partial histograms of `cached` for the current job's request. Redefining this RDD for each job
            would cost as much as the aggregation itself.
        generation: The number of times `settled` has been applied.
    """

    blocks: DataFrame
    n_rows: int
    n_tasks: int
    thresholds: np.ndarray
    base: float
    unit: float
    digest: str
    count_blocks: Callable
    subtract_trees: Callable
    pending: tuple[TreeBatch, ...] = ()
    cached: RDD[Block] | None = None
    counts: RDD[bytes] | None = None
    generation: int = 0

    @classmethod
    def of(
        cls,
        train: LabeledDataset,
        max_bins: int,
        centred: bool = True,
        trees_per_job: int = 1,
        core_share: float = 1.0,
    ) -> BinnedRows:
        """Bin and materialise the training rows. `base` is the mean label if `centred`, and 0 otherwise.

        A higher `trees_per_job` allows more tasks. `core_share` is this fit's fraction of the cores in concurrent fits.
        """
        features = vector_to_array(col("features"))
        label = col("label")
        summarise = partial(_summary, train, centred)
        compute_thresholds = partial(
            quantile_thresholds, train.rows, features, train.n_features, max_bins
        )
        (base, unit, checksum), thresholds = cluster.concurrently(
            train.rows.sparkSession, [summarise, compute_thresholds]
        )
        n_tasks = _choose_task_count(train, trees_per_job, core_share)
        rows = train.rows.select(
            features.alias("features"), "key", ((label - base) / unit).alias("residual")
        )
        blocks = cluster.materialize(
            rows.mapInArrow(
                partial(_bin_batches, thresholds), _BLOCK_SCHEMA
            ).repartition(n_tasks)
        )
        task_functions = (
            cluster.shipped_once(blocks.sparkSession, function)
            for function in (_build_histogram, _update_residuals)
        )
        return cls(
            blocks,
            train.count,
            n_tasks,
            thresholds,
            base,
            unit,
            f"{train.count} {checksum}",
            *task_functions,
        )

    @property
    def is_small(self) -> bool:
        """Whether the dataset is too small to be worth distributing (at most 14 MB with seven features)."""
        return self.n_rows * len(self.thresholds) <= SMALL_DATASET_VALUES

    def less(self, trees: Sequence[TreeBatch]) -> BinnedRows:
        return replace(self, pending=(*self.pending, *trees))

    def settled(self, growth: TreeParams) -> BinnedRows:
        """Subtract the pending trees from the residuals and cache the result, replacing any previous cache."""
        pending = self.blocks.sparkSession.sparkContext.broadcast(
            [tree.packed() for tree in self.pending]
        )
        subtract = partial(self.subtract_trees, tuple(growth), pending)
        # The blocks are already pickled. A serialised storage level would copy them again for every job.
        cached = (
            self._blocks()
            .mapPartitions(subtract)
            .persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )
        if (self.generation + 1) % _GENERATIONS_PER_CHECKPOINT == 0:
            cached.checkpoint()
        # Count on the JVM side: PySpark's count() would send every block through a Python worker again.
        cached._jrdd.count()
        self.release()
        counts = cached.mapPartitions(self.count_blocks)
        return replace(
            self,
            cached=cached,
            counts=counts,
            pending=(),
            generation=self.generation + 1,
        )

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()

    def histogram(
        self, growth: TreeParams, subsample: SubsampleSpec, trees: TreeBatch
    ) -> Histogram:
        """Aggregate the sampled rows into a histogram of a tree's `smaller_siblings`. Requires `settled` rows.

        The amount of data collected is bounded by the tree depth and the number of bins.
        """
        packed_trees = [tree.packed() for tree in (*self.pending, trees)]
        partials = self.counts
        request = pickle.dumps((tuple(growth), tuple(subsample), packed_trees))
        nodes = trees.smaller_siblings()
        node_sizes = trees.n_rows[nodes, None] if trees.depth else self.n_rows
        n_bins = trees.bins_left(np.isfinite(self.thresholds).sum(axis=1) + 1)[nodes][
            :, subsample.features
        ]
        if (
            self.n_tasks > cluster.FETCHED_TASKS
            or np.minimum(node_sizes, self.n_tasks * n_bins).sum() > MAX_COLLECTED_CELLS
        ):
            n_partitions = math.ceil(self.n_tasks / cluster.FETCHED_TASKS)
            partials = (
                partials.flatMap(partial(_partition_histogram, n_partitions))
                .partitionBy(n_partitions, int)
                .mapPartitions(_merge_histograms)
            )
        with cluster.job_property(
            partials.context, _HISTOGRAM_REQUEST_KEY, base64.b64encode(request).decode()
        ):
            return Histogram.merged(map(Histogram.unpacked, partials.collect()))

    def boost_in_place(
        self, growth: TreeParams, subsamples: Sequence[SubsampleSpec]
    ) -> list[TreeBatch]:
        """Train one tree per subsample in a single job. For small datasets, whose one task needs no histogram merge."""
        return (
            self._blocks()
            .mapPartitions(partial(_boost_partition, growth, self.pending, subsamples))
            .collect()
        )

    def _blocks(self) -> RDD[Block]:
        return (
            self.blocks.rdd.mapPartitions(_read_blocks)
            if self.cached is None
            else self.cached
        )


def is_small(train: LabeledDataset) -> bool:
    return train.count * train.n_features <= SMALL_DATASET_VALUES


def coalesce_blocks(small_blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate small blocks up to the target block size. The first element of each block must be its bins."""
    blocks, n_rows = [], 0
    for block in small_blocks:
        blocks.append(block)
        n_rows += block[0].shape[1]
        if n_rows >= _BLOCK_ROWS or n_rows * len(block[0]) >= _BLOCK_VALUES:
            yield _concat_blocks(blocks)
            blocks, n_rows = [], 0
    if blocks:
        yield _concat_blocks(blocks)


def _summary(train: LabeledDataset, centred: bool) -> tuple[float, float, int]:
    """Return the base prediction, the residual quantisation step and a checksum of the rows."""
    features = vector_to_array(col("features"))
    label = col("label")
    hash_sum = F.sum(xxhash64("key", features, label).cast("decimal(38)"))
    min_label, max_label, checksum = train.rows.agg(
        F.min(label), F.max(label), hash_sum
    ).first()
    if not train.count or not math.isfinite(max_label - min_label):
        raise ValueError(
            "boosting needs at least one training row, and targets that are finite"
        )
    if not centred:
        return (
            0.0,
            residual_quantization_step(max(-min_label, max_label), train.count),
            int(checksum),
        )
    # Sum the labels as integers so that the mean is also independent of row order.
    step = residual_quantization_step(max(-min_label, max_label), 1)
    total = int(
        train.rows.agg(
            F.sum(rint(label / step).cast("bigint").cast("decimal(38)"))
        ).first()[0]
    )
    return (
        total / train.count * step,
        residual_quantization_step(max_label - min_label, train.count),
        int(checksum),
    )


def _choose_task_count(
    train: LabeledDataset, trees_per_job: int, core_share: float
) -> int:
    """Choose the task count, using a single wave of tasks whenever the rows fit, as each wave adds overhead per job.

    Short jobs gain more from not queuing behind another fit's tasks than from using all cores. Long jobs do not.
    """
    n_values = train.count * train.n_features
    cores = max(train.rows.sparkSession.sparkContext.defaultParallelism, _MIN_CORES)
    if n_values <= cores * SHORT_JOB_VALUES_PER_CORE:
        cores = max(round(cores * core_share), 1)
    max_useful_tasks = max(n_values * trees_per_job // VALUES_PER_TASK, 2)
    tasks_per_wave = (
        1 if is_small(train) else min(max_useful_tasks, train.partitions, cores)
    )
    return tasks_per_wave * math.ceil(n_values / (tasks_per_wave * MAX_VALUES_PER_TASK))


def _bin_batches(
    thresholds: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1).T
        block = (
            to_bins(features, thresholds),
            batch["key"].to_numpy(),
            batch["residual"].to_numpy(),
        )
        yield pa.record_batch(
            [[column.tobytes()] for column in block],
            names=["bins", "keys", "residuals"],
        )


def _read_blocks(stored: Iterable[Sequence[bytes]]) -> Iterator[Block]:
    arrays = (map(np.frombuffer, row, ("u1", "i8", "f8")) for row in stored)
    return coalesce_blocks(
        (bins.reshape(-1, len(keys)), keys, residuals)
        for bins, keys, residuals in arrays
    )


def _concat_blocks(blocks: Iterable[Block]) -> Block:
    return tuple(np.concatenate(parts, axis=-1) for parts in zip(*blocks))


def _apply_pending_trees(
    growth: TreeParams, pending: Sequence[TreeBatch], block: Block
) -> Residuals:
    return Residuals(*block, np.zeros(len(block[1]), np.int64)).after(growth, pending)


def _update_residuals(
    growth: tuple, pending: Broadcast[Sequence[bytes]], blocks: Iterable[Block]
) -> Iterator[Block]:
    growth, trees = TreeParams(*growth), [*map(TreeBatch.unpacked, pending.value)]
    return (
        _apply_pending_trees(growth, trees, block)[:3]
        for block in cluster.read_promptly(blocks)
    )


def _build_histogram(blocks: Iterable[Block]) -> Iterator[bytes]:
    """Build a partial histogram for the request's last tree. Filter rows first, so pending trees score only those."""
    growth, subsample, packed_trees = pickle.loads(
        base64.b64decode(TaskContext.get().getLocalProperty(_HISTOGRAM_REQUEST_KEY))
    )
    (*pending, trees), growth, subsample, assignments = (
        map(TreeBatch.unpacked, packed_trees),
        TreeParams(*growth),
        SubsampleSpec(*subsample),
        [],
    )
    for block in coalesce_blocks(
        _select_sampled_rows(subsample, trees, *block)
        for block in cluster.read_promptly(blocks)
    ):
        rounded_residuals = np.rint(
            _apply_pending_trees(growth, pending, block).values
        ).astype(np.int64)
        assignments.append(
            NodeAssignments(
                *block[:2], np.ones_like(rounded_residuals), rounded_residuals
            )
        )
    yield Histogram.of(
        assignments, subsample.features, len(trees.feature) - trees.first_open
    ).packed()


def _select_sampled_rows(
    subsample: SubsampleSpec,
    trees: TreeBatch,
    bins: np.ndarray,
    keys: np.ndarray,
    residuals: np.ndarray,
) -> Block:
    """Select the sampled rows in the smaller siblings, replacing each key with its node's index in the last level."""
    if not trees.depth:
        rows = subsample.rows(keys)
        return bins.take(rows, axis=1), np.zeros_like(rows), residuals.take(rows)
    rows, slots = trees.in_smaller_siblings(bins)
    rows = rows.take(sampled := subsample.rows(keys.take(rows)))
    return bins.take(rows, axis=1), slots.take(sampled), residuals.take(rows)


def _partition_histogram(n_partitions: int, packed: bytes) -> list[tuple[int, bytes]]:
    histogram = Histogram.unpacked(packed)
    partition_ids = histogram.cell % n_partitions
    return [
        (partition_id, histogram.where(partition_ids == partition_id).packed())
        for partition_id in range(n_partitions)
    ]


def _merge_histograms(partials: Iterable[tuple[int, bytes]]) -> Iterator[bytes]:
    yield Histogram.merged(
        Histogram.unpacked(packed) for _, packed in partials
    ).packed()


def _boost_partition(
    growth: TreeParams,
    pending: Sequence[TreeBatch],
    subsamples: Sequence[SubsampleSpec],
    blocks: Iterable[Block],
) -> Iterator[TreeBatch]:
    return _apply_pending_trees(growth, pending, _concat_blocks(blocks)).boost(
        growth, subsamples
    )
