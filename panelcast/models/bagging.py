"""A histogram-based random forest for large panels, trained on binned rows and exportable in MLlib format.

MLlib stores every row's bootstrap count for every tree, and traverses all trees row by row. Here the counts are derived
from the row key, so none are stored and the forest is independent of the partitioning and the cluster. Each job adds
one level to a group of trees: tasks build partial histograms, a shuffle groups them by tree, and the reduce task
chooses the splits. Only the smaller of two sibling nodes is aggregated; the larger one is obtained by subtraction from
the parent's histogram, which stays on the executors. Only the trees are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from operator import itemgetter

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, SparkSession

from panelcast.models import batch_scoring, mllib_format
from panelcast.models.binned_rows import BinnedRows, Block
from panelcast.models.curves import StagedPredictions
from panelcast.models.histograms import (
    TreeParams,
    Histogram,
    NodeAssignments,
    TreeBatch,
    salted_hash,
)
from panelcast.sources import storage

# Limits how many shuffle files exist at once.
TREES_PER_JOB = 50

# Maps 16 random bits to a row's bootstrap count, using the quantiles of a Poisson distribution with mean 1.
_BOOTSTRAP_COUNT_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(0.5, 2**16) / 2**16,
)
_BOOTSTRAP_COUNT_TABLE = _BOOTSTRAP_COUNT_TABLE.astype(np.uint8)

# Maps a tree's index in its group to (salt, serialised tree), for trees that can still be deepened.
_GrowingTrees = Mapping[int, tuple[int, bytes]]


@dataclass(frozen=True)
class BaggedTrees:
    """A trained random forest that predicts the mean leaf value across its trees."""

    spark: SparkSession
    growth: TreeParams
    thresholds: np.ndarray
    unit: float
    members: Sequence[TreeBatch]

    @classmethod
    def from_dict(cls, spark: SparkSession, data: dict) -> BaggedTrees:
        return cls(spark, TreeParams(*data["growth"]), **batch_scoring.from_json(data))

    def to_dict(self) -> dict:
        return {
            "growth": self.growth,
            **batch_scoring.to_json(self.thresholds, self.unit, self.members),
        }

    def prediction(self, features: Column) -> Column:
        """Predict from a feature array using vectorised batch scoring. Results are bit-identical to MLlib's."""
        return self._sum_of_leaves(features) / len(self.members)

    @cached_property
    def _sum_of_leaves(self) -> Callable[[Column], Column]:
        """The scoring UDF, cached so that all steps of a recursive forecast share one copy of the trees."""
        return batch_scoring.make_leaf_sum_udf(
            self.thresholds, self.growth, self.members, self.unit
        )

    def curve(self, sizes: Sequence[int]) -> StagedPredictions:
        return StagedPredictions(
            self.thresholds,
            self.growth,
            self.members,
            0.0,
            {size: self.unit / size for size in sizes},
        )

    def write(self, path: str) -> None:
        """Save the forest to a new directory as an MLlib model."""
        trees = [
            mllib_format.Tree.of(tree, 1.0, self.growth, self.thresholds, self.unit)
            for tree in self.members
        ]
        mllib_format.write_random_forest_model(
            self.spark, trees, self.growth.n_features, path
        )

    def to_mllib(self) -> RandomForestRegressionModel:
        with storage.temporary_shared_dir(self.spark) as temp_dir:
            self.write(f"{temp_dir}/model")
            return (
                RandomForestRegressionModel.read()
                .session(self.spark)
                .load(f"{temp_dir}/model")
            )


def bootstrap_counts(keys: np.ndarray, salt: int) -> np.ndarray:
    """Return how many times each row occurs in the bootstrap sample for the given salt."""
    return _BOOTSTRAP_COUNT_TABLE.take((salted_hash(keys, salt) >> 48).view(np.int64))


def grow(rows: BinnedRows, growth: TreeParams, salts: Sequence[int]) -> BaggedTrees:
    """Train one tree per salt, each on its own bootstrap sample of all rows."""
    rows = rows.settled(growth)
    try:
        trees = [
            tree
            for group in batched(salts, TREES_PER_JOB)
            for tree in _grow_tree_group(rows, growth, group)
        ]
    finally:
        rows.release()
    return BaggedTrees(
        rows.blocks.sparkSession, growth, rows.thresholds, rows.unit, trees
    )


def _grow_tree_group(
    rows: BinnedRows, growth: TreeParams, salts: Sequence[int]
) -> list[TreeBatch]:
    sc = rows.cached.context
    trees = [TreeBatch.unsplit(1)] * len(salts)
    parent_level = level = sc.emptyRDD()
    try:
        while active_trees := {
            i: (salts[i], tree.packed())
            for i, tree in enumerate(trees)
            if growth.can_deepen(tree)
        }:
            level = _grow_next_level(
                rows,
                growth,
                trees_broadcast := sc.broadcast(active_trees),
                len(active_trees),
                parent_level,
            )
            for tree_index, tree in level.map(itemgetter(0, 1)).collect():
                trees[tree_index] = TreeBatch.unpacked(tree)
            level.cleanShuffleDependencies()
            trees_broadcast.unpersist()
            parent_level.unpersist()
            parent_level = level
    finally:
        parent_level.unpersist()
        level.unpersist()
    return trees


def _grow_next_level(
    rows: BinnedRows,
    growth: TreeParams,
    active_trees: Broadcast[_GrowingTrees],
    n_trees: int,
    parent_level: RDD,
) -> RDD:
    """Return (index, deepened tree, parent histogram for deriving the larger siblings) for each active tree."""
    partial_histograms = rows.cached.mapPartitions(
        partial(_build_histograms, growth, rows.thresholds.shape[1] + 1, active_trees)
    )
    parent_histograms = parent_level.map(itemgetter(0, 2)).filter(itemgetter(1))
    by_tree = partial_histograms.union(parent_histograms).groupByKey(
        min(n_trees, rows.n_tasks), int
    )
    return by_tree.map(partial(_deepen_tree, growth, active_trees)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _build_histograms(
    growth: TreeParams,
    n_bins: int,
    active_trees: Broadcast[_GrowingTrees],
    blocks: Iterable[Block],
) -> Iterator[tuple[int, bytes]]:
    blocks = [
        (bins, keys, np.rint(labels).astype(np.int64)) for bins, keys, labels in blocks
    ]
    for tree_index, (salt, packed) in active_trees.value.items():
        tree, assignments = TreeBatch.unpacked(packed), []
        assignments.extend(_place(tree, salt, *block) for block in blocks)
        n_slots = len(tree.feature) - tree.first_open
        yield tree_index, Histogram.of(
            assignments, range(growth.n_features), n_slots, n_bins
        ).packed()


def _place(
    tree: TreeBatch, salt: int, bins: np.ndarray, keys: np.ndarray, labels: np.ndarray
) -> NodeAssignments:
    """Return node assignments for the block's rows that are in the bootstrap sample and reach a smaller sibling."""
    rows, slots = tree.in_smaller_siblings(bins)
    counts = bootstrap_counts(keys.take(rows), salt)
    rows = rows.take(sampled := np.flatnonzero(counts > 0))
    weights = counts.take(sampled).astype(np.int64)
    return NodeAssignments(
        bins.take(rows, axis=1),
        slots.take(sampled),
        weights,
        weights * labels.take(rows),
    )


def _deepen_tree(
    growth: TreeParams,
    active_trees: Broadcast[_GrowingTrees],
    tree_histograms: tuple[int, Iterable[bytes]],
) -> tuple:
    tree_index, histograms = tree_histograms
    tree = TreeBatch.unpacked(active_trees.value[tree_index][1])
    tree, parent_histogram = growth.deepened_by_difference(
        tree, map(Histogram.unpacked, histograms)
    )
    return (
        tree_index,
        tree.packed(),
        parent_histogram.packed() if growth.can_deepen(tree) else None,
    )
