"""Regularised gradient boosting for squared error, run as a resumable sequence of Spark jobs.

MLlib's GBT has no L2 leaf regularisation, samples per partition and cannot resume. Trees are therefore trained here,
from histograms that Spark aggregates level by level, and exported to MLlib for scoring in the JVM. The result depends
only on the data and hyperparameters, not on partitioning, the cluster or interruptions.
"""

from __future__ import annotations

import hashlib
import logging
import random
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import batched

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession

from panelcast.cluster import local_frame
from panelcast.models import batch_scoring, mllib_format
from panelcast.models.binned_rows import BinnedRows
from panelcast.models.curves import StagedPredictions
from panelcast.models.examples import LabeledDataset
from panelcast.models.histograms import (
    LEAF,
    MAX_BINS,
    SubsampleSpec,
    TreeParams,
    TreeBatch,
)
from panelcast.sources import storage

log = logging.getLogger(__name__)

NODE_SCHEMA = (
    "iteration int, node int, feature string, threshold double, n_rows bigint, residual_sum double, value double,"
    " base double"
)

# Node IDs double at each level and must fit in a 32-bit int.
MAX_DEPTH = 30

# Update and re-cache the residuals at this interval to limit the number of trees each job has to apply.
_ITERATIONS_PER_RESIDUAL_UPDATE = 5

# Trees trained per job on small datasets. This is also the most progress an interrupted fit can lose.
ITERATIONS_PER_SMALL_JOB = 50


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for squared-error gradient boosting. Validation data is not used for early stopping or tuning.

    Attributes:
        leaf_penalty: L2 regularisation, equivalent to adding this many zero-residual rows to each leaf.
        min_leaf_rows: Minimum sampled rows per leaf. Stops a single spike from dominating a leaf, whose value would
            feed back into a recursive forecast. `plans.training.regularised_boosting_job` compares leaf sizes.
    """

    n_iterations: int = 200
    learning_rate: float = 0.05
    max_depth: int = 6
    row_share: float = 0.8
    feature_share: float = 0.8
    leaf_penalty: float = 1.0
    min_leaf_rows: int = 20
    max_bins: int = MAX_BINS
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_iterations < 1 or self.min_leaf_rows < 1 or self.leaf_penalty < 0:
            raise ValueError(
                "n_iterations and min_leaf_rows must be positive, and leaf_penalty must not be negative"
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.row_share, self.feature_share)
        ):
            raise ValueError(
                "the learning rate and both shares must be above 0 and at most 1"
            )
        if not (1 <= self.max_depth <= MAX_DEPTH and 2 <= self.max_bins <= MAX_BINS):
            raise ValueError(
                f"max_depth must be from 1 to {MAX_DEPTH}, and max_bins from 2 to {MAX_BINS}"
            )

    def fit(self, train: LabeledDataset) -> GBTRegressionModel:
        """Fit the model using only temporary storage. Use a `ModelStore` to persist trees and make a fit resumable."""
        with storage.temporary_shared_dir(train.rows.sparkSession) as tmp_dir:
            return self.grow(BinnedRows.of(train, self.max_bins), tmp_dir).save(
                f"{tmp_dir}/model"
            )

    def grow(self, binned: BinnedRows, checkpoint_dir: str) -> BoostedTrees:
        """Start from the training mean and add one tree per iteration, fitted to the residuals with shrinkage.

        Trees are checkpointed under `checkpoint_dir` as they complete. Existing checkpoints for the same data and
        hyperparameters are reused, regardless of their `n_iterations`.
        """
        spark = binned.blocks.sparkSession
        tree_params = self.growth(len(binned.thresholds))
        fit_key = repr((replace(self, n_iterations=1), binned.digest))
        store = _TreeCheckpointStore(
            spark,
            f"{checkpoint_dir}/{hashlib.sha256(fit_key.encode()).hexdigest()[:24]}",
        )
        trees = store.read()[: self.n_iterations]
        if trees:
            log.info(
                "Taking over %d of %d boosted trees from %s",
                len(trees),
                self.n_iterations,
                store.folder,
            )
        if subsamples := self.draws(tree_params.n_features)[len(trees) :]:
            trees += store.follow(
                len(trees), _grow_trees(binned.less(trees), tree_params, subsamples)
            )
        return BoostedTrees(
            spark, self, binned.thresholds, binned.base, binned.unit, trees
        )

    def growth(self, n_features: int) -> TreeParams:
        return TreeParams(
            n_features,
            self.max_depth,
            self.min_leaf_rows,
            self.leaf_penalty,
            self.learning_rate,
        )

    def draws(self, n_features: int) -> list[SubsampleSpec]:
        """Return each iteration's row and feature subsample, determined only by the seed and iteration number."""
        n_sampled = max(round(self.feature_share * n_features), 1)
        rngs = (
            random.Random(f"{self.seed} {iteration}")
            for iteration in range(self.n_iterations)
        )
        return [
            SubsampleSpec(
                rng.getrandbits(64),
                self.row_share,
                rng.sample(range(n_features), n_sampled),
            )
            for rng in rngs
        ]

    @property
    def n_members(self) -> int:
        return self.n_iterations

    @property
    def curve_steps(self) -> list[int]:
        return list(range(self.n_iterations))

    def errors(
        self, model: BoostedTrees, splits: Mapping[str, DataFrame]
    ) -> dict[str, list[float]]:
        """Compute each split's mean absolute error after every iteration in a single pass."""
        tree_params = self.growth(len(model.thresholds))
        scales = {step + 1: model.unit for step in self.curve_steps}
        return StagedPredictions(
            model.thresholds, tree_params, model.members, model.base, scales
        ).errors(splits)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted boosted ensemble. A prediction is `base` plus the leaf value from each tree in `members`."""

    spark: SparkSession
    settings: BoostingParams
    thresholds: np.ndarray
    base: float
    unit: float
    members: Sequence[TreeBatch]

    @classmethod
    def from_dict(cls, spark: SparkSession, data: dict) -> BoostedTrees:
        return cls(
            spark,
            BoostingParams(**data["settings"]),
            base=data["base"],
            **batch_scoring.from_json(data),
        )

    def to_dict(self) -> dict:
        trees = batch_scoring.to_json(self.thresholds, self.unit, self.members)
        return {"settings": asdict(self.settings), "base": self.base, **trees}

    def prediction(self, features: Column) -> Column:
        """Score a feature array column. Matches MLlib up to floating-point rounding in the sum over trees."""
        return self._sum_of_leaves(features) + self.base

    @cached_property
    def _sum_of_leaves(self) -> Callable[[Column], Column]:
        tree_params = self.settings.growth(self._n_features)
        return batch_scoring.make_leaf_sum_udf(
            self.thresholds, tree_params, self.members, self.unit
        )

    def nodes(self, feature_names: Sequence[str]) -> DataFrame:
        """Return all trees as a DataFrame with one row per iteration and node.

        Node 1 is the root. Node k routes rows whose `feature` is at most `threshold` to 2k, and the rest to 2k + 1.
        `n_rows` and `residual_sum` cover the iteration's sampled rows in that node. Only leaves have a `value`.
        """
        tree_params = self.settings.growth(len(feature_names))
        rows = []
        for iteration, tree in enumerate(self.members):
            thresholds = self.thresholds[tree.feature, tree.cut]
            values = tree_params.values(tree) * self.unit
            columns = (
                tree.places()[1],
                tree.feature,
                thresholds,
                tree.n_rows,
                tree.total * self.unit,
                values,
            )
            for node, feature, threshold, n_rows, total, value in zip(
                *(column.tolist() for column in columns)
            ):
                split = (
                    (None, None)
                    if feature == LEAF
                    else (feature_names[feature], threshold)
                )
                rows.append(
                    (
                        iteration,
                        node,
                        *split,
                        n_rows,
                        total,
                        value if feature == LEAF else None,
                        self.base,
                    )
                )
        return local_frame(self.spark, rows, NODE_SCHEMA)

    def write(self, path: str) -> None:
        """Write the ensemble to a new directory as an MLlib model, encoding `base` as the first tree."""
        base_tree = mllib_format.Tree(1.0, [LEAF], [0.0], [0], [1], [self.base], [0.0])
        trees = [base_tree, *map(self._for_mllib, self.members)]
        mllib_format.write_gbt_model(self.spark, trees, self._n_features, path)

    def save(self, path: str) -> GBTRegressionModel:
        """Write the ensemble and load it back as an MLlib model."""
        self.write(path)
        return GBTRegressionModel.read().session(self.spark).load(path)

    @property
    def _n_features(self) -> int:
        return len(self.thresholds)

    def _for_mllib(self, tree: TreeBatch) -> mllib_format.Tree:
        tree_params = self.settings.growth(self._n_features)._replace(learning_rate=1.0)
        return mllib_format.Tree.of(
            tree, self.settings.learning_rate, tree_params, self.thresholds, self.unit
        )


@dataclass(frozen=True)
class _TreeCheckpointStore:
    """Checkpoints of one fit's completed trees. Each file is written atomically and named after its first iteration."""

    spark: SparkSession
    folder: str

    def read(self) -> list[TreeBatch]:
        trees = []
        while storage.exists(self.spark, path := self._path(len(trees))):
            trees += map(
                TreeBatch.from_lists, storage.read_json(self.spark, path)["trees"]
            )
        return trees

    def append(self, iteration: int, trees: Sequence[TreeBatch]) -> None:
        storage.write_json_atomically(
            self.spark,
            self._path(iteration),
            {"trees": [tree.to_lists() for tree in trees]},
        )

    def follow(
        self, start_iteration: int, batches: Iterable[Sequence[TreeBatch]]
    ) -> list[TreeBatch]:
        """Checkpoint each batch of trees while the next trains. Waits for pending writes before returning or raising."""
        trees, pending_write = [], None
        with ThreadPoolExecutor(max_workers=1) as pool:
            for batch in batches:
                if pending_write:
                    pending_write.result()
                pending_write = pool.submit(
                    self.append, start_iteration + len(trees), batch
                )
                trees += batch
            if pending_write:
                pending_write.result()
        return trees

    def _path(self, iteration: int) -> str:
        return f"{self.folder}/{iteration:06d}.json"


def _grow_trees(
    binned: BinnedRows, tree_params: TreeParams, subsamples: Sequence[SubsampleSpec]
) -> Iterator[list[TreeBatch]]:
    """Train one tree per subsample, yielding each batch of trees as soon as its last Spark job completes."""
    try:
        for batch in batched(
            subsamples, ITERATIONS_PER_SMALL_JOB if binned.is_small else 1
        ):
            if (
                binned.cached is None
                or len(binned.pending) >= _ITERATIONS_PER_RESIDUAL_UPDATE
            ):
                binned = binned.settled(tree_params)
            if binned.is_small:
                new_trees = binned.boost_in_place(tree_params, batch)
            else:
                new_trees = [
                    tree_params.grow_by_difference(
                        partial(binned.histogram, tree_params, *batch)
                    )
                ]
            yield new_trees
            binned = binned.less(new_trees)
    finally:
        binned.release()
