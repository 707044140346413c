"""Random forest and boosted trees, each a global MLlib model across all series. The entity is not a feature."""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, zip_longest

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from panelcast.cluster import heap_mb_per_task, local_frame, task_count
from panelcast.functions.calendar import calendar_features, season_indicators
from panelcast.functions.statistics import mae
from panelcast.models import bagging, binned_rows, jvm_stages
from panelcast.models.boosting import BoostedTrees, BoostingParams
from panelcast.models.examples import LabeledDataset, repartition_and_sort
from panelcast.models.feature_table import FeatureTable
from panelcast.models.histograms import MAX_BINS, TreeParams
from panelcast.operators import recursion
from panelcast.operators.columns import union_with_label
from panelcast.operators.features import model_input_array
from panelcast.spec import HOLDOUT_SPLITS, TRAIN, VALIDATION, ForecastPeriod, PanelSpec

log = logging.getLogger(__name__)

Ensemble = RandomForestRegressionModel | GBTRegressionModel
FittedForest = RandomForestRegressionModel | bagging.BaggedTrees

CURVE_SCHEMA = (
    "step int, n_train bigint, n_val bigint, train_mae double, val_mae double"
)

FOREST_PARTITIONS = 8

# MLlib caches each row with its bootstrap count for every tree, so this many rows take a few hundred megabytes.
FOREST_ROWS_PER_PARTITION = 500_000

# A task's split statistics are copied several times during the shuffle and share the heap with the cached rows.
_STATS_HEAP_FRACTION = 1 / 64
_MIN_STATISTICS_MB = 24


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. Trees use bootstrap samples and consider every feature at every node.

    Small panels are trained with MLlib and large panels with `bagging`. The algorithm is the same, but each
    implementation draws its own samples and computes its own bin boundaries.

    Attributes:
        curve_step: Number of trees between consecutive learning curve points.
        task_memory_mb: Per-task memory budget for split statistics. A larger budget means fewer passes over the
            data. It does not affect the model, and by default it scales with the heap available per task.
    """

    n_trees: int = 150
    max_depth: int = 10
    min_leaf_rows: int = 2
    max_bins: int = 64
    seed: int = 42
    curve_step: int = 10
    task_memory_mb: int | None = None

    def draws_by_partition(self, train: LabeledDataset) -> bool:
        """Return whether to train with MLlib, which is also required when a bin index does not fit in a byte."""
        return (
            binned_rows.is_small(train)
            or self.max_bins > MAX_BINS
            or not self.max_depth
        )

    def grow(
        self, train: LabeledDataset, core_share: float = 1.0
    ) -> bagging.BaggedTrees:
        """Train the forest on a large panel using binned rows."""
        binned = binned_rows.BinnedRows.of(
            train,
            self.max_bins,
            centred=False,
            trees_per_job=bagging.TREES_PER_JOB,
            core_share=core_share,
        )
        return bagging.grow(
            binned,
            TreeParams(train.n_features, self.max_depth, self.min_leaf_rows),
            self.salts,
        )

    def fit(self, train: LabeledDataset) -> RandomForestRegressionModel:
        if not self.draws_by_partition(train):
            return self.grow(train).to_mllib()
        if (
            min_partitions := math.ceil(train.count / FOREST_ROWS_PER_PARTITION)
        ) > train.partitions:
            message = "The forest trains on %d rows in only %d partitions; set Training.partitions to %d or more"
            log.warning(message, train.count, train.partitions, min_partitions)
        return RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="all",
            maxBins=self.max_bins,
            maxMemoryInMB=self.statistics_mb(train.rows.sparkSession),
            seed=self.seed,
        ).fit(train.rows)

    def fit_and_score(
        self, train: LabeledDataset, holdout: LabeledDataset
    ) -> DataFrame:
        """Fit a forest without saving it, and return the holdout rows with a `prediction` column."""
        if self.draws_by_partition(train):
            return self.fit(train).transform(holdout.rows)
        return holdout.rows.withColumn(
            "prediction", self.grow(train).prediction(vector_to_array(col("features")))
        )

    def statistics_mb(self, spark: SparkSession) -> int:
        return self.task_memory_mb or max(
            int(heap_mb_per_task(spark) * _STATS_HEAP_FRACTION), _MIN_STATISTICS_MB
        )

    @property
    def salts(self) -> list[int]:
        """Per-tree salts for bootstrap sampling on a large panel. Each depends only on the seed and the tree index."""
        return [
            random.Random(f"{self.seed} tree {tree_index}").getrandbits(64)
            for tree_index in range(self.n_trees)
        ]

    @property
    def n_members(self) -> int:
        return self.n_trees

    @property
    def curve_steps(self) -> list[int]:
        return [*range(self.curve_step, self.n_trees, self.curve_step), self.n_trees]

    def errors(
        self, forest: FittedForest, splits: Mapping[str, DataFrame]
    ) -> dict[str, list[float]]:
        """Compute each split's mean absolute error at each of `curve_steps` in a single pass.

        A forest averages its trees, so its first k trees form a forest of size k and no refitting is needed.
        """
        if isinstance(forest, bagging.BaggedTrees):
            return forest.curve(self.curve_steps).errors(splits)
        scored_df = union_with_label(splits, "split")
        jvm_trees = jvm_stages.get_jvm_trees(forest)
        prediction_sum = lit(0.0)
        mae_exprs = []
        build_ensemble = jvm_stages.WeightedEnsembleBuilder(forest.numFeatures)
        for prev_size, size in pairwise([0, *self.curve_steps]):
            sub_ensemble = build_ensemble(
                [(tree, 1.0) for tree in jvm_trees[prev_size:size]]
            )
            scored_df = jvm_stages.transform(
                sub_ensemble.setPredictionCol(f"added_{size}"), scored_df
            )
            prediction_sum += col(f"added_{size}")
            mae_exprs.append(mae(col("label"), prediction_sum / size))
        return dict(scored_df.groupBy("split").agg(array(*mae_exprs)).collect())


Learner = ForestParams | BoostingParams
Fitted = FittedForest | BoostedTrees


def compute_learning_curve(
    learner: Learner,
    ensemble: Fitted,
    train: LabeledDataset,
    validation: LabeledDataset,
) -> DataFrame:
    """Compute training and validation error by ensemble size. Validation error is null if that split is empty."""
    splits = {TRAIN: train, VALIDATION: validation}
    errors = learner.errors(
        ensemble,
        {name: dataset.rows for name, dataset in splits.items() if dataset.count},
    )
    points = zip_longest(learner.curve_steps, errors[TRAIN], errors.get(VALIDATION, []))
    rows = [
        (step, train.count, validation.count, train_mae, val_mae)
        for step, train_mae, val_mae in points
    ]
    return local_frame(train.rows.sparkSession, rows, CURVE_SCHEMA)


class TreeModel(Transformer):
    """A fitted ensemble with the feature order and the trend origin that it was trained on.

    `transform` adds a `prediction` column. It recomputes `year_trend` from the model's own origin, so predictions
    stay correct if the feature table is later backfilled with earlier history.
    """

    def __init__(self, ensemble: Ensemble, spec: PanelSpec, origin_year: int) -> None:
        super().__init__()
        self._ensemble = ensemble
        self.spec = spec
        self.origin_year = origin_year

    @property
    def ensemble(self) -> Ensemble:
        return self._ensemble

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = recompute_calendar_features(dataset, self.spec, self.origin_year)
        assembled_df = features_df.withColumn(
            "features", array_to_vector(model_input_array(self.spec))
        )
        return self.ensemble.transform(assembled_df).drop("features")

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score feature rows, repartitioning across all tasks first because scoring costs far more than reading."""
        return self.transform(
            repartition_and_sort(rows, self.spec, task_count(rows.sparkSession))
        )

    def predict_holdout(self, table: FeatureTable) -> DataFrame:
        return self.predict(table.rows.where(col("split").isin(*HOLDOUT_SPLITS)))

    def forecast(self, table: FeatureTable, period: ForecastPeriod) -> DataFrame:
        return recursion.forecast(table.rows, table.spec, self, period)

    def backtest(self, table: FeatureTable, horizons: Sequence[int]) -> DataFrame:
        return recursion.backtest(table.rows, table.spec, self, horizons)

    def importances(self) -> dict[str, float]:
        """Return feature importances: each feature's share of the reduction in squared training error."""
        return dict(
            zip(self.spec.features, self.ensemble.featureImportances.toArray().tolist())
        )


class BatchedModel(TreeModel):
    """An ensemble for large panels that scores binned rows in batches.

    MLlib would load and broadcast one object per node, then incur CPU cache misses on most tree traversal steps.
    The MLlib model is loaded lazily, on first access to `ensemble`.
    """

    def __init__(
        self,
        binned_ensemble: bagging.BaggedTrees | BoostedTrees,
        load: Callable[[], Ensemble],
        spec: PanelSpec,
        origin_year: int,
    ) -> None:
        super().__init__(None, spec, origin_year)
        self._grown = binned_ensemble
        self._load = cache(load)

    @property
    def ensemble(self) -> Ensemble:
        return self._load()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = recompute_calendar_features(dataset, self.spec, self.origin_year)
        return features_df.withColumn(
            "prediction", self._grown.prediction(model_input_array(self.spec))
        )


class LargeBoostedModel(TreeModel):
    """Boosted trees for large panels, with batch scoring for full tables and backtests.

    Forecasts still use MLlib: they run many steps on few rows, and batch scoring would need a Python worker per step.
    """

    def __init__(self, batched_model: BatchedModel) -> None:
        super().__init__(None, batched_model.spec, batched_model.origin_year)
        self._batched = batched_model

    @property
    def ensemble(self) -> Ensemble:
        return self._batched.ensemble

    def predict(self, rows: DataFrame) -> DataFrame:
        return self._batched.predict(rows)

    def backtest(self, table: FeatureTable, horizons: Sequence[int]) -> DataFrame:
        return self._batched.backtest(table, horizons)


def recompute_calendar_features(
    rows: DataFrame, spec: PanelSpec, origin_year: int | None
) -> DataFrame:
    """Recompute the calendar features to match a model trained with the given trend origin."""
    date = col(spec.time)
    season_cols = season_indicators(date) if spec.seasons else {}
    return rows.withColumns(
        {**calendar_features(date, lit(origin_year)), **season_cols}
    )
