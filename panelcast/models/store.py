"""Train and persist models to a directory, and load them in later jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from panelcast.cluster import concurrently, local_frame
from panelcast.models import arima, trees
from panelcast.models.bagging import BaggedTrees
from panelcast.models.binned_rows import BinnedRows, is_small
from panelcast.models.boosting import BoostedTrees, BoostingParams
from panelcast.models.examples import TrainingData
from panelcast.models.feature_table import FeatureTable
from panelcast.models.versions import VersionedDirectory
from panelcast.sources import storage
from panelcast.spec import ARIMA, BOOSTED, FOREST, MODEL_NAMES, PanelSpec

log = logging.getLogger(__name__)

Model = trees.TreeModel | arima.ArimaModel

ENSEMBLE_TYPES = {FOREST: RandomForestRegressionModel, BOOSTED: GBTRegressionModel}
_CUSTOM_ENSEMBLE_TYPES = {FOREST: BaggedTrees, BOOSTED: BoostedTrees}

# Fraction of cores for each ensemble when both train concurrently, so that they finish at about the same time.
_CORE_SHARES = {FOREST: 3 / 7, BOOSTED: 4 / 7}

_SUMMARY_COLUMNS = {
    "n_train": "bigint",
    "n_members": "bigint",
    "n_failed": "bigint",
    "curve_points": "int",
    "train_mae": "double",
    "val_mae": "double",
}


@dataclass(frozen=True)
class TrainingConfig:
    """The models to train and their hyperparameters.

    Attributes:
        partitions: Number of partitions used to train the forest on a small panel. Like a seed, it determines
            MLlib's random sampling, so it never scales automatically with data or cluster size. Large-panel forests,
            boosting and learning curves do not sample by partition, so their task counts scale with both.
    """

    models: tuple[str, ...] = MODEL_NAMES
    forest: trees.ForestParams = trees.ForestParams()
    boosting: BoostingParams = BoostingParams()
    min_arima_values: int = arima.MIN_TRAINING_VALUES
    learning_curves: bool = True
    partitions: int = trees.FOREST_PARTITIONS

    def __post_init__(self) -> None:
        if not self.models:
            raise ValueError("name at least one model to train")
        for name in self.models:
            _validate_model_name(name)

    def recipe(self, name: str) -> tuple:
        """Return the hyperparameters that determine the given model's fit."""
        params_by_model = {
            FOREST: (self.forest, self.partitions),
            BOOSTED: (self.boosting,),
            ARIMA: (self.min_arima_values,),
        }
        return params_by_model[name]


@dataclass(frozen=True)
class ModelStore:
    """A model registry with one `VersionedDirectory` per model. Versions hold the `fitted` model and learning `curve`.

    Readers get the active version, which stays loadable even if a later fit fails. Boosting also checkpoints each
    completed tree under `boosted/trees`, and a fit with the same data and hyperparameters resumes from there.
    """

    spark: SparkSession
    path: str

    def train(self, table: FeatureTable, config: TrainingConfig) -> None:
        """Fit the models on the training split only, and activate them once all are saved."""
        for name, version in self.add_versions(table, config).items():
            self.versions(name).use(version)

    def add_versions(
        self, table: FeatureTable, config: TrainingConfig
    ) -> dict[str, int]:
        """Fit and save a new version of each model without activating it, and return the version numbers.

        Boosting runs many short sequential jobs that leave cores idle, so all models train concurrently. Boosting
        gets dedicated cores; otherwise each of its jobs would queue behind the forest's long-running tasks.
        """
        data = (
            TrainingData.of(table, config.learning_curves)
            if set(config.models) - {ARIMA}
            else None
        )
        core_shares = (
            _CORE_SHARES
            if set(_CORE_SHARES) <= set(config.models)
            else dict.fromkeys(_CORE_SHARES, 1.0)
        )
        trainers = {
            FOREST: lambda: self._add_forest(
                data, config.forest, config.partitions, core_shares[FOREST]
            ),
            BOOSTED: lambda: self.add_boosted(
                data, *self.grow_boosted(data, [config.boosting], core_shares[BOOSTED])
            ),
            ARIMA: lambda: self._add_arima(table, config.min_arima_values),
        }
        names = [name for name in trainers if name in config.models]
        return dict(
            zip(names, concurrently(self.spark, [trainers[name] for name in names]))
        )

    def grow_boosted(
        self,
        data: TrainingData,
        candidates: Sequence[BoostingParams],
        core_share: float = 1.0,
    ) -> list[BoostedTrees]:
        """Train boosted trees for each candidate concurrently, reusing the binned rows. Does not save a version."""
        checkpoint_dir = f"{self.path}/{BOOSTED}/trees"
        storage.require_shared_storage(self.spark, checkpoint_dir)
        bin_counts = {params.max_bins for params in candidates}
        binned = {
            n_bins: BinnedRows.of(data.train, n_bins, core_share=core_share)
            for n_bins in bin_counts
        }
        return concurrently(
            self.spark,
            [
                partial(params.grow, binned[params.max_bins], checkpoint_dir)
                for params in candidates
            ],
        )

    def advance_boosted(
        self, table: FeatureTable, params: BoostingParams, n_iterations: int
    ) -> None:
        """Run and checkpoint only the first `n_iterations` of boosting, so that a later run can resume."""
        self.grow_boosted(
            TrainingData.of(table, learning_curves=False),
            [replace(params, n_iterations=n_iterations)],
        )

    def add_boosted(self, data: TrainingData, ensemble: BoostedTrees) -> int:
        """Save a fitted boosted ensemble as a new version without activating it."""
        version = self.versions(BOOSTED).begin()
        ensemble.write(self._fitted_path(BOOSTED, version))
        if not is_small(data.train):
            storage.write_json(
                self.spark, self._binned_path(BOOSTED, version), ensemble.to_dict()
            )
        self._finish_ensemble(BOOSTED, version, ensemble.settings, ensemble, data)
        return version

    def versions(self, name: str) -> VersionedDirectory:
        _validate_model_name(name)
        return VersionedDirectory(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the names of the models that have an active version."""
        return [name for name in MODEL_NAMES if self.versions(name).in_use()]

    def load(self, name: str, version: int | None = None) -> Model:
        """Load a model version (the active one by default). Raises `FileNotFoundError` if missing or incomplete."""
        version = version or self.version_in_use(name)
        metadata = self.versions(name).description(version)
        path = self._fitted_path(name, version)
        if name == ARIMA:
            return arima.ArimaModel(self.spark.read.parquet(path))
        model_args = PanelSpec.from_dict(metadata["spec"]), metadata["origin_year"]
        if not storage.exists(
            self.spark, binned_path := self._binned_path(name, version)
        ):
            return trees.TreeModel(self._load_ensemble(name, path), *model_args)
        ensemble = _CUSTOM_ENSEMBLE_TYPES[name].from_dict(
            self.spark, storage.read_json(self.spark, binned_path)
        )
        batched_model = trees.BatchedModel(
            ensemble, partial(self._load_ensemble, name, path), *model_args
        )
        return (
            batched_model if name == FOREST else trees.LargeBoostedModel(batched_model)
        )

    def version_in_use(self, name: str) -> int:
        if not (version := self.versions(name).in_use()):
            raise FileNotFoundError(
                f"no saved model {name!r} in {self.path}; train it first"
            )
        return version

    def load_each(self, names: Sequence[str]) -> dict[str, Model]:
        return dict(
            zip(
                names,
                concurrently(self.spark, [partial(self.load, name) for name in names]),
            )
        )

    def curves(self, names: Sequence[str] = tuple(ENSEMBLE_TYPES)) -> DataFrame:
        """Return the active versions' learning curves, labeled by `model`. Missing curves are logged and skipped."""
        curves_df = local_frame(self.spark, [], f"model string, {trees.CURVE_SCHEMA}")
        for name in names:
            versions = self.versions(name)
            if (version := versions.in_use()) and versions.description(version)[
                "curve_points"
            ]:
                curve_df = self.spark.read.schema(trees.CURVE_SCHEMA).parquet(
                    f"{versions.folder(version)}/curve"
                )
                curves_df = curves_df.unionByName(
                    curve_df.withColumn("model", lit(name))
                )
            else:
                log.warning("No learning curve of model %r in %s", name, self.path)
        return curves_df

    def summary(self) -> DataFrame:
        """Return one row per active model with its training row count, size and final learning curve errors."""
        metadata_by_model = {
            name: self.versions(name).description(self.version_in_use(name))
            for name in self.names()
        }
        rows = [
            (name, *map(metadata.get, _SUMMARY_COLUMNS))
            for name, metadata in metadata_by_model.items()
        ]
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _SUMMARY_COLUMNS.items()
        )
        return local_frame(self.spark, rows, f"model string, {columns_ddl}")

    def _add_forest(
        self,
        data: TrainingData,
        params: trees.ForestParams,
        partitions: int,
        core_share: float,
    ) -> int:
        if params.draws_by_partition(data.train):
            forest = params.fit(data.train_in(partitions))
            save_model = forest.write().session(self.spark).save
        else:
            forest = params.grow(data.train, core_share)
            save_model = forest.write
        version = self.versions(FOREST).begin()
        save_model(self._fitted_path(FOREST, version))
        if isinstance(forest, BaggedTrees):
            storage.write_json(
                self.spark, self._binned_path(FOREST, version), forest.to_dict()
            )
        self._finish_ensemble(
            FOREST, version, params, forest, data, partitions=partitions
        )
        return version

    def _finish_ensemble(
        self,
        name: str,
        version: int,
        learner: trees.Learner,
        ensemble: trees.Fitted,
        data: TrainingData,
        **extra_params,
    ) -> None:
        metadata = {
            "features": data.table.spec.features,
            "origin_year": data.table.origin_year,
            "spec": asdict(data.table.spec),
            "settings": {**asdict(learner), **extra_params},
            "n_train": data.train.count,
            "n_members": learner.n_members,
            "n_failed": 0,
            "curve_points": 0,
        }
        if data.validation is not None:
            curve_df = trees.compute_learning_curve(
                learner, ensemble, data.train, data.validation
            )
            curve_df.coalesce(1).write.parquet(
                f"{self.versions(name).folder(version)}/curve"
            )
            points = curve_df.collect()
            metadata.update(
                curve_points=len(points),
                train_mae=points[-1].train_mae,
                val_mae=points[-1].val_mae,
            )
        self.versions(name).finish(version, metadata)

    def _add_arima(self, table: FeatureTable, min_values: int) -> int:
        version = self.versions(ARIMA).begin()
        coefficients_df = storage.overwrite_table(
            arima.fit_coefficients(table, min_values), self._fitted_path(ARIMA, version)
        )
        has_enough_history = col("status") != arima.TOO_SHORT
        counts = coefficients_df.agg(
            zeroifnull(F.sum(when(has_enough_history, col("n_train")))).alias(
                "n_train"
            ),
            count_if(has_enough_history).alias("n_members"),
            count_if(col("status") == arima.FAILED).alias("n_failed"),
            count_if(~has_enough_history).alias("n_too_short"),
        ).first()
        log.info(
            "Fitted ARIMA for %d of %d series; %d were too short and %d failed",
            counts.n_members - counts.n_failed,
            counts.n_members + counts.n_too_short,
            counts.n_too_short,
            counts.n_failed,
        )
        self.versions(ARIMA).finish(version, {**counts.asDict(), "curve_points": 0})
        return version

    def _load_ensemble(self, name: str, path: str) -> trees.Ensemble:
        return ENSEMBLE_TYPES[name].read().session(self.spark).load(path)

    def _binned_path(self, name: str, version: int) -> str:
        return f"{self._fitted_path(name, version)}/binned.json"

    def _fitted_path(self, name: str, version: int) -> str:
        return f"{self.versions(name).folder(version)}/fitted"


def _validate_model_name(name: str) -> None:
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; choose from {MODEL_NAMES}")
