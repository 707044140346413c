"""The five pipeline stages, from raw data to forecast. Each reads its input from storage and persists its output."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month

from panelcast.cluster import materialize
from panelcast.models.feature_table import FeatureTable
from panelcast.models.store import ENSEMBLE_TYPES, ModelStore, TrainingConfig
from panelcast.operators import accuracy
from panelcast.operators.columns import union_with_label
from panelcast.operators.summaries import ForecastSummarizer
from panelcast.plans.districts import DISTRICTS, SourceTables
from panelcast.sources import storage
from panelcast.sources.csv_tables import read_csv, write_csv, write_single_csv
from panelcast.spec import BOOSTED, MODEL_NAMES, VALIDATION, ForecastPeriod, PanelSpec

log = logging.getLogger(__name__)

BEST_MODEL_ALIAS = "best"


@dataclass(frozen=True)
class PipelineConfig:
    """Configuration for the pipeline stages.

    Attributes:
        forecast_model: A model name, or `best` for the model with the lowest validation error.
    """

    spec: PanelSpec = DISTRICTS
    training: TrainingConfig = TrainingConfig()
    forecast_model: str = BOOSTED
    period: ForecastPeriod = ForecastPeriod()

    def training_only(self, *models: str, **overrides) -> PipelineConfig:
        """Return a copy that trains only `models`, with `overrides` applied to the training config."""
        return replace(
            self, training=replace(self.training, models=models, **overrides)
        )


def format_forecast_output(df: DataFrame, *keys: str, date: str = "date") -> DataFrame:
    """Project a forecast onto the schema that downstream consumers expect."""
    date_col = col(date)
    return df.select(
        *keys,
        date_col.alias("date"),
        F.year(date_col).alias("year"),
        month(date_col).alias("month"),
        "prediction",
    )


def compare_models(predictions: DataFrame, target: str) -> DataFrame:
    """Compute error metrics per `model` and `split`, flagging the best model on validation with `is_best`."""
    metrics = materialize(
        accuracy.compute_error_metrics(predictions, ["model", "split"], target)
    )
    best_model = accuracy.select_best_models(metrics, "model").select("model").scalar()
    return metrics.withColumn("is_best", col("model").eqNullSafe(best_model))


@dataclass(frozen=True)
class Workspace:
    """The pipeline stages and the working directory that holds their inputs and outputs."""

    spark: SparkSession
    root: str
    settings: PipelineConfig = PipelineConfig()

    def preprocess(self, sources: SourceTables) -> None:
        """Stage 1: build the monthly district panel, enriched with annual vacancy rates."""
        storage.overwrite_table(sources.panel(), f"{self.root}/processed")

    def build_features(self) -> None:
        """Stage 2: add lags, calendar features and time-based splits."""
        self.store_features(
            FeatureTable.from_panel(self.processed(), self.settings.spec)
        )

    def train(self) -> None:
        """Stage 3: train the models and save them with their learning curves."""
        self.models().train(self.features(), self.settings.training)

    def evaluate(self) -> None:
        """Stage 4: score the holdout years with each configured model and compare the results."""
        table = self.features()
        store = self.models()
        names = self.settings.training.models
        columns = ["split", table.spec.target, "prediction"]
        predictions = {
            name: model.predict_holdout(table).select(columns)
            for name, model in store.load_each(names).items()
        }
        comparison = compare_models(
            union_with_label(predictions, "model"), table.spec.target
        )
        metrics = comparison.drop("is_best")
        curves = store.curves([name for name in names if name in ENSEMBLE_TYPES])
        table_builders = {
            "metrics": lambda: comparison,
            "metrics_matrix": partial(accuracy.pivot_metrics, metrics, "model"),
            "validation_against_test": partial(
                accuracy.compare_validation_and_test, metrics, "model"
            ),
            "learning_curves": partial(
                accuracy.unpivot_learning_curves, curves, ["model"], "step"
            ),
        }
        storage.write_tables_concurrently(
            self.spark, table_builders, f"{self.root}/evaluation", write_single_csv
        )

    def forecast(self, table: FeatureTable | None = None) -> DataFrame:
        """Stage 5: forecast the configured period with a saved model, without refitting, and write summaries.

        Uses the stored features unless `table` is given. Returns the forecast with its input features.
        """
        table = table or self.features()
        period = self.settings.period
        out_dir = f"{self.root}/forecast"
        entity = table.spec.entity
        selection = self._choose_model()
        predictions = materialize(
            self.models().load(selection["model"]).forecast(table, period)
        )
        monthly = format_forecast_output(predictions, entity).withColumn(
            "model", lit(selection["model"])
        )
        summarizer = ForecastSummarizer(monthly, "model", entity, "date")
        table_builders = {
            "monthly": partial(summarizer.rows.drop, "model"),
            "year_totals": summarizer.year_totals,
            "year_matrix": partial(
                summarizer.year_matrix, {str(year): year for year in period.years}
            ),
            "ranking": summarizer.ranking,
            "statistics": summarizer.statistics,
            "sample": summarizer.sample,
        }
        storage.write_tables_concurrently(
            self.spark, table_builders, out_dir, write_csv
        )
        storage.write_json(self.spark, f"{out_dir}/choice.json", selection)
        return predictions

    def store_features(self, table: FeatureTable) -> None:
        table.save(f"{self.root}/features")

    def processed(self) -> DataFrame:
        if not storage.exists(self.spark, f"{self.root}/processed"):
            raise FileNotFoundError(f"no processed table in {self.root}")
        return self.spark.read.parquet(f"{self.root}/processed")

    def features(self) -> FeatureTable:
        return FeatureTable.load(self.spark, f"{self.root}/features")

    def models(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.root}/models")

    def metrics(self) -> DataFrame:
        return read_csv(self.spark, f"{self.root}/evaluation/metrics")

    def monthly_forecast(self) -> DataFrame:
        return read_csv(self.spark, f"{self.root}/forecast/monthly")

    def forecast_choice(self) -> dict:
        """Return the stored forecast's model name and, if it was selected as `best`, each model's validation MAE."""
        return storage.read_json(self.spark, f"{self.root}/forecast/choice.json")

    def _choose_model(self) -> dict:
        if self.settings.forecast_model != BEST_MODEL_ALIAS:
            return {"model": self.settings.forecast_model}
        rows = self.metrics().where(col("split") == VALIDATION).take(len(MODEL_NAMES))
        model = next((row.model for row in rows if row.is_best), BOOSTED)
        log.info("Forecasting with %r", model)
        return {"model": model, "validation_mae": {row.model: row.mae for row in rows}}
