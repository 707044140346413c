"""Predictors that require no training: fixed-weight linear scorers and baselines for model comparison."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, lit, when, zeroifnull

from panelcast.operators.features import is_labelled, imputed_feature
from panelcast.spec import HOLDOUT_SPLITS, TRAIN, PanelSpec


class LinearScorer(Transformer):
    """Adds a `prediction` column containing a weighted sum of features."""

    def __init__(self, weights: Mapping[str, float]) -> None:
        super().__init__()
        self._prediction = sum(
            (weight * imputed_feature(name) for name, weight in weights.items()),
            lit(0.0),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", self._prediction)


def baseline_predictions(
    features_df: DataFrame, spec: PanelSpec, entity_mean_name: str = "entity_mean"
) -> DataFrame:
    """Return three baseline predictions for each labelled holdout row, identified by the `model` column.

    The baselines are the training mean across all series (`global_mean`), the per-entity training mean (named by
    `entity_mean_name`), and the mean of the row's lags (`lag_mean`).
    """
    train_target = when(col("split") == TRAIN, col(spec.target))
    global_mean = features_df.agg(zeroifnull(avg(train_target))).scalar()
    baselines = {
        "global_mean": global_mean,
        entity_mean_name: coalesce(
            avg(train_target).over(Window.partitionBy(spec.entity)), global_mean
        ),
        "lag_mean": sum(map(col, spec.lag_columns)) / len(spec.lags),
    }
    return (
        features_df.withColumns(baselines)
        .where(is_labelled(spec, *HOLDOUT_SPLITS))
        .unpivot(
            [spec.entity, spec.time, "split", spec.target],
            list(baselines),
            "model",
            "prediction",
        )
    )
