"""Compute prediction error metrics and use them to compare models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from panelcast.functions.numbers import nan_to_null
from panelcast.functions.statistics import ERROR_METRICS
from panelcast.spec import HOLDOUT_SPLITS, MODEL_NAMES, TEST, TRAIN, VALIDATION


def compute_error_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    target_col: str,
    metric_names: Sequence[str] = tuple(ERROR_METRICS),
) -> DataFrame:
    """Compute the row count `n` and the given metrics for `prediction` per group, ignoring rows with a null target."""
    actual = col(target_col)
    prediction = col("prediction")
    return (
        scored_df.where(actual.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            *[
                ERROR_METRICS[name](actual, prediction).alias(name)
                for name in metric_names
            ],
        )
    )


def pivot_metrics(metrics: DataFrame, model: str) -> DataFrame:
    """Pivot from one row per model and split to one row per model and metric, with a column for each split."""
    metric_structs = [
        struct(
            lit(name.upper()).alias("metric"),
            *[_metric_for_split(name, split).alias(split) for split in HOLDOUT_SPLITS],
        )
        for name in ERROR_METRICS
    ]
    return (
        metrics.groupBy(model)
        .agg(array(*metric_structs).alias("_rows"))
        .select(model, inline("_rows"))
    )


def compare_validation_and_test(metrics: DataFrame, model: str) -> DataFrame:
    """Return validation and test MAE for each model that has both, plus the overall maximum as a chart axis limit."""
    mae_df = metrics.groupBy(model).agg(
        _metric_for_split("mae", VALIDATION).alias("mae_val"),
        _metric_for_split("mae", TEST).alias("mae_test"),
    )
    return (
        mae_df.dropna(subset=["mae_val", "mae_test"])
        .agg(
            collect_list(struct("*")).alias("_models"),
            F.max(greatest("mae_val", "mae_test")).alias("max_mae"),
        )
        .select(inline("_models"), "max_mae")
    )


def select_best_models(
    metrics: DataFrame, model: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the model with the lowest validation MAE in each group, along with its test metrics.

    Test metrics do not affect the selection. Ties are broken by `MODEL_NAMES` order, then by name.
    """
    candidates_df = metrics.groupBy(*by, model).agg(
        _metric_for_split("n", VALIDATION).alias("n_val"),
        _metric_for_split("mae", VALIDATION).alias("val_mae"),
        zeroifnull(_metric_for_split("n", TEST)).alias("n_test"),
        _metric_for_split("mae", TEST).alias("test_mae"),
    )
    model_position = array_position(lit(list(MODEL_NAMES)), col(model))
    sort_key = struct("val_mae", model_position == 0, model_position, model)
    best_model = min_by(
        struct(model, "n_val", "val_mae", "n_test", "test_mae"), sort_key
    )
    return (
        candidates_df.where(col("val_mae").isNotNull())
        .groupBy(*by)
        .agg(best_model.alias("_best"))
        .where(col("_best").isNotNull())
        .select(*by, "_best.*")
    )


def compare_best_to_default(
    metrics: DataFrame, model: str, entity_col: str, default_model: str
) -> DataFrame:
    """Apply `select_best_models` per entity and add `default_test_mae`, the test MAE of `default_model`.

    Returns one row per entity with metrics for the default model. Entities with no validation MAE fall back to it.
    """
    test_metrics = zeroifnull(_metric_for_split("n", TEST)).alias(
        "n_test"
    ), _metric_for_split("mae", TEST).alias("default_test_mae")
    default_df = (
        metrics.where(col(model) == default_model)
        .groupBy(entity_col)
        .agg(*test_metrics)
    )
    best_df = select_best_models(metrics, model, [entity_col]).drop("n_test")
    return default_df.join(best_df, entity_col, "left").select(
        entity_col,
        coalesce(model, lit(default_model)).alias(model),
        zeroifnull("n_val").alias("n_val"),
        "val_mae",
        "n_test",
        when(col(model).isNull(), col("default_test_mae"))
        .otherwise(col("test_mae"))
        .alias("test_mae"),
        "default_test_mae",
    )


def unpivot_learning_curves(
    curves_df: DataFrame, by: Sequence[str], step: str
) -> DataFrame:
    """Unpivot learning curves to one row per step and `series`, each with its curve's final step and MAE."""
    mae_cols = {TRAIN: "train_mae", VALIDATION: "val_mae"}
    cleaned_df = curves_df.withColumns(
        {name: nan_to_null(col(name)) for name in mae_cols.values()}
    )
    final_step_df = cleaned_df.groupBy(*by).agg(
        F.max(step).alias("final_step"),
        *[max_by(name, step).alias(f"_final_{name}") for name in mae_cols.values()],
    )
    series_structs = [
        struct(
            lit(series).alias("series"),
            col(name).alias("mae"),
            col(f"_final_{name}").alias("final_mae"),
        )
        for series, name in mae_cols.items()
    ]
    return cleaned_df.join(final_step_df, list(by)).select(
        *by, step, "final_step", inline(array(*series_structs))
    )


def _metric_for_split(metric_col: str, split: str) -> Column:
    return F.max(when(col("split") == split, col(metric_col)))
