"""Summarize archived forecasts and evaluate them against actuals."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, trunc, year, zeroifnull

from panelcast.cluster import broadcast_if_small, materialize
from panelcast.functions.calendar import month_index, split_label
from panelcast.functions.numbers import is_finite, percent_change
from panelcast.operators import accuracy
from panelcast.operators.distribution import describe_values
from panelcast.operators.series import drop_null_targets
from panelcast.operators.summaries import ForecastSummarizer
from panelcast.plans.districts import DISTRICTS, read_panel
from panelcast.sources.csv_tables import write_single_csv
from panelcast.sources.storage import resolve_output_dir, read_table, overwrite_table
from panelcast.spec import BOOSTED, FOREST, TRAIN

log = logging.getLogger(__name__)

FORECAST_KEYS = ["run_id", "district_id", "forecast_date"]


def read_valid_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read issued forecasts with a finite prediction, including duplicates."""
    return read_table(spark, data_dir, "issued_forecasts").where(
        is_finite(col("prediction"))
    )


def read_forecasts(spark: SparkSession, data_dir: str) -> ForecastSummarizer:
    """Return a summarizer over the valid, deduplicated forecasts."""
    return ForecastSummarizer(
        read_valid_forecasts(spark, data_dir).dropDuplicates(FORECAST_KEYS),
        *FORECAST_KEYS,
    )


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the runs table, broadcasting it if small to avoid a heavily skewed shuffle on its few keys."""
    return broadcast_if_small(read_table(spark, data_dir, "forecast_runs"))


def forecast_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forecasts per run, district and year for annual planning."""
    return read_forecasts(spark, data_dir).totals("year")


def forecast_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forecasts per run, district and quarter for quarterly planning."""
    return read_forecasts(spark, data_dir).totals("quarter")


def forecast_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's yearly totals across all districts, with the year-over-year percent change."""
    return (
        read_forecasts(spark, data_dir)
        .year_totals()
        .withColumnRenamed("n_entities", "n_districts")
    )


def forecast_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, range and coefficient of variation of each run's forecasts."""
    return read_forecasts(spark, data_dir).statistics()


def forecast_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's totals to one row per district, with a column for each of its two forecast years."""
    forecasts = read_forecasts(spark, data_dir)
    start_year = col("start_year").cast("bigint")
    joined = replace(
        forecasts, rows=forecasts.rows.join(read_runs(spark, data_dir), "run_id")
    )
    return joined.year_matrix(
        {"first_year_total": start_year, "second_year_total": start_year + 1},
        "start_year",
    )


def district_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the districts in each run by mean monthly forecast, with their share of the total."""
    return read_forecasts(spark, data_dir).ranking()


def sample_district_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly forecasts of five districts per run for a quick visual check."""
    return read_forecasts(spark, data_dir).sample()


def forecast_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's mean forecast with its mean in the year before the run to spot implausible jumps."""
    prior_year_stats = (
        drop_null_targets(read_panel(spark, data_dir), DISTRICTS)
        .groupBy("district_id", (year("month_start") + 1).alias("start_year"))
        .agg(count("*").alias("n_history"), avg("y").alias("history_mean"))
    )
    return (
        read_forecasts(spark, data_dir)
        .entity_means()
        .join(read_runs(spark, data_dir), "run_id")
        .join(prior_year_stats, ["district_id", "start_year"], "left")
        .select(
            "run_id",
            "district_id",
            col("mean_prediction").alias("forecast_mean"),
            zeroifnull("n_history").alias("n_history"),
            "history_mean",
            percent_change(col("mean_prediction"), col("history_mean")).alias(
                "change_pct"
            ),
        )
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R2 of archived forecasts per model type and split, and write them to CSV."""
    metrics = materialize(_compute_holdout_metrics(spark, data_dir))
    write_single_csv(metrics, f"{resolve_output_dir(spark, out_dir)}/archive_metrics")
    return metrics


def metrics_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot archived forecast metrics to one row per model type and metric, with a column per split."""
    return accuracy.pivot_metrics(
        _compute_holdout_metrics(spark, data_dir), "model_type"
    )


def val_vs_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model type's validation and test errors to check how well it generalizes."""
    return accuracy.compare_validation_and_test(
        _compute_holdout_metrics(spark, data_dir), "model_type"
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model type whose archived forecasts have the lowest validation error."""
    best = accuracy.select_best_models(
        _compute_holdout_metrics(spark, data_dir), "model_type"
    )
    return best.select("model_type", "val_mae", col("n_val").alias("n"))


def best_model_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model type per district by validation error and report its test error."""
    return accuracy.select_best_models(
        _compute_holdout_metrics(spark, data_dir, "district_id"),
        "model_type",
        by=["district_id"],
    )


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and the central 95% error interval per model type and forecast horizon in months."""
    horizon = month_index(col("month_start")) - 12 * col("start_year") + 1
    quantiles = {"error_low": 0.025, "error_high": 0.975}
    keys = ["model_type", "horizon"]
    error = col("y") - col("prediction")
    error_stats = describe_values(
        _join_forecasts_to_actuals(spark, data_dir).withColumn("horizon", horizon),
        keys,
        error,
        quantiles,
    )
    metric_aliases = {"mean": "bias", "mean_abs": "mae", "rms": "rmse"}
    return error_stats.select(
        *keys, "n", *metric_aliases, *quantiles
    ).withColumnsRenamed(metric_aliases)


def learning_curve_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the learning curves of past runs partitioned by model type, and return them unpivoted for plotting.

    Logs a warning if any tree-based runs have no learning curve.
    """
    runs = read_runs(spark, data_dir).select("run_id", "model_type")
    training_logs = read_table(spark, data_dir, "training_logs").dropDuplicates(
        ["run_id", "step_no"]
    )
    path = f"{resolve_output_dir(spark, out_dir)}/archive_curves"
    curves = overwrite_table(
        training_logs.join(runs, "run_id"), path, partition_by=["model_type"]
    )

    runs_without_curves = runs.where(col("model_type").isin(FOREST, BOOSTED)).join(
        curves, "run_id", "left_anti"
    )
    n_missing, first_run_id = runs_without_curves.agg(
        count("*"), F.min("run_id")
    ).first()
    if n_missing:
        log.warning(
            "%d tree runs have no learning curve; the first is run %d",
            n_missing,
            first_run_id,
        )
    return accuracy.unpivot_learning_curves(
        curves, ["run_id", "model_type"], "step_no"
    ).select(
        "run_id", "step_no", "series", "model_type", "mae", "final_step", "final_mae"
    )


def _join_forecasts_to_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each forecast to its run and to the latest reported `y` for its district and month."""
    forecasts = read_forecasts(spark, data_dir).rows.withColumn(
        "month_start", trunc("forecast_date", "month")
    )
    actuals = drop_null_targets(read_panel(spark, data_dir), DISTRICTS)
    return forecasts.join(actuals, ["district_id", "month_start"]).join(
        read_runs(spark, data_dir), "run_id"
    )


def _compute_holdout_metrics(
    spark: SparkSession, data_dir: str, *extra_keys: str
) -> DataFrame:
    joined = _join_forecasts_to_actuals(spark, data_dir).withColumn(
        "split", split_label(col("month_start"), DISTRICTS)
    )
    return accuracy.compute_error_metrics(
        joined.where(col("split") != TRAIN), [*extra_keys, "model_type", "split"], "y"
    )
