"""Train and forecast on panels supplied by other teams, using their features and split labels."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct, when, zip_with

from panelcast.cluster import local_frame, materialize
from panelcast.functions.arrays import constant_array
from panelcast.functions.calendar import month_start
from panelcast.functions.parsing import parse_decimal
from panelcast.models.feature_table import FeatureTable
from panelcast.operators.columns import any_null
from panelcast.operators.features import extra_feature_array
from panelcast.operators.panel import latest_per_key
from panelcast.operators.recursion import get_latest_rows
from panelcast.plans import layouts
from panelcast.plans.ingestion import read_panels, resolve_panel_columns
from panelcast.plans.runs import PipelineRun
from panelcast.plans.stages import PipelineConfig, Workspace
from panelcast.sources import storage
from panelcast.sources.deliveries import FieldArray
from panelcast.spec import BOOSTED, CALENDAR_FEATURES, EXTRA_VALUES, MODEL_NAMES, TRAIN

_KEYS = ["district_id", "month_start"]
_LAG_SCHEMA = "lag_3 double, lag_4 double, lag_5 double"


def handover_training_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Train, save and evaluate the three models on the combined panels, and return their holdout predictions.

    All extra features in the files are packed into one array column. Output is written to `<out_dir>/handover`.
    If there are no training rows, no models are trained and the result is empty.
    """
    run = _ensure_feature_stage(
        spark, data_dir, out_dir, settings.training_only(*MODEL_NAMES)
    )
    table = run.workspace.features()
    if not (n_train := table.labelled(TRAIN).count()):
        result_fields = "n_train bigint, n_features int, forest double, boosted double, arima double"
        return local_frame(
            spark,
            [],
            f"district_id long, month_start date, split string, y long, {_LAG_SCHEMA}, {result_fields}",
        )
    models = run.ensure("evaluate").models().load_each(MODEL_NAMES)
    count_columns = lit(n_train).cast("bigint").alias("n_train"), lit(
        len(table.spec.features)
    ).alias("n_features")
    feature_rows = table.rows.select(
        *_KEYS, "split", "y", *table.spec.lag_columns, *count_columns
    )
    predictions = (
        models[name]
        .predict_holdout(table)
        .select(*_KEYS, col("prediction").alias(name))
        for name in models
    )
    return reduce(
        lambda left, right: left.join(right, _KEYS), predictions, feature_rows
    )


def handover_forecast_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Forecast the supplied districts with their boosted model, training it first unless it exists in `out_dir`.

    `extra_values` holds the inputs used for the extra features, sorted by feature name. The vacancy rate and
    rolling features are carried forward; the others are set to 0 because their future values are unknown.
    """
    run = _ensure_feature_stage(
        spark,
        data_dir,
        out_dir,
        replace(settings.training_only(BOOSTED), forecast_model=BOOSTED),
    )
    table = run.workspace.features()
    if table.labelled(TRAIN).isEmpty():
        input_fields = f"last_observed date, {_LAG_SCHEMA}, extra_values array<double>"
        return local_frame(
            spark, [], f"district_id long, date date, {input_fields}, prediction double"
        )
    carry_forward_mask = constant_array(
        map(_is_carry_forward_feature, table.spec.extras), "boolean"
    )
    extra_values = zip_with(
        extra_feature_array(table.spec),
        carry_forward_mask,
        lambda value, carry_forward: when(carry_forward, value).otherwise(0.0),
    )
    table = table.with_rows(table.rows.withColumn(EXTRA_VALUES, extra_values))
    last_observed = col("month_start").alias("last_observed")
    latest_rows = get_latest_rows(table.rows, table.spec).select(
        "district_id", last_observed, EXTRA_VALUES
    )
    forecast = run.ensure("train").forecast(table).join(latest_rows, "district_id")
    input_fields = ["last_observed", *table.spec.lag_columns, EXTRA_VALUES]
    return forecast.select("district_id", "date", *input_fields, "prediction")


def get_extra_feature_names(resolved_columns: DataFrame) -> list[str]:
    """Return the sorted feature names of valid files, excluding the pipeline's own calendar features and target lags.

    The names define the model schema and are saved with the models, so the distinct names are collected to the driver.
    """
    name = col("name")
    feature_names = (
        resolved_columns.where(col("status") == "ok")
        .select("target_column", explode("feature_columns").alias("name"))
        .where(~name.isin(*CALENDAR_FEATURES) & ~name.startswith(col("target_column")))
        .select(name)
        .distinct()
    )
    return sorted(row.name for row in feature_names.collect())


def _ensure_feature_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None, settings: PipelineConfig
) -> PipelineRun:
    """Return a run with its feature stage complete, keeping the highest (`file_id`, `line_no`) per district and month."""
    workspace = Workspace(
        spark, f"{storage.resolve_output_dir(spark, out_dir)}/handover", settings
    )
    run = PipelineRun(workspace, source_name=f"panels in {data_dir}")
    if "features" in run.completed():
        return run
    feature_names = tuple(
        get_extra_feature_names(resolve_panel_columns(spark, data_dir))
    )
    layout = replace(
        layouts.PANEL, arrays=(FieldArray(EXTRA_VALUES, feature_names, parse_decimal),)
    )
    records = (
        read_panels(
            storage.read_table(spark, data_dir, "panel_files"), layout, workspace.root
        )
        .where(~any_null(["district_id", "date"]))
        .withColumns(
            {
                "month_start": month_start(col("date")),
                "place": struct("file_id", "line_no"),
            }
        )
    )
    panel = materialize(
        latest_per_key(records, _KEYS, "place", ["y", "split", EXTRA_VALUES])
    )
    run.supply_features(
        FeatureTable.from_panel(
            panel, replace(settings.spec, covariates=(), extras=feature_names)
        )
    )
    return run


def _is_carry_forward_feature(name: str) -> bool:
    return "rolling" in name or name in layouts.FEATURE_NAMES
