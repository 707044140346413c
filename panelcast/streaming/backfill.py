"""Backfill the streaming tables from historical data.

A source table is replayed into an inbox directory in arrival order, one load at a time. After each load the
stream starts, processes the available data and stops, so every load after the first resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelcast.plans import districts
from panelcast.plans.archive import read_forecasts
from panelcast.plans.runs import PipelineRun
from panelcast.plans.stages import PipelineConfig
from panelcast.sources.storage import resolve_output_dir, read_table, overwrite_table
from panelcast.spec import BOOSTED
from panelcast.streaming import appends
from panelcast.streaming.inbox import (
    FILE_SCHEMA,
    REPORT_SCHEMA,
    read_inbox_stream,
    run_available_now,
)
from panelcast.streaming.monitors import (
    CurrentForecasts,
    ForecastErrors,
    LagBuffers,
    YearlyTotals,
)


def stream_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest monthly exports incrementally, each file exactly once, and return the accepted rows."""
    job_dir = resolve_output_dir(spark)
    table = appends.MonthlyExportIngestion(spark, f"{job_dir}/table")
    replay_history(
        read_table(spark, data_dir, "source_files"), FILE_SCHEMA, job_dir, table.follow
    )
    return table.read()


def stream_reports_with_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate incoming reports and enrich them with the yearly vacancy rate."""
    job_dir = resolve_output_dir(spark)
    rates_df = overwrite_table(
        districts.compute_vacancy_rates(districts.read_vacancies(spark, data_dir)),
        f"{job_dir}/rates",
    )
    table = appends.ReportVacancyEnrichment(spark, f"{job_dir}/table", rates_df)
    replay_history(
        districts.read_reports(spark, data_dir), REPORT_SCHEMA, job_dir, table.follow
    )
    return table.read()


def stream_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain yearly totals of sale requests per district, with corrections replacing earlier values."""
    job_dir = resolve_output_dir(spark)
    table = YearlyTotals(spark, f"{job_dir}/table")
    replay_history(
        districts.read_reports(spark, data_dir), REPORT_SCHEMA, job_dir, table.follow
    )
    return table.read()


def stream_lag_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each district's last five monthly values so that a forecast can start at any time."""
    job_dir = resolve_output_dir(spark)
    table = LagBuffers(spark, f"{job_dir}/table")
    replay_history(
        districts.read_reports(spark, data_dir), REPORT_SCHEMA, job_dir, table.follow
    )
    return table.read()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly error metrics for issued forecasts as actuals and their corrections arrive."""
    job_dir = resolve_output_dir(spark)
    sorted_df = read_forecasts(spark, data_dir).rows.orderBy(
        "forecast_date", "district_id"
    )
    forecasts_df = overwrite_table(sorted_df, f"{job_dir}/forecasts")
    table = ForecastErrors(spark, f"{job_dir}/table", forecasts_df)
    replay_history(
        districts.read_reports(spark, data_dir), REPORT_SCHEMA, job_dir, table.follow
    )
    return table.read()


def stream_current_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Refresh each district's six-month forecast as reports and corrections arrive.

    The boosted model is trained first, unless it already exists in the workspace at `out_dir`.
    """
    workspace = PipelineRun.on_tables(
        spark, data_dir, out_dir, config.training_only(BOOSTED)
    ).ensure("train")
    job_dir = resolve_output_dir(spark)
    rates_df = overwrite_table(
        districts.compute_vacancy_rates(districts.read_vacancies(spark, data_dir)),
        f"{job_dir}/rates",
    )
    table = CurrentForecasts(
        spark, f"{job_dir}/table", workspace.models().load(BOOSTED), rates_df
    )
    replay_history(
        districts.read_reports(spark, data_dir), REPORT_SCHEMA, job_dir, table.follow
    )
    return table.read()


def replay_history(
    history_df: DataFrame,
    schema: str,
    job_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Append a table's `schema` columns to `<job_dir>/inbox` in incremental loads, running the stream after each."""
    inbox_dir = f"{job_dir}/inbox"
    for load_df in districts.split_into_loads(history_df):
        load_df.select(StructType.fromDDL(schema).names).write.parquet(
            inbox_dir, mode="append"
        )
        run_available_now(
            build_writer(read_inbox_stream(history_df.sparkSession, inbox_dir, schema)),
            f"{job_dir}/checkpoint",
        )
