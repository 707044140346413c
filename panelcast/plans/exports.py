"""Export tables as files for downstream stages and other teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from panelcast.functions.numbers import finite_or_null
from panelcast.operators.ordering import add_row_numbers
from panelcast.plans.archive import FORECAST_KEYS
from panelcast.plans.districts import SALE_REQUESTS, read_reports, report_date
from panelcast.plans.stages import format_forecast_output
from panelcast.sources.csv_tables import read_csv, write_csv
from panelcast.sources.storage import resolve_output_dir, read_table, overwrite_table


def stage_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw reports to CSV and read them back as a downstream stage would."""
    path = f"{resolve_output_dir(spark, out_dir)}/reports_csv"
    write_csv(read_reports(spark, data_dir), path, byte_order_mark=True)
    return read_csv(spark, path)


def export_forecast_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all archived forecasts to CSV, partitioned by run, and read them back."""
    path = f"{resolve_output_dir(spark, out_dir)}/forecasts_csv"
    export_runs(read_table(spark, data_dir, "issued_forecasts"), path)
    return read_csv(spark, path).select(
        "run_id", "district_id", "date", "year", "month", "prediction"
    )


def export_runs(issued_forecasts: DataFrame, path: str) -> None:
    """Write the given runs to `<path>/run_id=<id>`, leaving the partitions of other runs untouched."""
    forecasts = issued_forecasts.dropDuplicates(FORECAST_KEYS).withColumn(
        "prediction", finite_or_null(col("prediction"))
    )
    write_csv(
        format_forecast_output(
            forecasts, "run_id", "district_id", date="forecast_date"
        ),
        path,
        partition_by=["run_id"],
    )


def export_sorted_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all reports with row numbers, sorted by district and date. File names follow the sort order."""
    date = report_date().alias("date")
    reports = read_reports(spark, data_dir).select(
        "district_id", date, "report_id", SALE_REQUESTS
    )
    numbered_reports = add_row_numbers(
        reports, "district_id", [asc_nulls_last("date"), "report_id"]
    )
    return overwrite_table(
        numbered_reports, f"{resolve_output_dir(spark, out_dir)}/sorted_reports"
    )
