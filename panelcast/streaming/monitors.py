"""Streaming jobs that upsert into keyed tables as reports and their corrections arrive.

Each batch writes absolute values for the affected keys, never increments. Writes are therefore idempotent:
a batch retried after a failure writes the same values again, without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    get,
    inline,
    max_by,
    sort_array,
    struct,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from panelcast.cluster import broadcast_if_small, materialize
from panelcast.functions.calendar import month_start
from panelcast.models.trees import TreeModel
from panelcast.operators import recursion
from panelcast.operators.features import imputed_feature
from panelcast.operators.panel import repartition_by_entity, latest_per_key
from panelcast.plans.districts import (
    DISTRICTS,
    get_dated_reports,
    prepare_district_reports,
    build_monthly_panel,
)
from panelcast.sources.keyed_table import KeyedTable


class YearlyTotals:
    """Maintain total sale requests per district and year, with corrections replacing earlier values."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "district_id bigint, year int, n_months bigint, total_y bigint"
        self._totals = KeyedTable(
            spark, path, schema, ["district_id", "year"], "year", by_year=True
        )

    def follow(self, reports_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The state per district and year is the latest report for each of the 12 months."""
        month = F.month("month_start")
        monthly_report_ids = [
            when(month == month_number, col("report_id"))
            for month_number in range(1, 13)
        ]
        totals_df = (
            get_dated_reports(reports_df)
            .groupBy("district_id", year("month_start").alias("year"))
            .agg(
                sum(
                    F.max(report_id).isNotNull().cast("int")
                    for report_id in monthly_report_ids
                ).alias("n_months"),
                sum(
                    zeroifnull(max_by("y", report_id))
                    for report_id in monthly_report_ids
                ).alias("total_y"),
            )
        )
        return totals_df.writeStream.outputMode("update").foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _store(self, updates_df: DataFrame, _batch_id: int) -> None:
        self._totals.commit(updates_df)


class LagBuffers:
    """Maintain each district's latest monthly values so that a forecast can start at any time."""

    def __init__(
        self, spark: SparkSession, path: str, depth: int = max(DISTRICTS.lags)
    ) -> None:
        schema = "district_id bigint, newest_first array<struct<month_start: date, report_id: bigint, y: bigint>>"
        self._buffers = KeyedTable(spark, path, schema, ["district_id"])
        self._depth = depth

    def follow(self, reports_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The stored buffers are the only state, as an evicted month can never re-enter."""
        return prepare_district_reports(reports_df).writeStream.foreachBatch(
            lambda batch_df, _: self.update(batch_df)
        )

    def read(self) -> DataFrame:
        """Return `last_values` (oldest first, 0 for nulls and padding) with the latest month and its report ID."""
        return self._as_values(self._buffers.read())

    def update(self, reports_df: DataFrame) -> DataFrame:
        """Merge a batch from `prepare_district_reports` and return the affected districts in the `read` schema."""
        key_cols = ["district_id", "month_start"]
        value_cols = ["report_id", "y"]
        incoming_df = materialize(
            latest_per_key(reports_df, key_cols, "report_id", value_cols)
        )
        buffers_df = self._buffers.read(
            needed=incoming_df.select("district_id").distinct()
        )
        existing_df = buffers_df.select("district_id", inline("newest_first"))
        latest_df = latest_per_key(
            repartition_by_entity(existing_df.unionByName(incoming_df), DISTRICTS),
            key_cols,
            "report_id",
            value_cols,
        )
        newest_first = sort_array(
            collect_list(struct("month_start", "report_id", "y")), asc=False
        )
        updated_df = latest_df.groupBy("district_id").agg(
            F.slice(newest_first, 1, self._depth).alias("newest_first")
        )
        return self._as_values(self._buffers.commit(updated_df))

    def _as_values(self, buffers_df: DataFrame) -> DataFrame:
        months = [get("newest_first", offset) for offset in range(self._depth)]
        return buffers_df.select(
            "district_id",
            array(
                *[zeroifnull(month["y"]).cast("double") for month in reversed(months)]
            ).alias("last_values"),
            months[0]["month_start"].alias("last_month"),
            months[0]["report_id"].alias("last_report_id"),
        )


class CurrentForecasts:
    """Forecast the months after each district's latest report, using a saved model that is never retrained."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: TreeModel,
        rates_df: DataFrame,
        months: int = 6,
    ) -> None:
        """`rates_df` has one row per district and year. Every batch reads it, so it should be materialized."""
        self._model = model
        self._rates = rates_df.select("district_id", "year", "vacancy_rate")
        self._months = months
        self._buffers = LagBuffers(spark, f"{path}/buffers", max(model.spec.lags))
        value_fields = ", ".join(
            f"{name} double"
            for name in ["vacancy_rate", *model.spec.lag_columns, "prediction"]
        )
        schema = f"district_id bigint, horizon int, date date, last_report_id bigint, {value_fields}"
        self._forecasts = KeyedTable(
            spark, f"{path}/forecasts", schema, ["district_id", "horizon"]
        )

    def follow(self, reports_df: DataFrame) -> DataStreamWriter:
        return prepare_district_reports(reports_df).writeStream.foreachBatch(
            self._store
        )

    def read(self) -> DataFrame:
        return self._forecasts.read()

    def _store(self, reports_df: DataFrame, _batch_id: int) -> None:
        """Recompute forecasts for every district in the batch, so that a retry also repairs a partial write."""
        model = self._model
        passthrough = struct(
            "last_report_id", imputed_feature("vacancy_rate").alias("vacancy_rate")
        )
        seeds_df = (
            self._buffers.update(reports_df)
            .withColumns({"month_start": col("last_month"), "year": year("last_month")})
            .join(self._rates, ["district_id", "year"], "left")
            .withColumns(
                {"year_trend": col("year") - model.origin_year, "shown": passthrough}
            )
        )
        forecast_df = recursion.forecast_next_months(
            seeds_df, model.spec, model, self._months, keep=["shown"]
        )
        self._forecasts.commit(
            forecast_df.select("*", "shown.*", col("step").alias("horizon"))
        )


class ForecastErrors:
    """Maintain bias and mean absolute error per run and month, measured against the latest actuals."""

    _ERRORS = "run_id bigint, district_id bigint, forecast_date date, month_start date, error double"
    _SUMMARY = "run_id bigint, month_start date, n bigint, bias double, mae double"

    def __init__(self, spark: SparkSession, path: str, forecasts_df: DataFrame) -> None:
        """`forecasts_df` has distinct, finite predictions. Store it sorted by date so a batch scans only its months."""
        self._forecasts = forecasts_df.withColumn(
            "month_start", month_start(col("forecast_date"))
        )
        key_cols = ["run_id", "district_id", "forecast_date"]
        self._errors = KeyedTable(
            spark, f"{path}/errors", self._ERRORS, key_cols, partition_by="month_start"
        )
        self._summary = KeyedTable(
            spark,
            f"{path}/summary",
            self._SUMMARY,
            ["run_id", "month_start"],
            n_partitions=1,
        )

    def follow(self, reports_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The state is the latest report per district and month."""
        return (
            build_monthly_panel(reports_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def read(self) -> DataFrame:
        return self._summary.read()

    def _store(self, updates_df: DataFrame, _batch_id: int) -> None:
        """Join only the changed actuals to forecasts, then re-aggregate their months so no stale errors remain."""
        updates_df = materialize(updates_df)
        # Collect the bounds as strings, since Python cannot pass dates before the year 1000 back to Spark.
        start_date, end_date = updates_df.selectExpr(
            "string(min(month_start))", "string(last_day(max(month_start)))"
        ).first()
        forecasts_df = self._forecasts.where(
            col("forecast_date").between(start_date, end_date)
        )
        joined_df = forecasts_df.join(
            broadcast_if_small(updates_df), ["district_id", "month_start"]
        )
        updated_errors_df = self._errors.commit(
            joined_df.withColumn("error", col("y") - col("prediction"))
        )
        key_cols = ["run_id", "month_start"]
        error = col("error")
        summary_df = (
            self._errors.read(needed=updated_errors_df.select(key_cols).distinct())
            .groupBy(key_cols)
            .agg(
                count(error).alias("n"),
                avg(error).alias("bias"),
                avg(F.abs(error)).alias("mae"),
            )
        )
        self._summary.commit(summary_df, deleted=col("n") == 0)
