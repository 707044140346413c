"""Update stored tables incrementally as loads arrive. Each merge is idempotent and commits only changed rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    lit,
    size,
    struct,
    when,
)

from panelcast.cluster import broadcast_if_small, concurrently, materialize
from panelcast.functions.calendar import year_start
from panelcast.operators.audit import get_rejected_rows
from panelcast.operators.features import build_features, get_origin_year, assign_splits
from panelcast.operators.panel import join_yearly_covariates
from panelcast.operators.recursion import origin_year
from panelcast.plans import districts
from panelcast.plans.archive import read_runs, read_valid_forecasts
from panelcast.plans.districts import COUNTS, DISTRICTS, STOCK, VACANT, SourceTables
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.storage import resolve_output_dir, overwrite_table

MONTH_KEYS = ("district_id", "month_start")
_MONTH_SCHEMA = "district_id bigint, month_start date"


class PanelStore:
    """Stores the latest report per district and month, with the loads that inserted and last updated each row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        count_fields = ", ".join(f"{name} bigint" for name in COUNTS)
        schema = f"{_MONTH_SCHEMA}, report_id bigint, {count_fields}, first_load int, last_load int"
        self.table = KeyedTable(
            spark, path, schema, MONTH_KEYS, "month_start", by_year=True
        )

    def merge(self, reports: DataFrame, load: int) -> None:
        """Upsert reports by district and month, keeping the highest `report_id`. Invalid rows are quarantined."""
        rejected_rows = get_rejected_rows(
            reports, districts.report_date(), ["district_id"]
        )
        tasks = [
            partial(
                materialize,
                districts.build_monthly_panel(reports, ["report_id", *COUNTS]),
            ),
            partial(
                overwrite_table,
                rejected_rows,
                f"{self.table.path}/rejected/load={load}",
            ),
        ]
        panel, _ = concurrently(reports.sparkSession, tasks)
        load_columns = {
            "first_load": coalesce("stored.first_load", lit(load)),
            "last_load": lit(load),
        }
        self.table.commit(
            self.table.superseding(panel, "report_id").withColumns(load_columns)
        )


class PublishedForecasts:
    """Stores the latest forecast per model type, district and month."""

    _KEYS = ("model_type", "district_id", "forecast_date")
    _SCHEMA = (
        "model_type string, district_id bigint, forecast_date date, "
        "newest struct<issued_at: timestamp_ntz, run_id: bigint, prediction: double>, run_ids array<bigint>"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, self._SCHEMA, self._KEYS, "forecast_date", by_year=True
        )

    def merge(self, forecasts: DataFrame) -> None:
        """Upsert valid forecasts, which must include their run's `model_type` and `issued_at`.

        Each row stores the latest forecast and a set of run IDs, so merges are idempotent and order-independent.
        """
        incoming = forecasts.groupBy(*self._KEYS).agg(
            F.max(struct("issued_at", "run_id", "prediction")).alias("newest"),
            collect_set("run_id").alias("run_ids"),
        )
        # A load covers every district but only a few months, so prune the stored rows by month.
        stored = self._table.read(
            needed=materialize(forecasts.select("forecast_date").distinct())
        )
        stored = stored.withColumnsRenamed(
            {"newest": "stored_newest", "run_ids": "stored_run_ids"}
        )
        stored_run_ids = coalesce("stored_run_ids", array())
        self._table.commit(
            incoming.join(stored, list(self._KEYS), "left")
            .where(size(array_except("run_ids", stored_run_ids)) > 0)
            .withColumns(
                {
                    "newest": greatest("newest", "stored_newest"),
                    "run_ids": array_union("run_ids", stored_run_ids),
                }
            )
        )

    def read(self) -> DataFrame:
        n_versions = size("run_ids").cast("bigint").alias("n_versions")
        return self._table.read().select(
            *self._KEYS, "newest.run_id", "newest.prediction", n_versions
        )


class FeatureStore:
    """Stores the feature table along with the latest reports and commune counts, to avoid rereading raw rows."""

    _COMMUNE_KEYS = ("district_id", "commune_id", "year")
    _COMMUNES = f"district_id bigint, commune_id bigint, year int, record_id bigint, {STOCK} bigint, {VACANT} bigint"
    _PANEL = f"{_MONTH_SCHEMA}, report_id bigint, y bigint"
    _FEATURES = (
        f"{_MONTH_SCHEMA}, y bigint, vacancy_rate double, lag_3 double, lag_4 double, lag_5 double, "
        "month_sin double, month_cos double, year_trend int, quarter date, split string, change string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        year_partitioned_table = partial(KeyedTable, spark, by_year=True)
        self._panel = year_partitioned_table(
            f"{path}/panel", self._PANEL, MONTH_KEYS, "month_start"
        )
        self._communes = year_partitioned_table(
            f"{path}/communes", self._COMMUNES, self._COMMUNE_KEYS, "year"
        )
        self._features = year_partitioned_table(
            f"{path}/features", self._FEATURES, MONTH_KEYS, "month_start"
        )

    def read(self) -> DataFrame:
        return self._features.read().drop("change")

    def refresh(self, batch: SourceTables) -> DataFrame:
        """Apply a batch of raw rows and return the upserted keys, with `change` set to inserted or updated.

        Features never depend on later months, so each district is recomputed from its earliest affected month.
        A full rebuild is only needed when the origin year changes, since that shifts every `year_trend`.
        """
        affected_keys = self._merge_sources(batch)
        origin = get_origin_year(self._panel.read(), "month_start").first()[0]
        stored_origin = self.read().select(origin_year(DISTRICTS)).first()
        if stored_origin is None or stored_origin[0] != origin:
            return self._apply_differences(
                _features(self._panel.read(), self._communes.read(), origin),
                self.read(),
            )

        refresh_scope = materialize(
            affected_keys.groupBy("district_id").agg(
                F.min("month_start").alias("since")
            )
        )
        start_months = broadcast_if_small(refresh_scope)
        affected_districts = refresh_scope.select("district_id")
        panel, stored = [
            table.read(affected_districts).join(start_months, "district_id")
            for table in (self._panel, self._features)
        ]
        recomputed = _features(panel, self._communes.read(affected_districts), origin)
        in_scope = col("month_start") >= col("since")
        return self._apply_differences(
            recomputed.where(in_scope), stored.where(in_scope)
        )

    def _merge_sources(self, batch: SourceTables) -> DataFrame:
        """Upsert the batch's newer reports and commune counts, and return the affected district-month keys.

        Unchanged months in the batch are included, so that a retry completes an interrupted refresh.
        """

        def upsert(
            table: KeyedTable, latest_rows: DataFrame, version_column: str
        ) -> DataFrame:
            latest_rows = materialize(latest_rows)
            table.commit(table.superseding(latest_rows, version_column))
            return latest_rows

        tasks = [
            partial(
                upsert,
                self._panel,
                districts.build_monthly_panel(batch.reports, ["report_id", "y"]),
                "report_id",
            ),
            partial(
                upsert,
                self._communes,
                districts.get_latest_commune_counts(batch.vacancies),
                "record_id",
            ),
        ]
        panel, commune_counts = concurrently(self._panel.spark, tasks)
        return panel.select(*MONTH_KEYS).union(
            commune_counts.select("district_id", year_start(col("year")))
        )

    def _apply_differences(self, recomputed: DataFrame, stored: DataFrame) -> DataFrame:
        compared_values = struct(
            "y", *DISTRICTS.covariates, *DISTRICTS.lag_columns, "year_trend"
        )
        new, old = col("new"), col("old")
        changes = (
            recomputed.withColumn("new", compared_values)
            .join(
                stored.select(*MONTH_KEYS, compared_values.alias("old")),
                list(MONTH_KEYS),
                "full",
            )
            .where(~new.eqNullSafe(old))
            .withColumn("change", when(old.isNull(), "inserted").otherwise("updated"))
        )
        return self._features.commit(changes, deleted=new.isNull()).select(
            *MONTH_KEYS, "change"
        )


def upsert_monthly_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the report history into the district-month table one load at a time, and return the table."""
    store = PanelStore(spark, f"{resolve_output_dir(spark, out_dir)}/monthly_panel")
    for load, reports in enumerate(
        districts.split_into_loads(districts.read_reports(spark, data_dir)), start=1
    ):
        store.merge(reports, load)
    return store.table.read()


def publish_current_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archived runs into the published table, one load per start year, and return the table."""
    published = PublishedForecasts(
        spark, f"{resolve_output_dir(spark, out_dir)}/published_forecasts"
    )
    forecasts = read_valid_forecasts(spark, data_dir)
    runs = read_runs(spark, data_dir)
    for _, run_ids in sorted(
        runs.groupBy("start_year").agg(collect_list("run_id")).collect()
    ):
        # Filter on literal run IDs so predicate pushdown can skip the row groups of other runs.
        published.merge(
            forecasts.where(col("run_id").isin(run_ids)).join(runs, "run_id")
        )
    return published.read()


def refresh_features_incrementally(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2025
) -> DataFrame:
    """Build features from rows received before `cutoff_year`, refresh with the rest, and label each row's change."""
    sources = SourceTables.from_tables(spark, data_dir)
    store = FeatureStore(spark, resolve_output_dir(spark))
    is_before_cutoff = districts.received_before(cutoff_year)
    store.refresh(
        SourceTables(
            sources.reports.where(is_before_cutoff),
            sources.vacancies.where(is_before_cutoff),
        )
    )
    changes = store.refresh(
        SourceTables(
            sources.reports.where(~is_before_cutoff),
            sources.vacancies.where(~is_before_cutoff),
        )
    )
    return (
        store.read()
        .join(changes, list(MONTH_KEYS), "left")
        .fillna({"change": "unchanged"})
    )


def _features(
    panel: DataFrame, commune_counts: DataFrame, origin: int | None
) -> DataFrame:
    panel_with_rates = join_yearly_covariates(
        panel, districts.aggregate_commune_counts(commune_counts), DISTRICTS
    )
    return assign_splits(build_features(panel_with_rates, DISTRICTS, origin), DISTRICTS)
