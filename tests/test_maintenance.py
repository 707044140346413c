"""Test incremental table updates: rows written, failure recovery and idempotency."""

import pytest
from pyspark.sql.functions import year
from panelcast.plans import archive, districts, maintenance
from tests import made_up_tables
from tests.helpers import collect_sorted_tuples
from tests.made_up_tables import make_vacancy_row, months, make_report_row

SCHEMA = "value string, key int"


def test_single_month_upsert_rewrites_only_affected_year(spark, tmp_path_factory):
    def make_batch(dates):
        reports = [
            make_report_row(100 * day.toordinal() + n, day, n, 5)
            for day in dates
            for n in range(30)
        ]
        data_dir = made_up_tables.write(
            {"debt_reports": reports}, tmp_path_factory.mktemp("load")
        )
        return districts.read_reports(spark, data_dir)

    store = maintenance.PanelStore(spark, str(tmp_path_factory.mktemp("panel")))
    store.merge(make_batch(months(2020, 40)), 1)
    files_before = set(store.table.read().inputFiles())
    store.merge(make_batch(months(2023, 1, 5)), 2)
    written_df = spark.read.parquet(
        *set(store.table.read().inputFiles()) - files_before
    )
    assert collect_sorted_tuples(written_df.groupBy(year("month_start")).count()) == [
        (2023, 5 * 30)
    ]
    assert store.table.read().count() == 41 * 30


def test_panel_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    expected = collect_sorted_tuples(
        maintenance.upsert_monthly_panel(spark, awkward_dir, str(tmp_path))
    )
    store = maintenance.PanelStore(spark, f"{tmp_path}/monthly_panel")
    store.merge(
        districts.split_into_loads(districts.read_reports(spark, awkward_dir))[0],
        load=4,
    )
    assert collect_sorted_tuples(store.table.read()) == expected
    rejected_df = spark.read.parquet(f"{tmp_path}/monthly_panel/rejected")
    assert set(collect_sorted_tuples(rejected_df, "verdict")) == {
        ("bad_period",),
        ("no_key",),
    }


def test_forecast_merge_handles_out_of_order_and_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    forecasts_df = archive.read_valid_forecasts(spark, awkward_dir).join(
        archive.read_runs(spark, awkward_dir), "run_id"
    )
    full_load_store, incremental_store = [
        maintenance.PublishedForecasts(spark, f"{tmp_path}/{name}")
        for name in ("a", "b")
    ]
    full_load_store.merge(forecasts_df)
    for batch_filter in ("run_id >= 4", "district_id < 3", "run_id < 5"):
        incremental_store.merge(forecasts_df.where(batch_filter))
    assert collect_sorted_tuples(incremental_store.read()) == collect_sorted_tuples(
        full_load_store.read()
    )


def test_incremental_refresh_writes_only_affected_rows(spark, tmp_path_factory):
    store = maintenance.FeatureStore(spark, str(tmp_path_factory.mktemp("store")))
    ingested_tables = {}

    def make_sources(tables: dict) -> districts.SourceTables:
        return districts.SourceTables.from_tables(
            spark, made_up_tables.write(tables, tmp_path_factory.mktemp("delivery"))
        )

    def ingest(**tables) -> list[tuple]:
        changes_df = store.refresh(make_sources(tables))
        for name, rows in tables.items():
            ingested_tables.setdefault(name, []).extend(rows)
        assert collect_sorted_tuples(store.read()) == collect_sorted_tuples(
            make_sources(ingested_tables).features()
        )
        return [
            (district, day.month, change)
            for district, day, change in collect_sorted_tuples(changes_df)
        ]

    history = [
        make_report_row(100 * d + day.month, day, d, day.month)
        for d in (1, 2)
        for day in months(2020, 8)
    ]
    assert len(ingest(debt_reports=history)) == 6

    corrections = [
        make_report_row(900, "2020-01-01", 1, 50),
        make_report_row(901, "2020-09-01", 1, 9),
        make_report_row(1, "2020-02-01", 2, 77),
    ]
    assert ingest(debt_reports=corrections) == [(1, 6, "updated"), (1, 9, "inserted")]
    assert ingest(debt_reports=corrections) == []

    # Setting May to null drops district 2's August row, which uses May as its lag-3 value.
    counts = [make_vacancy_row(1, 2020, 2, 1, 100, 2)]
    null_correction = [make_report_row(902, "2020-05-01", 2, None)]
    assert ingest(vacancy_counts=counts, debt_reports=null_correction) == [
        (2, 6, "updated"),
        (2, 7, "updated"),
    ]
    assert (
        len(ingest(debt_reports=[make_report_row(903, "1990-01-01", 3, 1)]))
        == store.read().count()
        == 6
    )
