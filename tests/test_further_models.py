"""Test jobs that train on alternative features or serve a saved model against a reference prediction loop."""

import math
import statistics

import pytest
from pyspark.ml.linalg import Vectors

from panelcast.models.store import ModelStore
from panelcast.plans import handover_panels
from panelcast.streaming import backfill
from tests import made_up_tables
from tests.helpers import SMALL_MODELS, collect_sorted_tuples
from tests.made_up_tables import make_vacancy_row, months, make_report_row

MONTH_STARTS = months(2012, 60)
SERIES = {
    district: [20 * district + n * n % 17 for n in range(len(MONTH_STARTS))]
    for district in (1, 2)
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    reports = [
        make_report_row(100 * district + n, day, district, y, received_year=day.year)
        for district, values in SERIES.items()
        for n, (day, y) in enumerate(zip(MONTH_STARTS, values))
    ]
    district_1_lines = [
        f"{day},1,{y},9,{y + 1}.5,0" for day, y in zip(MONTH_STARTS, SERIES[1])
    ]
    district_2_lines = [
        f"{MONTH_STARTS[n]},2,{y},1.5,{'test' if n in (9, 59) else 'train'}"
        for n, y in enumerate(SERIES[2])
    ]
    panels = [
        ["date,district_id,requisitions_de_vente", "2016-12-01,1,999"],
        [
            "date,district_id,requisitions_de_vente,lag_3,rolling.mean,requisitions_de_vente_lag_1",
            *district_1_lines,
        ],
        [
            "Date,district_id,réquisitions_de_vente,taux_de_logements_vacants_en_%,split",
            *district_2_lines,
        ],
    ]
    tables = {
        "debt_reports": [
            *reports,
            make_report_row(5, MONTH_STARTS[-1], 1, 999, received_year=2022),
        ],
        "vacancy_counts": [make_vacancy_row(1, 2016, 1, 1, 100, 2)],
        "panel_files": [
            (n, "p.csv", "\n".join(lines)) for n, lines in enumerate(panels)
        ],
        "forecast_requests": [
            (1, 1, 2026, 2027, "YS"),
            (2, 9, 2025, 2025, "YS"),
            (3, 2, 2031, 2031, "QS"),
        ],
    }
    return made_up_tables.write(tables, tmp_path_factory.mktemp("series"))


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("workspaces"))


def compute_recursive_forecast(
    spark,
    workspace_dir,
    history,
    covariates,
    forecast_dates,
    lags=(3, 4, 5),
    include_seasons=False,
):
    """Forecast recursively with the saved boosted model, returning (date, *lag values, prediction) for each date."""
    ensemble = ModelStore(spark, f"{workspace_dir}/models").load("boosted").ensemble
    values = list(history)
    rows = []
    for day in forecast_dates:
        lag_values = [values[-lag] for lag in lags]
        angle = 2 * math.pi * day.month / 12
        season_flags = [
            day.month % 12 // 3 == season for season in range(4 * include_seasons)
        ]
        features = [
            *covariates,
            *lag_values,
            math.sin(angle),
            math.cos(angle),
            day.year - 2012,
            *season_flags,
        ]
        values.append(ensemble.predict(Vectors.dense(features)))
        rows.append((day, *lag_values, values[-1]))
    return rows


def test_handover_jobs_preserve_split_labels_and_features(spark, data_dir, out_dir):
    scored_df = handover_panels.handover_training_job(
        spark, data_dir, out_dir, SMALL_MODELS
    )
    rows = scored_df.orderBy("district_id", "month_start").collect()
    held_out = [
        *((1, n, "validation") for n in range(48, 60)),
        (2, 9, "test"),
        (2, 59, "test"),
    ]
    assert [row[:9] for row in rows] == [
        (
            district,
            MONTH_STARTS[n],
            split,
            *(SERIES[district][n - lag] for lag in (0, 3, 4, 5)),
            43 + 53,
            9,
        )
        for district, n, split in held_out
    ]
    assert rows[-2].arima == (SERIES[2][9] + SERIES[2][59]) / 2 != rows[-1].arima

    forecast = collect_sorted_tuples(
        handover_panels.handover_forecast_job(spark, data_dir, out_dir, SMALL_MODELS)
    )
    covariates = {1: [0, SERIES[1][-1] + 1.5, 0], 2: [0, 0, 1.5]}
    forecast_dates = months(2025, 24)
    assert forecast == [
        (district, day, MONTH_STARTS[-1], *lags, values, prediction)
        for district, values in covariates.items()
        for day, *lags, prediction in compute_recursive_forecast(
            spark, f"{out_dir}/handover", SERIES[district], values, forecast_dates
        )
    ]


def test_handover_jobs_return_no_rows_for_empty_input(spark, empty_dir, tmp_path):
    for job in (
        handover_panels.handover_training_job,
        handover_panels.handover_forecast_job,
    ):
        assert job(spark, empty_dir, str(tmp_path)).collect() == []


def test_streaming_forecast_uses_latest_reports(spark, data_dir, out_dir):
    forecast = collect_sorted_tuples(
        backfill.stream_current_forecast(spark, data_dir, out_dir, SMALL_MODELS)
    )
    assert forecast == [
        (district, day.month, day, 100 * district + 59, rate, *values)
        for district, rate in ((1, 2), (2, 0))
        for day, *values in compute_recursive_forecast(
            spark, out_dir, SERIES[district], [rate], months(2017, 6)
        )
    ]
