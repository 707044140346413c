"""Tests for reading, training on and forecasting with features packed into a single array column."""

import datetime
import random
from dataclasses import replace

import pytest
from panelcast.plans import handover_panels
from panelcast.spec import ForecastPeriod
from tests import made_up_tables
from tests.helpers import SMALL_MODELS, collect_column, collect_sorted_tuples
from tests.made_up_tables import months


def test_models_receive_all_features_from_wide_handover_panels(spark, tmp_path):
    """Each file has 1,500 feature columns unique to it. Only the last feature overall predicts the target."""
    rng = random.Random(4)
    dates = months(2012, 60)
    panels = []
    targets = {district: [rng.choice([10, 90]) for _ in dates] for district in (1, 2)}
    for district, values in targets.items():
        feature_names = ",".join(f"lag_{district}_{n:04d}" for n in range(1500))
        lines = [
            f"{date},{district},{y},{'1,' * 1500}{y}.5"
            for date, y in zip(dates, values)
        ]
        header = f"date,district_id,requisitions_de_vente,{feature_names},rolling_mean"
        panels.append((district, "p.csv", "\n".join([header, *lines])))
    (tmp_path / "data").mkdir()
    data_dir = made_up_tables.write({"panel_files": panels}, tmp_path / "data")
    job_args = spark, data_dir, f"{tmp_path}/out", SMALL_MODELS

    predictions = handover_panels.handover_training_job(*job_args).collect()
    assert len(predictions) == 24 and {row.n_features for row in predictions} == {
        3001 + 6
    }
    assert all(
        (row.forest, row.boosted) == pytest.approx((row.y, row.y))
        for row in predictions
    )

    forecast = handover_panels.handover_forecast_job(*job_args).collect()
    assert len(forecast) == 48
    for row in forecast:
        last_target = targets[row.district_id][-1]
        assert row.extra_values == [0] * 3000 + [
            last_target + 0.5
        ] and row.prediction == pytest.approx(last_target)


def test_forecasts_panels_without_extra_features(spark, tmp_path):
    lines = [
        "date,district_id,requisitions_de_vente,month_sin",
        *(f"{date},1,7,0" for date in months(2012, 20)),
    ]
    (tmp_path / "data").mkdir()
    data_dir = made_up_tables.write(
        {"panel_files": [(1, "p.csv", "\n".join(lines))]}, tmp_path / "data"
    )
    settings = replace(SMALL_MODELS, period=ForecastPeriod(months=2))
    forecast_df = handover_panels.handover_forecast_job(
        spark, data_dir, f"{tmp_path}/out", settings
    )
    assert (
        collect_sorted_tuples(forecast_df, "extra_values", "prediction")
        == [([], 7)] * 2
    )
