"""Test model versioning: interrupted training, version switching, selection by error and scoring other districts."""

import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import avg

from panelcast import cli
from panelcast.models.store import ModelStore, TrainingConfig
from panelcast.models.versions import VersionedDirectory
from panelcast.plans.stages import Workspace
from tests import made_up_tables
from tests.helpers import SMALL_BOOSTING, collect_sorted_tuples
from tests.made_up_tables import months, make_report_row

BOOSTED_ONLY = TrainingConfig(
    ("boosted",), boosting=SMALL_BOOSTING, learning_curves=False
)


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, f"{tmp_path}/models")


def read_file_contents(directory: str) -> dict:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_cli_retrains_rolls_back_and_applies_models(spark, tmp_path, capsys):
    reports = [
        make_report_row(n, day, 1, 10 if day.year < 2016 else 50)
        for n, day in enumerate(months(2010, 150))
    ]
    data_dir = made_up_tables.write({"debt_reports": reports}, tmp_path)
    out_dir = f"{tmp_path}/out"

    def run_and_get_mean_prediction(*options: str) -> float:
        cli.main(
            [
                out_dir,
                "--trees",
                "2",
                "--iterations",
                "60",
                "--years",
                "2025",
                "2025",
                *options,
            ]
        )
        return (
            Workspace(spark, out_dir)
            .monthly_forecast()
            .agg(avg("prediction"))
            .first()[0]
        )

    mean_predictions = [
        run_and_get_mean_prediction("--tables", data_dir),
        run_and_get_mean_prediction("--retrain"),
        run_and_get_mean_prediction("--use-version", "1"),
    ]
    assert mean_predictions == pytest.approx([10, 50, 10], abs=2)
    capsys.readouterr()
    cli.main(
        [
            f"{tmp_path}/other",
            "--tables",
            data_dir,
            "--apply-models",
            f"{out_dir}/models",
            "--years",
            "2025",
            "2025",
        ]
    )
    assert "is_best" in capsys.readouterr().out
