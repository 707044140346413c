"""Test the five pipeline stages and the jobs built on them, using small ensembles and the sample tables."""

import csv
import datetime as dt
import math
from dataclasses import replace
from pathlib import Path

import pytest

from panelcast import cli
from panelcast.plans import runs
from panelcast.plans.runs import STAGES, MissingInputError, PipelineRun
from panelcast.plans.stages import Workspace
from tests.helpers import SMALL_MODELS, collect_sorted_tuples
from tests.made_up_tables import BOM, MONTHLY_HEADER, VACANCY_HEADER, months


@pytest.fixture(scope="module")
def workspace(spark, sample_dir, tmp_path_factory) -> Workspace:
    return PipelineRun.on_tables(
        spark, sample_dir, str(tmp_path_factory.mktemp("run")), SMALL_MODELS
    ).resume()


@pytest.fixture
def on_saved_models(spark, sample_dir, workspace):
    """Return a job runner that reuses the completed workspace to avoid retraining."""
    return lambda job, **options: job(
        spark, sample_dir, workspace.root, SMALL_MODELS, **options
    )


def get_modification_times(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_run_writes_all_reports(workspace):
    root = Path(workspace.root)
    (metrics_file,) = (root / "evaluation/metrics").glob("*.csv")
    assert metrics_file.read_text().startswith(
        "model,split,n,mae,rmse,mape,r2,is_best\n"
    )
    expected_headers = {
        "evaluation/metrics_matrix": ["model", "metric", "validation", "test"],
        "evaluation/validation_against_test": [
            "model",
            "mae_val",
            "mae_test",
            "max_mae",
        ],
        "evaluation/learning_curves": [
            "model",
            "step",
            "final_step",
            "series",
            "mae",
            "final_mae",
        ],
        "forecast/monthly": ["district_id", "date", "year", "month", "prediction"],
        "forecast/year_totals": ["model", "year", "total", "n_entities", "yoy_pct"],
        "forecast/year_matrix": ["model", "district_id", "2025", "2026"],
        "forecast/ranking": [
            "model",
            "district_id",
            "mean_prediction",
            "position",
            "share_pct",
        ],
        "forecast/statistics": ["model", "n", "mean", "median", "min", "max", "cv_pct"],
        "forecast/sample": ["model", "district_id", "date", "point_no", "prediction"],
    }
    for table, header in expected_headers.items():
        files = [
            list(csv.reader(path.read_text().splitlines()))
            for path in (root / table).glob("*.csv")
        ]
        assert all(lines[0] == header for lines in files) and any(
            lines[1:] for lines in files
        ), table


def test_resume_after_failure_skips_completed_stages(
    spark, sample_dir, tmp_path, monkeypatch
):
    config = replace(SMALL_MODELS.training_only("arima"), forecast_model="arima")
    original_train = Workspace.train

    def train_then_fail(workspace):
        original_train(workspace)
        raise ConnectionError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Workspace, "train", train_then_fail)
        PipelineRun.on_tables(spark, sample_dir, str(tmp_path), config).resume()
    mtimes_before = get_modification_times(tmp_path / "features")
    second_attempt = PipelineRun(Workspace(spark, str(tmp_path), config))
    with pytest.raises(MissingInputError, match=r"'evaluate' needs \['train'\]"):
        second_attempt.start("evaluate")

    second_attempt.resume()
    assert second_attempt.completed() == dict(zip(STAGES, [1, 1, 2, 2, 2]))
    assert get_modification_times(tmp_path / "features") == mtimes_before
    assert (
        "train"
        not in PipelineRun(Workspace(spark, str(tmp_path), SMALL_MODELS)).completed()
    )
    second_attempt.start("features")
    assert second_attempt.completed() == {"preprocess": 1, "features": 2}


def test_config_change_invalidates_affected_and_downstream_stages(workspace):
    def get_completed_stages(**overrides):
        return tuple(
            PipelineRun(
                replace(workspace, settings=replace(SMALL_MODELS, **overrides))
            ).completed()
        )

    assert (
        get_completed_stages(period=replace(SMALL_MODELS.period, months=3))
        == STAGES[:4]
    )
    assert (
        get_completed_stages(training=replace(SMALL_MODELS.training, partitions=3))
        == STAGES[:2]
    )
    assert (
        get_completed_stages(spec=replace(SMALL_MODELS.spec, lags=(1,))) == STAGES[:1]
    )


def test_resumed_run_matches_uninterrupted_run(spark, sample_dir, workspace):
    stage_report_df = runs.resume_stopped_run(spark, sample_dir, SMALL_MODELS)
    baseline_workspace = PipelineRun(workspace).resume()
    assert [
        row[1] for row in collect_sorted_tuples(stage_report_df, "stage_no", "attempt")
    ] == [1, 1, 2, 2, 2]
    assert collect_sorted_tuples(
        stage_report_df.drop("attempt")
    ) == collect_sorted_tuples(
        runs.build_stage_report(PipelineRun(baseline_workspace)).drop("attempt")
    )


def test_end_to_end_job_forecasts_from_archived_exports(spark, sample_dir, tmp_path):
    forecast = runs.end_to_end_job(
        spark, sample_dir, str(tmp_path), SMALL_MODELS
    ).toPandas()
    features = Workspace(spark, str(tmp_path)).features().rows.toPandas()
    assert len(forecast) == 24 * features.district_id.nunique()
    last_months = features.groupby("district_id").month_start.max()
    assert forecast.last_observed.equals(forecast.district_id.map(last_months))
    assert (
        0.5
        < forecast.prediction.mean()
        / features[features.month_start >= dt.date(2024, 1, 1)].y.mean()
        < 2
    )


def test_cli_runs_pipeline_from_csv_exports(spark, tmp_path, capsys):
    monthly_lines = [
        f"{day};{d};Aval;Tal;9;8;{10 * d + day.month};1"
        for d in (1, 2)
        for day in months(2012, 120)
    ]
    (tmp_path / "monthly counts.csv").write_text(
        "\r\n".join([BOM + MONTHLY_HEADER, *monthly_lines]), newline=""
    )
    (tmp_path / "vacancy.csv").write_text(
        f"{VACANCY_HEADER}\n2015;1;Aval;Tal;5;5;Pré;200;3;1.5\n"
    )
    out_dir = str(tmp_path / "out")
    export_paths = [str(tmp_path / "monthly counts.csv"), str(tmp_path / "vacancy.csv")]

    with pytest.raises(SystemExit):
        cli.main([out_dir, "--stage", "train"])
    assert "needs ['features']" in capsys.readouterr().err
    cli.main(
        [
            out_dir,
            "--exports",
            *export_paths,
            "--trees",
            "2",
            "--iterations",
            "2",
            "--years",
            "2022",
            "2022",
        ]
    )
    assert collect_sorted_tuples(
        Workspace(spark, out_dir).monthly_forecast(), "district_id", "date"
    ) == [(district, day) for district in (1, 2) for day in months(2022, 12)]
    assert not (tmp_path / "out/deliveries/monthly/rows/outcome=rejected").exists()
