"""Test the execution order of a resumed run's final stages and the state recorded when a stage fails."""

import threading

import pytest

from panelcast.plans.runs import STAGES, PipelineRun
from panelcast.plans.stages import BEST_MODEL_ALIAS, PipelineConfig, Workspace


@pytest.fixture
def run_with(spark, tmp_path, monkeypatch):
    """Return a factory for run attempts that share one workspace. Stages are no-ops unless overridden."""

    def make_run(
        config: PipelineConfig = PipelineConfig(), **stage_overrides
    ) -> PipelineRun:
        for name in ("preprocess", "build_features", "train", "evaluate", "forecast"):
            monkeypatch.setattr(
                Workspace, name, stage_overrides.get(name, lambda *_: None)
            )
        return PipelineRun(
            Workspace(spark, str(tmp_path), config), lambda: None, "nowhere"
        )

    return make_run


def raise_connection_error(_):
    raise ConnectionError("lost the cluster")


def test_evaluate_and_forecast_run_concurrently_and_only_once(run_with):
    barrier = threading.Barrier(2, timeout=30)
    run_with(
        evaluate=lambda _: barrier.wait(), forecast=lambda _: barrier.wait()
    ).resume()
    second_attempt = run_with(
        evaluate=raise_connection_error, forecast=raise_connection_error
    )
    second_attempt.resume()
    assert second_attempt.completed() == dict.fromkeys(STAGES, 1)


@pytest.mark.parametrize(
    ("stage", "attempts"),
    [("evaluate", [1, 1, 1, 2, 2]), ("forecast", [1, 1, 1, 1, 2])],
)
def test_resume_reruns_failed_and_downstream_stages(run_with, stage, attempts):
    with pytest.raises(ConnectionError):
        run_with(**{stage: raise_connection_error}).resume()
    second_attempt = run_with()
    second_attempt.resume()
    assert second_attempt.completed() == dict(zip(STAGES, attempts))


def test_best_model_forecast_waits_for_evaluation(run_with):
    forecast_calls = []
    run = run_with(
        PipelineConfig(forecast_model=BEST_MODEL_ALIAS),
        evaluate=raise_connection_error,
        forecast=forecast_calls.append,
    )
    with pytest.raises(ConnectionError):
        run.resume()
    assert not forecast_calls
