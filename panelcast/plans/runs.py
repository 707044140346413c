"""Run the pipeline stages in order, track their completion, and resume interrupted runs."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.cluster import concurrently, local_frame
from panelcast.models.feature_table import FeatureTable
from panelcast.plans.districts import SourceTables
from panelcast.plans.ingestion import sources_from_archive
from panelcast.plans.stages import BEST_MODEL_ALIAS, PipelineConfig, Workspace
from panelcast.sources import storage
from panelcast.spec import ARIMA

log = logging.getLogger(__name__)

STAGE_DEPENDENCIES = {
    "preprocess": (),
    "features": ("preprocess",),
    "train": ("features",),
    "evaluate": ("features", "train"),
    "forecast": ("features", "train"),
}
STAGES = tuple(STAGE_DEPENDENCIES)
STARTED, FINISHED = "started", "finished"


class MissingInputError(RuntimeError):
    """Raised when a stage is started without its raw sources or with an incomplete upstream stage."""


class _JournalEntry(NamedTuple):
    """A journal record. `source` and `recipe` are hashes of the output's source name and configuration."""

    attempt: int
    stage: str
    output: str
    event: str
    source: str
    recipe: str


class PipelineRun:
    """A single attempt to run the pipeline stages in a workspace.

    Each stage's start and finish are recorded as marker files in `<workspace>/journal`. A finished stage stays
    complete until it or an earlier stage is restarted, and only for runs with the same source and the same settings
    up to that stage. This prevents downstream stages from reading partial, stale or incompatible output.
    """

    def __init__(
        self,
        workspace: Workspace,
        load_sources: Callable[[], SourceTables] | None = None,
        source_name: str | None = None,
    ) -> None:
        """Initialise the run. `load_sources` loads the raw data and is called only if the first stage has to run.

        `source_name` identifies the data's location. If omitted, the workspace's most recent source is assumed.
        """
        self.workspace = workspace
        self._sources = load_sources
        self._journal = f"{workspace.root}/journal"
        entries = self._entries()
        self.attempt = 1 + max((entry.attempt for entry in entries), default=0)
        self._source = (
            entries[-1].source
            if entries and source_name is None
            else _digest(source_name)
        )

    @classmethod
    def on_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        settings: PipelineConfig,
    ) -> PipelineRun:
        workspace = Workspace(
            spark, storage.resolve_output_dir(spark, out_dir), settings
        )
        return cls(
            workspace,
            partial(SourceTables.from_tables, spark, data_dir),
            f"tables in {data_dir.rstrip('/')}",
        )

    def completed(self) -> dict[str, int]:
        """Map each completed stage to the attempt that wrote its output."""
        finished: dict[tuple[str, str], _JournalEntry] = {}
        for entry in self._entries():
            if entry.event == FINISHED:
                finished[entry.stage, entry.output] = entry
            else:
                downstream = STAGES[STAGES.index(entry.stage) + 1 :]
                finished = {
                    key: previous
                    for key, previous in finished.items()
                    if previous.stage not in downstream
                }
                finished.pop((entry.stage, entry.output), None)
        source_entries = {
            key: entry
            for key, entry in finished.items()
            if entry.source == self._source
        }
        attempts = {}
        for stage in STAGES:
            entries = [
                source_entries.get((stage, output)) for output in self._outputs(stage)
            ]
            if any(
                entry and entry.recipe != self._recipe(stage, entry.output)
                for entry in entries
            ):
                break
            if all(entries):
                attempts[stage] = max(entry.attempt for entry in entries)
        return attempts

    def start(self, stage: str) -> Workspace:
        """Run a single stage, overwriting its previous output."""
        missing = [name for name in self._inputs(stage) if name not in self.completed()]
        if missing:
            context = (
                f"in {self.workspace.root}, from this source and with these settings"
            )
            raise MissingInputError(
                f"stage {stage!r} needs {missing} to be complete {context}"
            )
        if stage == "preprocess" and self._sources is None:
            raise MissingInputError("stage 'preprocess' needs the raw sources")
        actions = {
            "preprocess": lambda: self.workspace.preprocess(self._sources()),
            "features": self.workspace.build_features,
            "train": self.workspace.train,
            "evaluate": self.workspace.evaluate,
            "forecast": self.workspace.forecast,
        }
        self.record(stage, STARTED)
        actions[stage]()
        self.record(stage, FINISHED)
        return self.workspace

    def redo(self, stage: str) -> Workspace:
        """Run any incomplete dependencies, then rerun the stage. A failure aborts the remaining stages."""
        for dependency in self._inputs(stage):
            self.ensure(dependency)
        return self.start(stage)

    def ensure(self, stage: str) -> Workspace:
        """Like `redo`, but skip the stage if it is already complete."""
        return self.workspace if stage in self.completed() else self.redo(stage)

    def resume(self) -> Workspace:
        """Run all remaining incomplete stages."""
        if "evaluate" not in (*self.completed(), *self._inputs("forecast")):
            self._evaluate_and_forecast()
        self.ensure("evaluate")
        return self.ensure("forecast")

    def supply_features(self, table: FeatureTable) -> None:
        """Save a precomputed feature table and mark the feature stage complete."""
        self.record("features", STARTED)
        self.workspace.store_features(table)
        self.record("features", FINISHED)

    def use_version(self, model: str, version: int) -> None:
        """Activate another saved version of a model, for example to roll back after retraining."""
        self.workspace.models().versions(model).use(version)
        self.outdate_results()

    def outdate_results(self) -> None:
        """Invalidate the stored evaluation and forecast after the active model has changed."""
        self.record("evaluate", STARTED)

    def record(self, stage: str, event: str) -> None:
        log.info("Attempt %d %s stage %r", self.attempt, event, stage)
        for seq_no, output in enumerate(
            self._outputs(stage), start=len(self._entries())
        ):
            name = f"{seq_no:06d}-{self.attempt}-{stage}-{output}-{event}-{self._source}-{self._recipe(stage, output)}"
            storage.create_marker(self.workspace.spark, f"{self._journal}/{name}")

    def _evaluate_and_forecast(self) -> None:
        """Run the last two stages concurrently. The forecast must not depend on the evaluation.

        Forecasting is mostly query planning and short jobs, which leaves cores free for the evaluation. The forecast
        is marked complete only if the evaluation also succeeds.
        """

        def evaluate() -> None:
            self.workspace.evaluate()
            self.record("evaluate", FINISHED)

        for dependency in self._inputs("evaluate"):
            self.ensure(dependency)
        self.record("evaluate", STARTED)
        self.record("forecast", STARTED)
        concurrently(self.workspace.spark, [evaluate, self.workspace.forecast])
        self.record("forecast", FINISHED)

    def _recipe(self, stage: str, output: str) -> str:
        """Hash the settings that, together with a stage's inputs, determine the given output."""
        settings = self.workspace.settings
        if stage == "train":
            return _digest(settings.training.recipe(output))
        settings_by_stage = {
            "features": settings.spec,
            "evaluate": settings.training.models,
            "forecast": (settings.forecast_model, settings.period),
        }
        return _digest(settings_by_stage.get(stage))

    def _outputs(self, stage: str) -> tuple[str, ...]:
        """Return a stage's output names. Models are tracked individually, as a run may train or use only a subset."""
        return (
            self.workspace.settings.training.models if stage == "train" else ("tables",)
        )

    def _inputs(self, stage: str) -> tuple[str, ...]:
        if stage not in STAGE_DEPENDENCIES:
            raise ValueError(f"unknown stage {stage!r}; choose from {STAGES}")
        uses_best_model = (
            stage == "forecast"
            and self.workspace.settings.forecast_model == BEST_MODEL_ALIAS
        )
        return (
            (*STAGE_DEPENDENCIES[stage], "evaluate")
            if uses_best_model
            else STAGE_DEPENDENCIES[stage]
        )

    def _entries(self) -> list[_JournalEntry]:
        parts = [
            name.split("-")
            for name in storage.list_names(self.workspace.spark, self._journal)
        ]
        return [_JournalEntry(int(attempt), *rest) for _, attempt, *rest in parts]


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:12]


def end_to_end_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Run all five stages on the raw export files and return the monthly forecast."""
    workspace = Workspace(spark, storage.resolve_output_dir(spark, out_dir), settings)
    run = PipelineRun(
        workspace,
        partial(sources_from_archive, spark, data_dir, workspace.root),
        f"archive in {data_dir}",
    )
    for stage in STAGES:
        run.start(stage)
    last_months = (
        workspace.features()
        .rows.groupBy("district_id")
        .agg(F.max("month_start").alias("last_observed"))
    )
    return (
        workspace.monthly_forecast()
        .join(last_months, "district_id")
        .select("district_id", "date", "year", "month", "last_observed", "prediction")
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, settings: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """Simulate failure recovery in a new workspace: interrupt a run during training, then resume it."""
    interrupted_run = PipelineRun.on_tables(spark, data_dir, None, settings)
    interrupted_run.ensure("features")
    # Simulate a killed process: the stage starts, saves one of the three models and never finishes.
    interrupted_run.record("train", STARTED)
    replace(interrupted_run.workspace, settings=settings.training_only(ARIMA)).train()

    resumed_run = PipelineRun.on_tables(
        spark, data_dir, interrupted_run.workspace.root, settings
    )
    resumed_run.resume()
    return build_stage_report(resumed_run)


def build_stage_report(run: PipelineRun) -> DataFrame:
    """Return one row per completed stage, with the attempt that wrote its output and its row or model count."""
    workspace = run.workspace
    counters = {
        "preprocess": lambda: workspace.processed().count(),
        "features": lambda: workspace.features().rows.count(),
        "train": lambda: len(workspace.models().names()),
        "evaluate": lambda: workspace.metrics().count(),
        "forecast": lambda: workspace.monthly_forecast().count(),
    }
    rows = [
        (STAGES.index(stage) + 1, stage, attempt, counters[stage]())
        for stage, attempt in run.completed().items()
    ]
    return local_frame(
        workspace.spark,
        rows,
        "stage_no int, stage string, attempt int, n_stored bigint",
    )
