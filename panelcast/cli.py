"""Command-line interface for the forecasting pipeline."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from panelcast.models.boosting import BoostingParams
from panelcast.models.store import ModelStore, TrainingConfig
from panelcast.models.trees import ForestParams
from panelcast.plans.districts import SourceTables
from panelcast.plans.handover import adopt
from panelcast.plans.ingestion import sources_from_folders
from panelcast.plans.operation import apply_saved_models, retrain_and_promote
from panelcast.plans.runs import (
    STAGES,
    MissingInputError,
    PipelineRun,
    build_stage_report,
)
from panelcast.plans.stages import BEST_MODEL_ALIAS, PipelineConfig, Workspace
from panelcast.session import build_session
from panelcast.sources.csv_tables import read_csv
from panelcast.spec import MODEL_NAMES, ForecastPeriod


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        _run_command(args).show()
    except (MissingInputError, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_command(args: argparse.Namespace) -> DataFrame:
    """Run the requested command and return the DataFrame to display."""
    forest = ForestParams(n_trees=args.trees)
    boosting = BoostingParams(
        n_iterations=args.iterations, min_leaf_rows=args.leaf_rows
    )
    training = TrainingConfig(
        forest=forest, boosting=boosting, partitions=args.partitions
    )
    config = PipelineConfig(
        training=training,
        forecast_model=args.model,
        period=ForecastPeriod.of_years(*args.years),
    )
    workspace = Workspace(build_session(), args.workspace.rstrip("/"), config)
    if args.apply_models:
        return _apply_models(args, workspace)
    run = _open_run(args, workspace)
    if args.featured and (
        args.stage == "features" or "features" not in run.completed()
    ):
        run.supply_features(adopt(read_csv(workspace.spark, args.featured)))
    if args.retrain:
        retrain_and_promote(run)
        run.start("forecast")
    elif args.use_version:
        run.use_version(args.model, args.use_version)
        run.start("forecast")
    elif args.stage is None:
        run.resume()
    elif not (args.featured and args.stage == "features"):
        run.start(args.stage)
    return build_stage_report(run)


def _apply_models(args: argparse.Namespace, workspace: Workspace) -> DataFrame:
    spark = workspace.spark
    output_dir = f"{workspace.root}/applied"
    if args.tables:
        sources = SourceTables.from_tables(spark, args.tables)
    elif args.exports:
        sources = sources_from_folders(spark, *args.exports, output_dir)
    else:
        raise MissingInputError("--apply-models needs --tables or --exports")
    apply_saved_models(
        ModelStore(spark, args.apply_models.rstrip("/")),
        sources,
        output_dir,
        workspace.settings.period,
    )
    return read_csv(spark, f"{output_dir}/metrics")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast",
        description="Forecast monthly sale requests per district. Runs the stages that are not yet complete.",
    )
    parser.add_argument(
        "workspace", help="folder for all stored tables, models and reports"
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--tables",
        metavar="DIR",
        help="folder with debt_reports.parquet and vacancy_counts.parquet",
    )
    source_group.add_argument(
        "--exports",
        nargs=2,
        metavar=("MONTHLY", "VACANCY"),
        help="semicolon exports, each a file or a folder",
    )
    source_group.add_argument(
        "--featured",
        metavar="CSV",
        help="a ready featured table, in place of the first two stages",
    )
    action_group = parser.add_mutually_exclusive_group()
    action_group.add_argument(
        "--stage", choices=STAGES, help="run only this stage, even if it is complete"
    )
    action_group.add_argument(
        "--retrain",
        action="store_true",
        help="refit the boosted model with the validation years; switch if better",
    )
    action_group.add_argument(
        "--use-version",
        type=int,
        metavar="N",
        help="switch --model to this version and forecast",
    )
    action_group.add_argument(
        "--apply-models",
        metavar="DIR",
        help="evaluate and forecast with the tree models saved there",
    )
    parser.add_argument(
        "--model",
        choices=(*MODEL_NAMES, BEST_MODEL_ALIAS),
        default=PipelineConfig.forecast_model,
        help="model to forecast with",
    )
    years = PipelineConfig.period.years
    parser.add_argument(
        "--years",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        default=(years[0], years[-1]),
        help="years to forecast",
    )
    parser.add_argument(
        "--trees", type=int, default=ForestParams.n_trees, help="size of the forest"
    )
    parser.add_argument(
        "--iterations",
        type=int,
        default=BoostingParams.n_iterations,
        help="number of boosted trees",
    )
    parser.add_argument(
        "--leaf-rows",
        type=int,
        default=BoostingParams.min_leaf_rows,
        help="fewest rows in a boosted leaf",
    )
    parser.add_argument(
        "--partitions",
        type=int,
        default=TrainingConfig.partitions,
        help="tasks that train the forest of a small panel",
    )
    return parser


def _open_run(args: argparse.Namespace, workspace: Workspace) -> PipelineRun:
    if args.tables:
        return PipelineRun.on_tables(
            workspace.spark, args.tables, workspace.root, workspace.settings
        )
    if args.exports:
        load_sources = partial(
            sources_from_folders, workspace.spark, *args.exports, workspace.root
        )
        return PipelineRun(workspace, load_sources, f"exports {args.exports}")
    return PipelineRun(
        workspace, source_name=args.featured and f"featured table {args.featured}"
    )
