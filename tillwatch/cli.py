"""Command-line interface with one subcommand per job, so any scheduler can run the jobs as separate tasks."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.budgets import QUEUE_RATE
from tillwatch.models.growing import TreeSettings
from tillwatch.models.loading import Model, load_model
from tillwatch.models.registry import ModelRegistry
from tillwatch.models.trees import CURRENT, TreeModel
from tillwatch.operators.review import top_scores
from tillwatch.plans import (
    calibrate,
    daily,
    experiments,
    incremental,
    ingest,
    publish,
    report,
    score,
    train,
    verdicts,
)
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.plans.rollout import roll_out
from tillwatch.queries import catalogue
from tillwatch.schema import FEATURES, HOURLY, VELOCITY_KINDS
from tillwatch.session import build_session
from tillwatch.sources.csv_export import read_csv_lines
from tillwatch.sources.gold import read_gold
from tillwatch.sources.scratch import temporary_stages
from tillwatch.sources.silver import read_silver

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_BROWSE_COLUMNS = (
    "position",
    "txn_id",
    "step",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "score",
)


def _build_lakehouse(args: Namespace) -> Lakehouse:
    path_overrides = {
        field.name: getattr(args, field.name) for field in fields(Lakehouse)
    }
    return Lakehouse.under(
        args.root, **{name: path for name, path in path_overrides.items() if path}
    )


def _build_tree_settings(args: Namespace) -> TreeSettings:
    return TreeSettings(trees=args.trees, max_leaves=args.max_leaves)


def _resolve_model_path(spark: SparkSession, args: Namespace) -> str:
    return args.model or score.serving_model_path(spark, _build_lakehouse(args))


def _load_model_from_args(spark: SparkSession, args: Namespace) -> Model:
    return load_model(
        spark, _resolve_model_path(spark, args), args.model_name, args.calibration
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite bronze and silver from the CSV export."""
    lake = _build_lakehouse(args)
    if args.strict:
        ingest.load_checked_bronze(
            read_csv_lines(spark, args.csv), lake.bronze, f"{lake.quarantine}/lines"
        )
    else:
        ingest.load_bronze(spark, args.csv, lake.bronze)
    ingest.build_silver(spark, lake.bronze, lake.silver, args.silver_files)


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append the export's new files to bronze and silver, preserving existing data."""
    lake = _build_lakehouse(args)
    ingest.append_export(spark, args.csv, lake.bronze, lake.silver)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a model from the CSV export if given, otherwise from the silver table."""
    objective = train.Objective(tuple(args.features), args.target, args.velocity)
    if args.csv:
        return train.train_from_csv(
            spark,
            args.csv,
            _build_lakehouse(args),
            _build_tree_settings(args),
            args.cap,
            objective,
        )
    return train.train_from_silver(
        spark, _build_lakehouse(args), _build_tree_settings(args), args.cap, objective
    )


def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a challenger and promote it in the registry if it outperforms the active model."""
    lake = _build_lakehouse(args)
    registry = ModelRegistry(spark, lake.registry)
    if not registry.exists():
        registry.add(TreeModel.load(spark, lake.model), CURRENT)
    objective = train.Objective(velocity=registry.load(registry.active()).velocity)
    matrix = train.training_matrix(read_silver(spark, lake.silver), objective)
    return experiments.retrain_and_promote(matrix, registry, _build_tree_settings(args))


def _roll_out(spark: SparkSession, args: Namespace) -> DataFrame:
    """Promote a registered model, score all of silver with it and publish."""
    return roll_out(spark, _build_lakehouse(args), args.name)


def _calibrate(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a probability calibrator for use with --calibration in later scoring runs."""
    model = load_model(spark, _resolve_model_path(spark, args), args.model_name)
    calibrate.calibrate_model(
        spark, _build_lakehouse(args), model, args.out, args.method
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score all of silver with the serving model and overwrite gold."""
    score.score_to_gold(
        spark, _build_lakehouse(args), _load_model_from_args(spark, args)
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the published scores and summary tables from gold."""
    lake = _build_lakehouse(args)
    return publish.publish(
        spark, lake.gold, lake.published, args.threshold, args.database
    )


def _daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load, train, score and publish in a single run, then show each layer's control totals."""
    lake = _build_lakehouse(args)
    tasks = daily.daily_tasks(
        spark,
        args.csv,
        lake,
        None if args.keep_model else _build_tree_settings(args),
        args.threshold,
    )
    daily.run_tasks(spark, tasks, lake, args.resume)
    return daily.reconcile(spark, lake)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the model report: metrics, curves, the highest-scoring payments and an HTML page."""
    lake = _build_lakehouse(args)
    return report.write_report(spark, lake.gold, args.out or f"{lake.published}/report")


def _queue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the analyst review queue with the highest-scoring fraction of gold."""
    lake = _build_lakehouse(args)
    gold_df = read_gold(spark, lake.gold)
    silver_df = read_silver(spark, lake.silver)
    return publish.publish_review_queue(
        gold_df, f"{lake.published}/queue", args.rate, silver_df
    ).orderBy("position")


def _browse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the highest-scoring payments in gold."""
    return top_scores(read_gold(spark, _build_lakehouse(args).gold), args.show).select(
        *_BROWSE_COLUMNS
    )


def _score_day(spark: SparkSession, args: Namespace) -> None:
    """Add one day's payments to silver and score them into gold."""
    incremental.score_day(
        spark.read.parquet(args.payments),
        args.day,
        _build_lakehouse(args),
        _load_model_from_args(spark, args),
    )


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Merge late and corrected payments into silver and rescore all affected payments."""
    incremental.apply_corrections(
        spark.read.parquet(args.feed),
        _build_lakehouse(args),
        _load_model_from_args(spark, args),
    )


def _relabel(spark: SparkSession, args: Namespace) -> None:
    """Update the labels in gold from verdicts and chargebacks."""
    verdicts.merge_verdicts(spark.read.parquet(args.verdicts), _build_lakehouse(args))


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query against a directory of tables."""
    result_df = catalogue()[args.name](spark, args.tables)
    return result_df if args.out is None else result_df.write.parquet(args.out)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    session_opts, lake_opts, training_opts, model_opts, calibration_opts, alert_opts = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    session_opts.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    session_opts.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    lake_opts.add_argument(
        "root", help="folder that holds the layers, the model and the published tables"
    )
    for field in fields(Lakehouse):
        lake_opts.add_argument(
            f"--{field.name}",
            metavar="PATH",
            help=f"use this path instead of ROOT/{field.name}",
        )
    training_opts.add_argument(
        "--trees",
        type=int,
        default=TreeSettings.trees,
        help="most trees to grow before convergence",
    )
    training_opts.add_argument(
        "--max-leaves",
        type=int,
        default=TreeSettings.max_leaves,
        help="size limit of a tree",
    )
    model_opts.add_argument(
        "--model-name", default=CURRENT, help="which model of a table of trees to use"
    )
    calibration_opts.add_argument(
        "--calibration",
        metavar="PATH",
        help="add probabilities from this saved calibration",
    )
    alert_opts.add_argument(
        "--threshold",
        type=float,
        help="score from which to alert; default: the 99th percentile",
    )

    parser = ArgumentParser(
        prog="tillwatch", description="Payment-fraud scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*parents, session_opts],
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _load, lake_opts)
    load_parser.add_argument(
        "--csv", required=True, help="a CSV file or a folder of them"
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="quarantine damaged lines instead of reading nulls",
    )
    load_parser.add_argument(
        "--silver-files",
        type=int,
        metavar="N",
        help="write each day of silver as this many files",
    )

    train_parser = add_command("train", _train, lake_opts, training_opts)
    train_parser.add_argument("--csv", help="a CSV file or a folder of them")
    train_parser.add_argument(
        "--cap",
        type=int,
        metavar="N",
        help="fit a repeatable sample of this many training rows",
    )
    train_parser.add_argument(
        "--features",
        nargs="+",
        default=FEATURES,
        metavar="NAME",
        help="default: all 29",
    )
    train_parser.add_argument(
        "--target", default="isFraud", help="the column of silver to learn"
    )
    train_parser.add_argument(
        "--velocity",
        choices=VELOCITY_KINDS,
        default=HOURLY,
        help="the kind of velocity",
    )

    daily_parser = add_command("daily", _daily, lake_opts, training_opts, alert_opts)
    daily_parser.add_argument(
        "--csv", required=True, help="a CSV file or a folder of them"
    )
    daily_parser.add_argument(
        "--keep-model",
        action="store_true",
        help="score with the saved model instead of training",
    )
    daily_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the tasks that a stopped attempt finished",
    )

    score_day_parser = add_command(
        "score-day", _score_day, lake_opts, model_opts, calibration_opts
    )
    score_day_parser.add_argument(
        "--payments",
        required=True,
        help="Parquet table with txn_id and the payment columns",
    )
    score_day_parser.add_argument(
        "--day", type=int, required=True, help="the day, as floor(step / 24)"
    )

    calibrate_parser = add_command("calibrate", _calibrate, lake_opts, model_opts)
    calibrate_parser.add_argument(
        "--method",
        choices=list(calibrate.METHODS),
        default="sigmoid",
        help="the kind of map",
    )
    calibrate_parser.add_argument("--out", required=True, help="where to save the map")

    correct_parser = add_command(
        "correct", _correct, lake_opts, model_opts, calibration_opts
    )
    correct_parser.add_argument(
        "--feed", required=True, help="Parquet table of deliveries"
    )

    add_command("append", _append, lake_opts).add_argument(
        "--csv", required=True, help="the folder of CSV files"
    )
    add_command("retrain", _retrain, lake_opts, training_opts)
    add_command("roll-out", _roll_out, lake_opts).add_argument(
        "--name", required=True, help="the model's name in the registry"
    )
    add_command("score", _score, lake_opts, model_opts, calibration_opts)
    add_command("relabel", _relabel, lake_opts).add_argument(
        "--verdicts", required=True, help="Parquet table of verdicts"
    )
    add_command("publish", _publish, lake_opts, alert_opts).add_argument(
        "--database", help="catalog database to register in"
    )
    add_command("report", _report, lake_opts).add_argument(
        "--out", help="folder to write to; default: PUBLISHED/report"
    )
    add_command("queue", _queue, lake_opts).add_argument(
        "--rate", type=float, default=QUEUE_RATE, help="share to review"
    )
    add_command("browse", _browse, lake_opts)

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(catalogue()), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("tables", help="folder of Parquet tables")
    query_parser.add_argument(
        "--out", help="write the result to this new folder instead of printing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = build_session(args.master)
    with temporary_stages(spark):
        result_df = args.run(spark, args)
        if result_df is not None:
            result_df.show(args.show, truncate=False)
