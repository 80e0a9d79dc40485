"""Command-line interface: ``python -m riskloom <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.learning.balancing import BALANCING
from riskloom.learning.learners import LEARNERS
from riskloom.learning.spaces import DEFAULT_RANGES
from riskloom.plans.datasets import build_datasets, input_tables
from riskloom.plans.decisions import decide, train_and_decide
from riskloom.plans.explanations import explain_decisions
from riskloom.plans.intake import ingest_deliveries, ingest_folder
from riskloom.plans.matrix import BLOCKS, HISTORY_BLOCKS, UNLABELLED_TABLE
from riskloom.plans.monitoring import DRIFT_THRESHOLD, report_feature_drift
from riskloom.plans.tuning import TuningPlan, run_tuning_job
from riskloom.session import create_session
from riskloom.sources.csv_deliveries import read_delivered_files
from riskloom.sources.schemas import CREDIT_TABLES, HISTORY_TABLES
from riskloom.sources.tables import INPUT_FORMATS, read_tables

DELIVERIES = "deliveries"


def _run_features(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.format == DELIVERIES:
        files = read_delivered_files(spark, args.input)
        tables, quarantine = ingest_deliveries(
            files, input_tables(args.drift), args.output
        )
        print(f"{quarantine.read().count()} records set aside: {quarantine.location()}")
    else:
        tables = read_tables(
            spark,
            args.input,
            input_tables(args.drift),
            args.format,
            not args.infer_schemas,
        )
    datasets = build_datasets(
        tables, args.output, args.split, args.drift, args.debug, args.nan_as_category
    )
    for dataset in datasets.values():
        if args.database:
            dataset.table.publish_view(f"{args.database}.{dataset.name}")
        print(
            f"{dataset.report()}\n  table: {dataset.table.location()}\n  csv:   {dataset.export.path}"
        )


def _run_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = TuningPlan(
        learners=args.learners,
        search=args.search,
        balancing=args.balancing,
        debug=args.debug,
        candidates=args.candidates,
        balance_inside_folds=args.balance_inside_folds,
        guided_batch=args.guided_batch,
    )
    for run in run_tuning_job(
        spark, args.input, args.output, plan, args.debug_split
    ).values():
        print(
            f"{run.name}: version {run.model_version}\n  settings: {run.settings}\n  metrics: {run.metrics}"
        )
        print(f"  best threshold: {run.best_threshold}")


def _run_decide(spark: SparkSession, args: argparse.Namespace) -> None:
    table_names = (
        (UNLABELLED_TABLE, *HISTORY_TABLES) if args.saved_model else CREDIT_TABLES
    )
    tables = read_tables(
        spark, args.input, table_names, args.format, not args.infer_schemas
    )
    if args.saved_model:
        decisions = decide(tables[UNLABELLED_TABLE], tables, args.output)
    else:
        decisions = train_and_decide(tables, args.output, args.learner).decisions
    print(f"decisions: {decisions.location()}")


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"explanations: {explain_decisions(spark, args.input, args.output).location()}"
    )


def _run_drift(spark: SparkSession, args: argparse.Namespace) -> None:
    report = report_feature_drift(spark, args.input, args.output, args.limit)
    print(
        f"{report.read().where('is_drifted').count()} features have drifted: {report.location()}"
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    counts_df = (
        ingest_folder(spark, args.input, args.output)
        .fillna({"problem": "accepted"})
        .groupBy("problem")
        .count()
    )
    for outcome, line_count in sorted(counts_df.collect()):
        print(f"{outcome}: {line_count} lines")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom",
        description="Credit-risk features, tuning and scoring on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, description: str, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="folder for the results")
        subparser.set_defaults(run=handler)
        return subparser

    features_parser = add_command(
        "features",
        _run_features,
        "build and save the datasets",
        "folder of the input tables",
    )
    features_parser.add_argument(
        "--split",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="save a 70/30 split",
    )
    features_parser.add_argument(
        "--drift",
        action="store_true",
        help="save labelled and new applicants; overrides --split",
    )
    features_parser.add_argument(
        "--debug",
        action="store_true",
        help="trial run on the first 10,000 rows of each table",
    )
    features_parser.add_argument(
        "--database", help="also publish the datasets as views in this catalog database"
    )
    features_parser.add_argument(
        "--nan-as-category",
        nargs="*",
        choices=BLOCKS,
        default=HISTORY_BLOCKS,
        help="where missing values are a level",
    )

    tune_parser = add_command(
        "tune",
        _run_tune,
        "tune, evaluate and register classifiers",
        "output folder of the features command",
    )
    tune_parser.add_argument(
        "--learners", nargs="+", choices=LEARNERS, default=["logistic"]
    )
    tune_parser.add_argument("--search", choices=DEFAULT_RANGES, default="bayes")
    tune_parser.add_argument("--balancing", choices=BALANCING, default="undersample")
    tune_parser.add_argument(
        "--balance-inside-folds",
        action="store_true",
        help="leave held-out folds unbalanced",
    )
    tune_parser.add_argument(
        "--candidates",
        type=int,
        help="how many candidates a random or Bayesian search tries",
    )
    tune_parser.add_argument(
        "--debug",
        action="store_true",
        help="try ten candidates, and name the run accordingly",
    )
    tune_parser.add_argument(
        "--debug-split",
        action="store_true",
        help="use the split that features --debug saved",
    )
    tune_parser.add_argument(
        "--guided-batch",
        type=int,
        default=1,
        help="how many guided candidates to try at once",
    )

    decide_parser = add_command(
        "decide",
        _run_decide,
        "score the new applicants and decide on them",
        "folder of the input tables",
    )
    decide_parser.add_argument("--learner", choices=LEARNERS, default="logistic")
    decide_parser.add_argument(
        "--saved-model",
        action="store_true",
        help="use the latest model in the output folder",
    )

    add_command(
        "explain",
        _run_explain,
        "rank the reasons for each new applicant's score",
        "output folder of decide",
    )
    drift_parser = add_command(
        "drift",
        _run_drift,
        "report which features have moved",
        "output folder of features --drift",
    )
    drift_parser.add_argument(
        "--limit",
        type=float,
        default=DRIFT_THRESHOLD,
        help="the score from which a feature has drifted",
    )

    for command_parser, formats in (
        (features_parser, (*INPUT_FORMATS, DELIVERIES)),
        (decide_parser, INPUT_FORMATS),
    ):
        command_parser.add_argument("--format", choices=formats, default="parquet")
        command_parser.add_argument(
            "--infer-schemas",
            action="store_true",
            help="use all columns that the files have",
        )

    add_command(
        "ingest",
        _run_ingest,
        "check raw application files and quarantine bad lines",
        "folder of CSV files",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.run(create_session("riskloom", args.master), args)
