"""Command-line interface for running the full analysis or a single job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rampwatch.model.classifier import BoostingSettings
from rampwatch.operators.costs import CostAssumptions
from rampwatch.operators.rules import DifficultyRules
from rampwatch.plans import (
    costs,
    evaluation,
    features,
    ingest,
    modelling,
    reports,
    scoring,
    statistics,
    streams,
    updates,
)
from rampwatch.plans.analysis import run_analysis
from rampwatch.schema import FEED_SCHEMAS
from rampwatch.session import build_session
from rampwatch.sources.extracts import read_lines
from rampwatch.sources.outputs import OutputFolder

_JOB_MODULES = (
    ingest,
    features,
    scoring,
    evaluation,
    costs,
    statistics,
    modelling,
    reports,
    updates,
    streams,
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions taking (spark, data_dir), excluding the ``read_`` helpers."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rampwatch", description="Find, rank and explain difficult departures."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    analyse = subparsers.add_parser(
        "analyse", help="turn the five CSV feeds into scores and all reports"
    )
    analyse.add_argument("input_dir", help="folder with <feed>.csv for each feed")
    analyse.add_argument("output_dir", help="folder for the results")
    analyse.add_argument(
        "--trees", type=int, default=BoostingSettings.trees, help="size of the ensemble"
    )
    analyse.add_argument(
        "--sql-dir", help="folder of SQL files to run instead of the bundled ones"
    )
    analyse.add_argument(
        "--rules",
        type=json.loads,
        default={},
        help='changed limits, as in {"difficult_points": 4}',
    )
    analyse.add_argument(
        "--costs",
        type=json.loads,
        default={},
        help='changed assumptions, as in {"peak_flights": 90}',
    )
    analyse.add_argument(
        "--request-types",
        nargs="+",
        default=(),
        metavar="TYPE",
        help="further types to count",
    )
    analyse.set_defaults(action=_analyse)

    run = subparsers.add_parser(
        "run", help="run one job, store its result and show the first rows"
    )
    run.add_argument(
        "job", choices=find_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run.add_argument(
        "data_dir", help="folder with <table>.parquet for each table that the job reads"
    )
    run.add_argument(
        "output_dir", help="folder for the result and for whatever the job writes"
    )
    run.add_argument(
        "--trees",
        type=int,
        default=BoostingSettings.trees,
        help="size of the ensemble, if any",
    )
    run.add_argument("--sql-dir", help="folder of SQL files, for the jobs that run any")
    run.add_argument(
        "--request-types",
        nargs="+",
        metavar="TYPE",
        help="types for extend_request_types to count",
    )
    run.set_defaults(action=_run_job)

    load = subparsers.add_parser("load", help="store one CSV feed as its typed table")
    load.add_argument("feed", choices=FEED_SCHEMAS)
    load.add_argument("input_dir", help="folder with <feed>.csv")
    load.add_argument("data_dir", help="folder to write <feed>.parquet to")
    load.set_defaults(action=_load_feed)

    import_lines = subparsers.add_parser(
        "import-lines", help="store raw CSV files as the extract_lines table"
    )
    import_lines.add_argument(
        "landing_dir", help="folder with one subfolder of CSV files per feed"
    )
    import_lines.add_argument(
        "data_dir", help="folder to write extract_lines.parquet to"
    )
    import_lines.set_defaults(action=_import_lines)

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    run_analysis(
        spark,
        options.input_dir,
        options.output_dir,
        BoostingSettings(trees=options.trees),
        options.sql_dir,
        CostAssumptions(**options.costs),
        DifficultyRules.from_json(options.rules),
        options.request_types,
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    all_kwargs = {
        "output_dir": options.output_dir,
        "settings": BoostingSettings(trees=options.trees),
        "sql_dir": options.sql_dir,
        "request_types": options.request_types,
    }
    kwargs = {
        name: value
        for name, value in all_kwargs.items()
        if value and name in inspect.signature(job).parameters
    }
    result = job(spark, options.data_dir, **kwargs)
    OutputFolder(spark, options.output_dir).write_table(
        f"results/{options.job}", result
    ).show()


def _load_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    ingest.load_csv_feed(spark, options.input_dir, options.feed, options.data_dir)


def _import_lines(spark: SparkSession, options: argparse.Namespace) -> None:
    OutputFolder(spark, options.data_dir).write_table(
        "extract_lines", read_lines(spark, options.landing_dir)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = _parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("rampwatch").setLevel(logging.INFO)
        options.action(build_session(), options)
