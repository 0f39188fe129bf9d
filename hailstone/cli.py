"""Run any job from the command line. A job's keyword arguments are its options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from hailstone import scratch
from hailstone.catalog import JOBS, Job
from hailstone.operators.quality import Rule
from hailstone.session import build_session
from hailstone.sources import files, text

# A scheduled run with no date must fail rather than load the default date.
_ALWAYS_REQUIRED = {"run_date"}

_OPTION_HELP = {
    "warehouse_dir": "folder of the maintained tables; without it, this is a trial run",
    "run_date": "the day to load, and the first to validate, as YYYY-MM-DD",
    "first_day": "first day of the range, as YYYY-MM-DD",
    "last_day": "last day of the range, included",
    "first_month": "first month of the range, as YYYY-MM",
    "last_month": "last month of the range, included",
    "fetched_from": "merge only the downloads from this UTC day on",
    "force": "reload days even if their row counts agree",
    "append": "add to the earlier rejects of the same days instead of replacing them",
    "rules": "JSON file that maps each rule's label to the SQL condition under which a row fails",
    "test_from": "first day whose trips are held out of training",
    "every_seconds": "keep running, and look for new files at this interval",
}


def read_rules(path: str) -> list[Rule]:
    """Read rules from a JSON file that maps labels to SQL failure conditions."""
    return [
        Rule(label, condition)
        for label, condition in json.loads(Path(path).read_text("utf-8")).items()
    ]


_PARSERS = {date: date.fromisoformat, Sequence[Rule]: read_rules}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="hailstone", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir",
            help="folder with the landed sources, and any snapshot of raw tables",
        )
        for parameter, type_hint in _get_job_parameters(job):
            _add_option(subparser, parameter, type_hint)
        subparser.add_argument(
            "--output", help="new folder to write the result to, instead of showing it"
        )
        subparser.add_argument(
            "--format", choices=("parquet", *text.FORMATS), default="parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and show or write its result."""
    if args.output and files.exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already.")
    job = JOBS[args.job]
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter, _ in _get_job_parameters(job)
    }
    _output_result(job(spark, args.data_dir, **options), args.output, args.format)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``hailstone`` CLI."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hailstone").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        run(spark, args)
    finally:
        scratch.remove_scratch_folders(spark)
        spark.stop()


def _get_job_parameters(job: Job) -> list[tuple[inspect.Parameter, Any]]:
    """Return a job's parameters and type hints, excluding the session and data directory."""
    hints = get_type_hints(job)
    return [
        (param, hints[param.name])
        for param in list(inspect.signature(job).parameters.values())[2:]
    ]


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: Any
) -> None:
    if isinstance(type_hint, UnionType):
        type_hint = next(
            member for member in get_args(type_hint) if member is not NoneType
        )
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if type_hint is bool
        else {"type": _PARSERS.get(type_hint, type_hint)}
    )
    required = (
        parameter.default is parameter.empty or parameter.name in _ALWAYS_REQUIRED
    )
    default = None if required else parameter.default
    default_help = (
        " (default: %(default)s)"
        if isinstance(default, (str, int, float, date))
        else ""
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=default,
        help=_OPTION_HELP.get(parameter.name, "") + default_help,
        **kwargs,
    )


def _output_result(
    result_df: DataFrame, output_path: str | None, file_format: str
) -> None:
    if output_path is None:
        result_df.show(truncate=60)
    elif file_format == "parquet":
        result_df.write.parquet(output_path)
    else:
        text.write_text(result_df, output_path, file_format)
