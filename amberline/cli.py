"""Command-line interface. Each job is a subcommand whose options are the job's parameters."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from amberline.catalog import JOBS
from amberline.session import build_session
from amberline.sources.store import Store
from amberline.sources.tables import InvalidInput

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_dir = options["output_dir"]
    spark = spark or build_session()
    if command == "superseded":
        print(*Store(spark, output_dir).superseded(), sep="\n")
        return 0
    if command in JOBS:
        try:
            _run_job(spark, command, options)
        except (InvalidInput, FileNotFoundError) as error:
            print(f"{command}: {error}", file=sys.stderr)
            return 1
    if output_dir:
        store = Store(spark, output_dir)
        for name in store.names:
            print(name, *store.paths(name), sep="\t")
    return 0


def _run_job(spark: SparkSession, job_name: str, options: dict) -> None:
    job = JOBS[job_name]
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, **options)
    else:
        output_dir = options.pop("output_dir")
        result_df = job(spark, **options)
        if output_dir:
            result_df = Store(spark, output_dir).publish(job_name, result_df)
    result_df.show(PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "amberline", description="Operational-risk reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--output-dir", help="folder to publish in; without it, only preview"
        )
        _add_job_arguments(subparser, job)
    list_commands = {
        "published": "List the tables of an output folder and where their files lie.",
        "superseded": "List the folders of an output folder that hold no current rows.",
    }
    for name, description in list_commands.items():
        subparsers.add_parser(name, help=description).add_argument(
            "--output-dir", required=True
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    type_converters = {date: iso_date, int: int, Decimal: Decimal}
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "output_dir"):
            continue
        required = parameter.default is parameter.empty
        subparser.add_argument(
            "--" + name.replace("_", "-"),
            type=type_converters.get(parameter.annotation, str),
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )


def iso_date(text: str) -> date:
    """Parse a YYYY-MM-DD date or the keyword "today"."""
    return date.today() if text == "today" else date.fromisoformat(text)
