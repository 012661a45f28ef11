"""Run one job or report: `python -m greenledger NAME --input DIR [--output DIR]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from greenledger.catalog import JOBS
from greenledger.session import build_session
from greenledger.sources.store import OutputStore

_COMMON_PARAMETERS = ("spark", "input_dir", "output_dir")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(prog="greenledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="NAME")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, metavar="DIR", help="folder of the raw tables"
        )
        subparser.add_argument(
            "--output", metavar="DIR", help="folder to store the result in"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named job or report. Jobs write their own outputs; a report is saved as a table named after it."""
    options = vars(build_parser().parse_args(argv))
    name, input_dir, output_dir, num_rows = (
        options.pop(key) for key in ("job", "input", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("greenledger").setLevel(logging.INFO)
    spark, job = spark or build_session(), JOBS[name]

    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, input_dir, output_dir, **options)
    else:
        result = job(spark, input_dir, **options)
        if output_dir:
            result = OutputStore.for_job(spark, input_dir, output_dir).save_table(
                name, result
            )
    if num_rows:
        result.show(num_rows, truncate=60)


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _COMMON_PARAMETERS:
            continue
        default = parameter.default
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            kwargs = {"nargs": "+", "type": type(default[0])}
        else:
            kwargs = {"type": str if default is None else type(default)}
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )
