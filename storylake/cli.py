"""CLI that exposes each command and query as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_origin

from pyspark.sql import DataFrame, SparkSession

from storylake.functions.dates import get_date_parts, utc_today
from storylake.registry import get_all_commands, get_all_queries
from storylake.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

# Queries default to the sample data's dates, which a production run must never fall back on.
# The CLI defaults the run date to today in UTC and requires these other date and time options.
REQUIRED_OPTIONS = (
    "borders cutoff dates first_crawl_at instant split_date stop_date".split()
)


def _get_option_default(parameter: inspect.Parameter) -> object:
    """Return an option's default value, or ``parameter.empty`` if it is required."""
    today = utc_today()
    year, month, _ = get_date_parts(today).values()
    defaults = {
        **dict.fromkeys(["as_of", "day", "run_date", "snapshot_date"], today),
        **dict.fromkeys(REQUIRED_OPTIONS, parameter.empty),
        "year": year,
        "months": [month],
    }
    return (
        None
        if parameter.default is None
        else defaults.get(parameter.name, parameter.default)
    )


def _add_subcommand(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        default = _get_option_default(parameter)
        required = default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=parameter.annotation if parameter.annotation in (int, float) else str,
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            required=required,
            default=None if required else default,
            help="default: %(default)s" if default and not required else None,
        )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="else print N rows"
    )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all registered jobs."""
    parser = argparse.ArgumentParser(
        prog="storylake", description="Run a story lake job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_commands() | get_all_queries()).items():
        _add_subcommand(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job, and print or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("storylake").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)
