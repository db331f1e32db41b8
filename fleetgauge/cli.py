"""Command-line interface: ``python -m fleetgauge JOB DATA_DIR [options]``.

Options are generated from each job's keyword-only parameters to keep the CLI and Python API in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fleetgauge.jobs import JOBS
from fleetgauge.parameters import ParameterError
from fleetgauge.runtime import build_spark_session, shuffles_fitted_to

_NUMBER_TYPES = {int: int, int | None: int, float: float}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple | Mapping):
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": _NUMBER_TYPES.get(parameter.annotation, str)}
    hint = f"default: {default}" if isinstance(default, str | int | float) else None
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", default=default, help=hint, **kwargs
    )


def _add_job_subparser(
    subparsers: argparse._SubParsersAction, job: Callable[..., DataFrame]
) -> None:
    doc = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__, help=doc.splitlines()[0], description=doc
    )
    parser.add_argument("data_dir", help="the folder that holds the job's input")
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, parameter)
    parser.add_argument(
        "--save", metavar="PATH", help="store the result as a new Parquet table"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "fleetgauge", description="Cloud utilization and waste jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job in JOBS.values():
        _add_job_subparser(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then save or print its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name, data_dir, save_path, show_rows = map(
        options.pop, ("job", "data_dir", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    spark = build_spark_session(job_name)
    with shuffles_fitted_to(spark, data_dir):
        try:
            result_df = JOBS[job_name](spark, data_dir, **options)
        except ParameterError as error:
            parser.exit(2, f"{job_name}: {error}\n")
        if save_path:
            result_df.write.parquet(save_path)
        elif show_rows:
            result_df.show(show_rows, truncate=48)
