"""Run one job: ``python -m voltlake JOB --data-dir FOLDER``.

Each job is a subcommand, and its parameters are the options.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import SparkSession

from voltlake.catalog import Job, discover_jobs
from voltlake.streaming.progress import ProgressLogger

ARGUMENT_CONVERTERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
SHARED_OPTIONS = {
    "data_dir": "the folder with the input tables",
    "warehouse_dir": "the folder for stored tables and progress; give it again to resume",
    "continuous": "keep running after catching up",
    "start": "the first time to include, such as 2024-03-01",
    "end": "the first time to leave out",
    "cutoff": "the time before which readings are used for training",
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="voltlake", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_jobs()).items()):
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job selected on the command line, and print or write its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("voltlake").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"voltlake {job.__name__}").getOrCreate()
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        result = job(spark, **options)
    finally:
        spark.streams.removeListener(listener)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        help_text = SHARED_OPTIONS.get(parameter.name)
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        converter = ARGUMENT_CONVERTERS.get(param_type, str)
        if param_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True, help=help_text)
        else:
            full_help = (
                help_text
                if parameter.default is None
                else f"{help_text or ''} (default: %(default)s)"
            )
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=full_help
            )
    parser.add_argument(
        "--output", help="a new folder for the result; else its top is printed"
    )
    parser.set_defaults(job=job)
