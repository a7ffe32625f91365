"""Run a job: ``python -m hazeline JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.catalog import JOBS, get_job_options
from hazeline.session import build_session
from hazeline.sources.exports import FORMAT_OPTIONS, write_files
from hazeline.sources.store import STORE_DIR_SETTING


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="hazeline", description="Air-quality jobs on Spark."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="a folder of exports, or a store")
        for option in get_job_options(job):
            command.add_argument(
                "--" + option.name.replace("_", "-"), **_get_argument_kwargs(option)
            )
        if inspect.signature(job).return_annotation is DataFrame:
            command.add_argument("--output", help="a new folder to write the result to")
            command.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and write or preview its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in get_job_options(job)
    }
    spark = build_session()
    if spark.conf.get(STORE_DIR_SETTING, None) is None:
        spark.conf.set(
            STORE_DIR_SETTING, f"{spark.conf.get('spark.sql.warehouse.dir')}/hazeline"
        )
    result = job(spark, args.data_dir, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        write_files(result, args.output, args.format)
    elif result is not None:
        result.show(truncate=40)


def _get_argument_kwargs(option: inspect.Parameter) -> dict:
    option_type, *_ = typing.get_args(option.annotation) or [option.annotation]
    if option_type is bool:
        return {"action": "store_true"}
    if option_type is datetime:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        return {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "UTC; default: the clock",
        }
    if option.default is option.empty:
        return {"type": option_type, "required": True}
    return {
        "type": option_type,
        "default": option.default,
        "help": "default: %(default)s",
    }
