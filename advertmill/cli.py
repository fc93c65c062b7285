"""Command-line interface: `advertmill JOB --input-dir DIR [options]`. A job's keyword parameters become options."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from advertmill.catalog import (
    STREAMING_SOURCE_TABLES,
    Job,
    get_batch_jobs,
    get_streaming_jobs,
)
from advertmill.session import build_session
from advertmill.sources.schemas import SCHEMAS
from advertmill.sources.tables import read_table, stream_table

_CALLABLE_OPTIONS = ("fetcher", "model", "sender")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, result_dir, conf = (
        options.pop(name) for name in ("job", "result_dir", "conf")
    )
    spark = spark or build_session(
        settings=dict(setting.split("=", 1) for setting in conf)
    )
    result_df = (
        _run_stream(spark, job, **options)
        if job in STREAMING_SOURCE_TABLES
        else job(spark, **options)
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="advertmill", description="Spark jobs for a job-advert site."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (get_batch_jobs() | get_streaming_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input-dir", required=True, help="the folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder for the returned rows, as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if job in STREAMING_SOURCE_TABLES:
            subparser.add_argument("--files-per-batch", type=int)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "output_dir":
                subparser.add_argument(
                    "--output-dir",
                    required=True,
                    help="the folder for the job's own tables",
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_get_argument_kwargs(parameter)
                )
    return parser


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if parameter.name == "run_time":
        now = datetime.now(UTC).replace(tzinfo=None)
        return {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "default: now, in UTC",
        }
    if parameter.name in _CALLABLE_OPTIONS:
        return {
            "type": pkgutil.resolve_name,
            "metavar": "MODULE:FUNCTION",
            "required": default is parameter.empty,
        }
    kwargs_by_type = {
        datetime: {"type": datetime.fromisoformat},
        tuple: {"nargs": "+"},
        dict: {"type": json.loads, "metavar": "JSON"},
        bool: {"action": "store_true"},
        int: {"type": int},
        float: {"type": float},
    }
    return {
        "default": default,
        "help": "default: %(default)r",
        **kwargs_by_type.get(type(default), {}),
    }


def _run_stream(
    spark: SparkSession,
    job: Job,
    input_dir: str,
    files_per_batch: int | None,
    **options
) -> DataFrame:
    for table in inspect.signature(job).parameters.keys() & SCHEMAS.keys():
        if table in STREAMING_SOURCE_TABLES[job]:
            options[table] = stream_table(spark, input_dir, table, files_per_batch)
        else:
            options[table] = read_table(spark, input_dir, table)
    return job(**options)
