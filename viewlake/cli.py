"""Command-line interface. Each job's options are generated from its function signature to keep them in sync."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewlake import jobs
from viewlake.analytics.estimates import AUDIENCE_SKETCHES
from viewlake.events.model import APP_EVENTS, STREAM_RECORDS, PLAYER_EVENTS, TITLES
from viewlake.lake import Lake
from viewlake.quality.rules import QualityError
from viewlake.session import build_session
from viewlake.sources.datasets import register_all
from viewlake.sources.streams import stream_kafka_log, stream_table
from viewlake.tables.catalog import TableNotFound
from viewlake.tables.writer import write_parquet

_COMMANDS = {
    "run": (jobs.BATCH_JOBS, "run a batch job on a lake"),
    "stream": (jobs.STREAMS, "start or resume a stream on a lake"),
    "report": (jobs.REPORTS, "compute a report from a lake's tables"),
    "query": (
        jobs.QUERIES,
        "answer a query from a folder of raw tables, without a lake",
    ),
}

# Default source table for each DataFrame parameter; the matching CLI option overrides it.
_DEFAULT_TABLES = {
    "app_events": APP_EVENTS,
    "player_events": PLAYER_EVENTS,
    "records": STREAM_RECORDS,
    "titles": TITLES,
    "audience_sketches": AUDIENCE_SKETCHES,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
    DataFrame: {"metavar": "TABLE"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 if a quality check fails or a table is missing."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    if spark is None:
        spark_conf = dict(setting.split("=", 1) for setting in args.conf)
        spark = build_session(
            f"viewlake {args.job}", args.master, spark_conf, args.metastore
        )
    try:
        result = args.function(**_bind_arguments(spark, args))
    except (QualityError, TableNotFound) as error:
        print(f"viewlake: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        write_parquet(result, args.output)
    elif result is not None and args.show:
        result.show(args.show, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command and job."""
    parser = argparse.ArgumentParser(
        "viewlake",
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    command_parsers = parser.add_subparsers(dest="command", required=True)
    for command, (functions, summary) in _COMMANDS.items():
        job_parsers = command_parsers.add_parser(command, help=summary).add_subparsers(
            dest="job", required=True, metavar="NAME"
        )
        for name, function in functions.items():
            description = (inspect.getdoc(function) or name).replace("``", "")
            job_parser = job_parsers.add_parser(
                name,
                help=description.splitlines()[0],
                description=description,
                allow_abbrev=False,
            )
            job_parser.set_defaults(function=function)
            parameters = inspect.signature(function).parameters.values()
            if any(
                parameter.annotation in (Lake, DataFrame) for parameter in parameters
            ):
                _add_lake_options(job_parser)
            for parameter in parameters:
                _add_parameter(job_parser, parameter)
            _add_command_options(job_parser, command)
    return parser


def _add_lake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, metavar="FOLDER", help="the lake's root folder"
    )
    parser.add_argument(
        "--database", required=True, help="the lake's database, created if missing"
    )
    parser.add_argument(
        "--raw-tables",
        metavar="FOLDER",
        help="first register the raw Parquet tables in this folder",
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a parameter. Parameters of unsupported types, such as schemas, keep their defaults."""
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type, _ = get_args(param_type)
    kwargs = (
        {"choices": get_args(param_type)}
        if get_origin(param_type) is Literal
        else _ARGPARSE_KWARGS_BY_TYPE.get(param_type)
    )
    if kwargs is None:
        return
    default = (
        _DEFAULT_TABLES.get(parameter.name, parameter.empty)
        if param_type is DataFrame
        else parameter.default
    )
    flag = "--" + parameter.name.replace("_", "-")
    if default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def _add_command_options(parser: argparse.ArgumentParser, command: str) -> None:
    if command == "stream":
        source_group = parser.add_argument_group("source")
        source_group.add_argument(
            "--batch-size",
            type=int,
            default=0,
            help="most bytes (from Kafka: records) per batch",
        )
        if parser.get_default("records"):
            source_group.add_argument(
                "--kafka",
                metavar="SERVERS",
                help="read the log from Kafka; --records names the topic",
            )
    else:
        result_group = parser.add_argument_group("result")
        result_group.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result as Parquet to a new folder",
        )
        result_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print otherwise; default: 20",
        )
    session_group = parser.add_argument_group("session")
    session_group.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    session_group.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    session_group.add_argument(
        "--metastore",
        action=argparse.BooleanOptionalAction,
        default=command != "query",
        help="keep tables in the Hive metastore, where later runs find them; default: %(default)s",
    )


def _bind_arguments(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Build the job function's keyword arguments from the parsed CLI arguments."""
    function: Callable = args.function
    lake = Lake.open(spark, args.lake, args.database) if "lake" in args else None
    if lake and args.raw_tables:
        register_all(lake, args.raw_tables)
    kwargs: dict[str, Any] = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif parameter.annotation is Lake:
            kwargs[name] = lake
        elif parameter.annotation is DataFrame:
            kwargs[name] = _read_source(lake, getattr(args, name), args)
        elif name in args:
            kwargs[name] = getattr(args, name)
    return kwargs


def _read_source(lake: Lake, source: str, args: argparse.Namespace) -> DataFrame:
    if args.command != "stream":
        return lake.table(source).read()
    if "kafka" in args and args.kafka:
        return stream_kafka_log(lake.spark, args.kafka, source, args.batch_size)
    return stream_table(lake.table(source), args.batch_size)
