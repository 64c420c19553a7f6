"""Run the library's jobs, reports, updates and streams from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import catalog
from tallyhouse.session import build_session
from tallyhouse.sources.csv import CsvFiles, CsvSource, stream_csv
from tallyhouse.sources.tables import FILES_PER_BATCH, stream_table, table_schema

# Maps each command to a function that returns its subcommands by name.
Commands = Mapping[str, Callable[[], Mapping[str, Callable]]]

_COMMANDS = {
    "job": catalog.jobs,
    "report": catalog.reports,
    "update": catalog.updates,
    "stream": catalog.streams,
    "read": catalog.stored_results,
}


def _make_pair_parser(value_type: type) -> Callable[[str], tuple]:
    def pair(text: str) -> tuple:
        key, value = text.split("=", 1)
        return key, value_type(value)

    return pair


# Maps a parameter's type annotation to the argparse settings for its option.
_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "nargs": "+"},
    Sequence[tuple[str, int]]: {
        "type": _make_pair_parser(int),
        "metavar": "NAME=NUMBER",
        "nargs": "+",
    },
    CsvSource: {"metavar": "CSV"},
    DataFrame: {"metavar": "FOLDER"},
}

# Map streaming job parameters to raw tables: streaming sources and static lookup tables.
_STREAM_SOURCE_TABLES = {
    "impressions": "ad_impressions",
    "readings": "vital_observations",
    "settlements": "settlements",
    "trips": "delivery_trips",
}
_LOOKUP_TABLES = {"campaigns": "ad_campaigns", "patients": "patients"}


def main(argv: Sequence[str] | None = None, commands: Commands = _COMMANDS) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(args.master, dict(args.conf)) as spark:
        execute(spark, args)


def build_parser(commands: Commands = _COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per catalog function and one option per parameter."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    _add_key_value_option(parser, "--conf", "KEY=VALUE", "a Spark setting")
    command_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, get_functions in commands.items():
        subparsers = command_parsers.add_parser(
            command, help=_get_docstring_summary(get_functions)
        ).add_subparsers(required=True, metavar="NAME")
        for name, function in get_functions().items():
            _add_options(
                subparsers.add_parser(
                    name,
                    help=_get_docstring_summary(function),
                    description=function.__doc__,
                ),
                function,
            )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Call the selected function, then write or show its DataFrames or await its streaming query."""
    parameters = inspect.signature(args.function).parameters.values()
    result = args.function(
        *(_resolve_argument(spark, parameter, args) for parameter in parameters)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        _write_or_show(result, args.output)
    elif result is not None:
        for name, df in result._asdict().items():
            print(name)
            _write_or_show(df, args.output and f"{args.output}/{name}")


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for name, parameter in signature.parameters.items():
        if parameter.annotation is SparkSession:
            continue
        is_required = parameter.default is parameter.empty
        kwargs = (
            {"required": True}
            if is_required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **kwargs,
            **_OPTION_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        )

    reads_csv = any(
        parameter.annotation == CsvSource for parameter in signature.parameters.values()
    )
    if reads_csv:
        _add_key_value_option(
            parser,
            "--column-type",
            "COLUMN=TYPE",
            "the SQL type of a CSV column, so that it isn't inferred",
        )
    if reads_csv or signature.return_annotation is StreamingQuery:
        _add_key_value_option(
            parser,
            "--csv-option",
            "KEY=VALUE",
            "a Spark CSV option, for other dialects",
        )
        parser.add_argument(
            "--line-breaks",
            action="store_true",
            help="quoted CSV fields may hold line breaks",
        )
    if signature.return_annotation is StreamingQuery:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--csv",
            action="store_true",
            help="the arriving files are CSV exports, not Parquet",
        )
    elif signature.return_annotation is not None:
        parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, a preview is shown",
        )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    kwargs = {"type": _make_pair_parser(str), "action": "append", "default": []}
    parser.add_argument(
        flag, **kwargs, metavar=metavar, help=f"{help_text}; repeatable"
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(args, parameter.name)
    if parameter.annotation == CsvSource:
        return _build_csv_source(
            value, args, types=dict(args.column_type), parse_once=True
        )
    if parameter.annotation is not DataFrame:
        return value
    if parameter.name in _STREAM_SOURCE_TABLES:
        read_stream, source = (
            (stream_csv, _build_csv_source(value, args))
            if args.csv
            else (stream_table, value)
        )
        return read_stream(
            spark, source, _STREAM_SOURCE_TABLES[parameter.name], args.files_per_batch
        )
    return spark.read.schema(table_schema(_LOOKUP_TABLES[parameter.name])).parquet(
        value
    )


def _build_csv_source(path: str, args: argparse.Namespace, **kwargs: Any) -> CsvFiles:
    return CsvFiles(
        path, options=dict(args.csv_option), line_breaks=args.line_breaks, **kwargs
    )


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path, mode="errorifexists")
    else:
        df.show()
