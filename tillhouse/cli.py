"""Run a job from the command line. Job parameters map to options, e.g. ``as_of`` becomes ``--as-of``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_number
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs import get_all_jobs
from tillhouse.session import build_session
from tillhouse.streaming.files import Landing


def _read(kind: Any, text: str) -> Any:
    """Parse an option value as its annotated type: ``none`` for None, comma-separated lists, JSON for mappings."""
    if get_origin(kind) is UnionType:
        return None if text == "none" else _read(get_args(kind)[0], text)
    if get_origin(kind) is Sequence:
        return [_read(get_args(kind)[0], part) for part in text.split(",")]
    if kind is date and text == "yesterday":
        return date.today() - timedelta(days=1)
    try:
        if get_origin(kind) is Mapping:
            return json.loads(text, parse_float=Decimal)
        return date.fromisoformat(text) if kind is date else kind(text)
    except (ValueError, ArithmeticError):
        raise argparse.ArgumentTypeError(
            f"{text!r} is no valid {kind.__name__.lower()}"
        ) from None


def _add_options(
    parser: argparse.ArgumentParser, parameters: Sequence[inspect.Parameter]
) -> None:
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        parse_value = partial(_read, parameter.annotation)
        if parameter.annotation is Landing:
            parser.add_argument(
                option, required=True, help="folder in which the files arrive"
            )
            _add_options(parser, _get_job_parameters(Landing))
        elif parameter.annotation is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(option, type=parse_value, required=True)
        else:
            parser.add_argument(
                option,
                type=parse_value,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return all of the callable's parameters except the first."""
    return list(inspect.signature(job).parameters.values())[1:]


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, defaulting to the retail jobs."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, _get_job_parameters(job))
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="new folder for the result as Parquet; default: show its start",
            )
            subparser.add_argument(
                "--show",
                type=int,
                metavar="ROWS",
                help="rows to show; default: %(default)s",
            )
            subparser.add_argument(
                "--decimals",
                type=int,
                help="show amounts with separators and this many places",
            )
        subparser.set_defaults(job=job, output=None, show=20, decimals=None)
    return parser


def _format_for_display(df: DataFrame, decimals: int | None) -> DataFrame:
    columns = [
        name
        for name, dtype in df.dtypes
        if decimals is not None and dtype.startswith(("decimal", "double"))
    ]
    return df.withColumns({name: format_number(name, decimals) for name in columns})


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, output_path, num_rows, decimals = map(
        args.pop, ("job", "output", "show", "decimals")
    )
    if "landing" in args:
        stream_options = {
            parameter.name: args.pop(parameter.name)
            for parameter in _get_job_parameters(Landing)
        }
        args["landing"] = Landing(args["landing"], **stream_options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    result = job(build_session(f"tillhouse {job.__name__}"), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path is not None:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        _format_for_display(result, decimals).show(num_rows)
    else:
        print(result)
