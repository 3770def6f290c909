"""Command-line interface. Each built-in run is a subcommand, with its keyword-only parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from decimal import Decimal
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from lakemill.operators.loading import OnError
from lakemill.plans.catalog import Run, discover_runs, get_module_runs
from lakemill.session import build_session
from lakemill.sources.warehouse import Warehouse
from lakemill.streaming import scheduled

_TYPE_CONVERTERS = {
    **{cls: cls for cls in (str, int, float, Decimal, OnError)},
    **{cls: cls.fromisoformat for cls in (date, datetime, time)},
    Warehouse: str,
}


def main(
    arguments: Sequence[str] | None = None, runs: Mapping[str, Run] | None = None
) -> None:
    """Run a subcommand, then either show the first rows of its result or write the full result as Parquet."""
    options = vars(build_parser(runs).parse_args(arguments))
    run, input_dir, output_dir, num_rows = (
        options.pop(name) for name in ("run", "folder", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lakemill").setLevel(logging.INFO)

    spark = build_session()
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, options["warehouse"])
    result_df = run(spark, input_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser(runs: Mapping[str, Run] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``runs``, defaulting to the batch and streaming runs."""
    parser = argparse.ArgumentParser(
        prog="lakemill", description="Warehouse-style data jobs on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="RUN")
    for name, run in (runs or discover_runs() | get_module_runs(scheduled)).items():
        summary = inspect.getdoc(run).replace("``", "")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), run
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, run: Run) -> None:
    subparser.set_defaults(run=run)
    subparser.add_argument("folder", help="the folder with the input")
    subparser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows of it"
    )
    for name, parameter in inspect.signature(run, eval_str=True).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY and (
            options := _get_argparse_options(parameter.annotation)
        ):
            is_required = parameter.default is parameter.empty
            default = (
                {"required": True}
                if is_required
                else {"default": parameter.default, "help": "[%(default)s]"}
            )
            subparser.add_argument(f"--{name.replace('_', '-')}", **options, **default)


def _get_argparse_options(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` options for a type annotation, or None if the CLI does not support the type."""
    if get_origin(annotation) is UnionType:
        (annotation,) = (
            member for member in get_args(annotation) if member is not NoneType
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        element_options = _get_argparse_options(*get_args(annotation))
        return element_options and {**element_options, "nargs": "*"}
    return (
        {"type": _TYPE_CONVERTERS[annotation]}
        if annotation in _TYPE_CONVERTERS
        else None
    )
