"""Command-line interface: ``thumbcast <job> --inputs FOLDER --output FOLDER [options]``.

Each job function is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from thumbcast.plans import (
    approval,
    collection,
    end_to_end,
    engagement,
    evaluation,
    linear_models,
    networks,
    preparation,
    profiling,
    selection,
    serving,
    shards,
    text,
    tree_models,
    tuning,
)
from thumbcast.session import build_session
from thumbcast.sources.runs import Run
from thumbcast.sources.schemas import TABLE_SCHEMAS
from thumbcast.sources.tables import Inputs, locate
from thumbcast.streaming import jobs as streams

_JOB_MODULES = (
    *(collection, shards, text, engagement, profiling, preparation, selection),
    *(
        linear_models,
        tree_models,
        tuning,
        approval,
        networks,
        serving,
        evaluation,
        end_to_end,
        streams,
    ),
)


def available_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``(spark, inputs)`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "inputs"]
        if inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES, known: Collection[str] = TABLE_SCHEMAS
) -> argparse.ArgumentParser:
    """Build the argument parser for all jobs in ``modules``, accepting the input table names in ``known``."""
    parser = argparse.ArgumentParser(
        prog="thumbcast", description="Run one job on Apache Spark."
    )
    parse_table = partial(_named_path, known)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in available_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--inputs", metavar="FOLDER", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--table",
            metavar="NAME=PATH",
            type=parse_table,
            action="append",
            default=[],
            help="one input table",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="where to write; without it, a few rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **_build_argument_options(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    known: Collection[str] = TABLE_SCHEMAS,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(modules, known)
    options = vars(parser.parse_args(argv))
    name, folder, tables, output = (
        options.pop(option) for option in ("job", "inputs", "table", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("thumbcast").setLevel(logging.INFO)
    spark = build_session()
    try:
        _run(
            spark,
            available_jobs(modules)[name],
            _load_inputs(spark, folder, dict(tables), known),
            output,
            options,
        )
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{name}: {error}\n")


def _run(
    spark: SparkSession,
    job: Callable,
    inputs: Inputs,
    output: str | None,
    options: dict[str, Any],
) -> None:
    if output is None:
        job(spark, inputs, **options).show()
    elif "output" in inspect.signature(job).parameters:
        job(spark, inputs, output, **options)
    else:
        with Run(spark, job.__name__, output) as run:
            run.write("result", job(spark, inputs, **options))


def _load_inputs(
    spark: SparkSession,
    folder: str | None,
    tables: dict[str, str],
    known: Collection[str],
) -> Inputs:
    if folder and not tables:
        return folder
    for table in known if folder else ():
        with suppress(FileNotFoundError):
            tables.setdefault(table, locate(spark, folder, table))
    return tables


def _named_path(known: Collection[str], value: str) -> tuple[str, str]:
    name, _, path = value.partition("=")
    if name not in known or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a name among {', '.join(known)}"
        )
    return name, path


def _build_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build argparse options to parse a job parameter as a flag, scalar, ISO timestamp or JSON (lists and settings)."""
    default = parameter.default
    annotation = parameter.annotation
    base_options = (
        {"required": True}
        if default is parameter.empty
        else {"help": f"default: {default}"}
    )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction, **base_options}

    def settings(value: str) -> Any:
        return dataclasses.replace(default, **json.loads(value))

    def json_or_text(value: str) -> Any:
        with suppress(json.JSONDecodeError):
            return json.loads(value)
        return value

    converters = {
        int: int,
        int | None: int,
        float: float,
        str: str,
        str | None: str,
        datetime: datetime.fromisoformat,
    }
    fallback = (
        settings
        if dataclasses.is_dataclass(default)
        else json_or_text if isinstance(default, str) else json.loads
    )
    return {"type": converters.get(annotation, fallback), **base_options}
