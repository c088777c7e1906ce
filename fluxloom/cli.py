"""Command-line interface: `python -m fluxloom <job> --tables <folder> [options]`.

Each job is a subcommand, with options generated from its parameters and the fields of its config dataclasses.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from fluxloom.plans import (
    chain,
    collection,
    datasets,
    evaluation,
    feed,
    forecasts,
    landing,
    linear,
    publishing,
    samples,
    series,
    serving,
    training,
    tree_pipeline,
)
from fluxloom.session import build_session
from fluxloom.streaming import ingest, live, monitoring, windows

DATA_MODULES = (feed, landing, collection, serving, datasets, series, samples)
MODEL_MODULES = (
    training,
    linear,
    tree_pipeline,
    forecasts,
    publishing,
    evaluation,
    chain,
)
STREAM_MODULES = (ingest, windows, live, monitoring)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first two parameters are `spark` and `tables`."""
    return {
        name: function
        for module in (*DATA_MODULES, *MODEL_MODULES, *STREAM_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(target, eval_str=True).parameters.values()
        if param.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for param in _get_parameters(target):
        annotation = param.annotation
        if is_dataclass(annotation):
            _add_options(parser, annotation)
            continue
        value_type, *_ = get_args(annotation) or [annotation]
        is_required = param.default is param.empty
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=datetime.fromisoformat if value_type is datetime else value_type,
            nargs="+" if get_origin(annotation) is Sequence else None,
            required=is_required,
            default=param.default,
            help=(
                None if is_required or param.default is None else "default: %(default)s"
            ),
        )


def build_job_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Build a job's keyword arguments, excluding `spark`, from the parsed CLI arguments."""
    return {
        param.name: (
            param.annotation(**build_job_kwargs(param.annotation, args))
            if is_dataclass(param.annotation)
            else getattr(args, param.name)
        )
        for param in _get_parameters(target)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fluxloom", description="Collect, forecast and score solar X-ray flux."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--result",
            help="a new folder for the returned rows as Parquet; else the first are shown",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fluxloom").setLevel(logging.INFO)
    result_df = args.job(build_session(), **build_job_kwargs(args.job, args))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
