"""Command-line interface: one subcommand per job, with the job's keyword-only parameters as options."""

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from ratewright.errors import RatewrightError
from ratewright.plans import (
    batch,
    claim_models,
    dashboards,
    exploration,
    fraud,
    ingest,
    preparation,
    pricing,
    rating,
    warehouse,
)
from ratewright.session import build_session
from ratewright.sources.scratch import cleaned_up
from ratewright.sources.tables import Table
from ratewright.streaming import claims

_BATCH_MODULES = (
    warehouse,
    ingest,
    preparation,
    rating,
    exploration,
    claim_models,
    fraud,
    pricing,
    batch,
    dashboards,
)
JOB_MODULES = (*_BATCH_MODULES, claims)

MAX_DISPLAY_ROWS = 20


def discover_jobs(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> dict[str, Callable]:
    """Return the public functions defined in `modules` whose first parameters are `spark` and `source_dir`."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "source_dir"]
    }


def build_parser(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratewright",
        description="Data jobs on Apache Spark. @FILE stands for the arguments in it, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source_dir", help="the folder that holds the sources")
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}", **_get_argparse_kwargs(param)
                )
        subparser.add_argument(
            "--result",
            help="also save the whole returned result as a table in this folder",
        )
        subparser.add_argument(
            "--result-format", choices=("parquet", "csv"), default="parquet"
        )
    return parser


def _get_argparse_kwargs(param: inspect.Parameter) -> dict:
    """Derive the `add_argument` keyword arguments for a job parameter from its type annotation."""
    param_type = param.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param.name == "output_dir":
        return {"required": True, "help": "the folder for the job's tables"}
    if param_type is bool:
        return {"action": "store_true"}
    kwargs = {"default": param.default, "help": "default: %(default)s"}
    if typing.get_origin(param_type) is Sequence:
        return kwargs | {"nargs": "*"}
    return kwargs | {"type": date.fromisoformat if param_type is date else param_type}


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = JOB_MODULES
) -> int:
    options = vars(build_parser(modules).parse_args(argv))
    job, result_path, result_format = (
        options.pop(name) for name in ("job", "result", "result_format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    spark = build_session(f"ratewright {job.__name__}")
    try:
        with cleaned_up(spark):
            result_df = job(spark, **options)
            if result_path:
                table = Table(spark, result_path, file_format=result_format)
                result_df = table.replace(result_df)
                print("The result is in", *table.folders())
            result_df.show(MAX_DISPLAY_ROWS)
    except RatewrightError as error:
        print(f"ratewright: {error}", file=sys.stderr)
        return 1
    return 0
