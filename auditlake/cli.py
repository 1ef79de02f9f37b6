"""Run any job from the command line: `python -m auditlake JOB FOLDER [options]`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from auditlake.functions.times import utc
from auditlake.plans import (
    dashboards,
    detections,
    forwarding,
    investigations,
    landing,
    monitoring,
    operations,
    polling,
    replays,
    telemetry,
    warehouse,
)
from auditlake.session import create_session

_MODULES = (
    landing,
    polling,
    forwarding,
    telemetry,
    warehouse,
    dashboards,
    detections,
    investigations,
    monitoring,
    replays,
)

# Argument converter for each supported type. Other types can only be passed from Python.
_ARG_CONVERTERS = {str: str, int: int, float: float, datetime: utc}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a directory of input tables, keyed by name."""
    return _get_public_functions(*_MODULES)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, folder, output_path, num_rows = (
        options.pop(key) for key in ("job", "folder", "save", "show")
    )
    result = job(create_session(f"auditlake {job.__name__}"), folder, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, with its docstring as help and keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="auditlake", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in _get_public_functions(*_MODULES, operations).items():
        docstring = inspect.getdoc(job)
        _, folder_param, *option_params = inspect.signature(job).parameters.values()
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", metavar=folder_param.name.upper())
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print when not saving"
        )
        for param in option_params:
            _add_option(subparser, param)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    value_type = (*get_args(param.annotation), param.annotation)[0]
    flag = "--" + param.name.replace("_", "-")
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
    if value_type not in _ARG_CONVERTERS:
        return
    is_sequence = get_origin(param.annotation) is Sequence
    required = param.default is param.empty
    display_default = (
        ", ".join(map(str, param.default)) if is_sequence else param.default
    )
    parser.add_argument(
        flag,
        type=_ARG_CONVERTERS[value_type],
        nargs="+" if is_sequence else None,
        default=param.default,
        required=required,
        help=(
            None
            if required or display_default is None
            else f"default: {display_default}"
        ),
    )


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
