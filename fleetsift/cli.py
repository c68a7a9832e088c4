"""Run any job from the command line. Its options are the parameters of its function."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import datetime, timedelta
from types import UnionType
from typing import get_args, get_origin

from fleetsift import folders
from fleetsift.cluster import discarding_intermediates
from fleetsift.detectors.incidents import Incident
from fleetsift.plans import (
    backfill,
    collector,
    detection,
    features,
    history,
    models,
    reports,
    run_files,
    samples,
    tuning,
)
from fleetsift.session import session_builder
from fleetsift.streaming import readings, runs, scoring
from fleetsift.streaming import samples as sample_streams

_JOB_MODULES = (
    samples,
    collector,
    run_files,
    history,
    features,
    models,
    detection,
    tuning,
    backfill,
    reports,
)
_STREAM_MODULES = (sample_streams, readings, scoring, runs)
# Fixed default directories let later runs find the outputs and models of earlier ones.
_DEFAULT_DIRS = {"output_dir": "fleetsift-output", "model_dir": "fleetsift-models"}
# Maps each parameter type to its string parser and help metavar.
_ARG_PARSERS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    datetime: (datetime.fromisoformat, "ISO_TIME"),
    timedelta: (lambda text: timedelta(seconds=float(text)), "SECONDS"),
    Incident: (Incident.parse, "NAME:METRIC+METRIC:FACTOR"),
}


def _get_job_parameters(func: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, recursively expanding dataclass parameters into their fields."""
    params = inspect.signature(func).parameters.values()
    return [
        leaf
        for p in params
        for leaf in (
            _get_job_parameters(p.annotation) if is_dataclass(p.annotation) else [p]
        )
    ]


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict | None:
    """Return the `add_argument` kwargs for a parameter, or None if its type can't be parsed from a string."""
    param_type = parameter.annotation
    param_type = (
        get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
    )
    is_list = get_origin(param_type) is Sequence
    if not (
        parser_spec := _ARG_PARSERS.get(
            get_args(param_type)[0] if is_list else param_type
        )
    ):
        return None
    default = _DEFAULT_DIRS.get(parameter.name, parameter.default)
    is_required = default is parameter.empty
    return {
        "type": parser_spec[0],
        "metavar": parser_spec[1],
        "nargs": "+" if is_list else None,
        "required": is_required,
        "default": _DEFAULT_DIRS.get(parameter.name, argparse.SUPPRESS),
        "help": None if is_required else f"default: {default}",
    }


def discover_jobs() -> dict[str, Callable]:
    """Find public functions that take `spark` first and whose other required parameters can be parsed from strings."""
    jobs = {}
    for module in (*_JOB_MODULES, *_STREAM_MODULES):
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ == module.__name__ and not name.startswith("_"):
                first, *rest = inspect.signature(func).parameters.values()
                if first.name == "spark" and all(
                    _get_argparse_kwargs(p) for p in rest if p.default is p.empty
                ):
                    jobs[name] = func
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="fleetsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, func in discover_jobs().items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__.splitlines()[0], description=func.__doc__
        )
        subparser.set_defaults(job=func)
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        for parameter in _get_job_parameters(func):
            if kwargs := _get_argparse_kwargs(parameter):
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(config_cls := parameter.annotation):
            provided_fields = options.keys() & {
                field.name for field in fields(config_cls)
            }
            options[name] = config_cls(
                **{field: options.pop(field) for field in provided_fields}
            )
    spark = session_builder().getOrCreate()
    for name in sorted(_DEFAULT_DIRS.keys() & options.keys()):
        options[name] = folders.qualify_path(spark, options[name])
        print(f"{name}: {options[name]}")
    with discarding_intermediates(spark):
        result_df = job(spark, **options)
        if result_dir:
            result_df.write.parquet(result_dir)
        else:
            result_df.show()
