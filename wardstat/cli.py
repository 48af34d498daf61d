"""Command-line interface: ``python -m wardstat <job> --data-dir ... --output-dir ...``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from wardstat.jobs import (
    associations,
    audits,
    centers,
    cohort,
    descriptive,
    ingest,
    labs,
    models,
    profiles,
    sensitivity,
    stays,
    study,
    survival,
)
from wardstat.plans.protocol import DEFAULT_PROTOCOL
from wardstat.session import session_builder
from wardstat.streaming import admissions, doses
from wardstat.streaming import labs as arriving_labs

_JOB_MODULES = (
    *(study, ingest, audits, stays, labs, centers, cohort),
    *(descriptive, profiles, associations, survival, models, sensitivity),
    *(admissions, doses, arriving_labs),
)
_THRESHOLD_TYPES = {
    field.name: field.type
    for field in dataclasses.fields(DEFAULT_PROTOCOL)
    if field.type in (int, float)
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def _threshold(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    if name not in _THRESHOLD_TYPES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(_THRESHOLD_TYPES)}")
    return name, _THRESHOLD_TYPES[name](value)


def _table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    return table, path


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "protocol":
        parser.add_argument(
            flag, type=_threshold, nargs="+", default=[], metavar="NAME=VALUE"
        )
    elif parameter.name == "paths":
        parser.add_argument(
            flag, type=_table_path, nargs="+", default=[], metavar="TABLE=PATH"
        )
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    else:
        is_integer = parameter.annotation in (int, int | None)
        parser.add_argument(
            flag, type=int if is_integer else str, default=parameter.default
        )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="wardstat", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    if "protocol" in options:
        options["protocol"] = dataclasses.replace(
            DEFAULT_PROTOCOL, **dict(options["protocol"])
        )
    if "paths" in options:
        options["paths"] = dict(options["paths"])
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardstat").setLevel(logging.INFO)
    result_df = job(session_builder().getOrCreate(), **options)
    if save_path is None:
        result_df.show(50, truncate=40)
    else:
        result_df.write.parquet(save_path)
