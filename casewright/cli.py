"""Command-line interface: one subcommand per job, with options generated from the job's keyword-only parameters."""

from __future__ import annotations

import argparse
import collections.abc
import importlib.util
import inspect
import json
import pkgutil
import sys
import types
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from casewright.plans.audit import scale_hazards
from casewright.session import build_session
from casewright.sources.reports import RunReport, Summary
from casewright.sources.tables import Tables

DOMAINS = (
    "clinical",
    "manuals",
    "lookups",
    "search",
    "dockets",
    "review",
    "evaluation",
    "baselines",
    "traces",
    "streaming",
)


def _discover_functions(module_name: str) -> dict[str, Callable]:
    """Return the public functions defined in each domain's ``module_name`` module (``jobs`` or ``queries``)."""
    paths = [f"casewright.{domain}.{module_name}" for domain in DOMAINS]
    return {
        name: function
        for path in filter(importlib.util.find_spec, paths)
        for name, function in vars(importlib.import_module(path)).items()
        if inspect.isfunction(function)
        and function.__module__ == path
        and not name.startswith("_")
    }


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a Spark session and a folder of tables."""
    return _discover_functions("queries")


def run_query(
    tables: Tables,
    output: str,
    *,
    name: str,
    file_format: str = "parquet",
    explain: bool = False,
) -> Summary:
    """Run a query on the tables folder and write the result; with ``explain``, print its plan instead."""
    registry = queries()
    if name not in registry:
        raise ValueError(
            f"Unknown query {name!r}. Known are: {', '.join(sorted(registry))}."
        )
    result_df = registry[name](tables.spark, tables.folder)
    if explain:
        result_df.explain("formatted")
        return {"query": name, "scale_hazards": scale_hazards(result_df)}
    report = RunReport(tables, output, "run-query")
    return report.finish(
        query=name,
        tables=tables.folder,
        rows=report.add_rows(name, result_df, file_format),
    )


def jobs() -> dict[str, Callable[..., Summary]]:
    """Return all jobs by subcommand name. Each takes a table resolver, an output folder and keyword options."""
    functions = _discover_functions("jobs") | {"run_query": run_query}
    return {name.replace("_", "-"): job for name, job in functions.items()}


class _Assignments(argparse.Action):
    """Argparse action that collects NAME=VALUE pairs into a dict, merging repeated uses of an option."""

    def __call__(self, parser, namespace, values, option_string=None):
        assignments = dict(getattr(namespace, self.dest, None) or {})
        for text in values:
            name, separator, value = text.partition("=")
            if not separator:
                parser.error(f"{option_string} takes {self.metavar}, not {text!r}")
            assignments[name] = value
        setattr(namespace, self.dest, assignments)


def _get_argument_kwargs(type_hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter's type hint."""
    if typing.get_origin(type_hint) in (types.UnionType, typing.Union):
        type_hint = typing.get_args(type_hint)[0]
    if type_hint is bool:
        return {"action": "store_true"}
    if typing.get_origin(type_hint) is collections.abc.Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    if typing.get_origin(type_hint) is collections.abc.Sequence:
        return {"type": typing.get_args(type_hint)[0], "nargs": "+"}
    if typing.get_origin(type_hint) is collections.abc.Mapping:
        return {"action": _Assignments, "nargs": "+", "metavar": "NAME=VALUE"}
    return {"type": type_hint}


def _add_path_arguments(subparser: argparse.ArgumentParser) -> None:
    locations = subparser.add_argument_group("locations")
    locations.add_argument(
        "--tables",
        metavar="FOLDER",
        help="folder with the input tables as <name>.parquet",
    )
    locations.add_argument(
        "--source",
        action=_Assignments,
        nargs="+",
        metavar="TABLE=LOCATION",
        help="a table's file or catalog name",
    )
    locations.add_argument(
        "--store", metavar="FOLDER", help="folder for the tables that jobs change"
    )
    locations.add_argument(
        "--output", metavar="FOLDER", required=True, help="folder for this run's report"
    )


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., Summary]
) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=(
                    f"default: {parameter.default}"
                    if type(parameter.default) in (int, float, str)
                    else None
                ),
                **_get_argument_kwargs(type_hints[name]),
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="casewright", description=sys.modules[__package__].__doc__
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_path_arguments(subparser)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its summary. On invalid options or missing inputs, print an error and exit with code 2."""
    options = vars(build_parser().parse_args(argv))
    job, folder, store, sources = (
        options.pop(name) for name in ("job", "tables", "store", "source")
    )
    try:
        summary = job(
            Tables(build_session(f"casewright {job.__name__}"), folder, store, sources),
            **options,
        )
    except ValueError as error:
        print(f"casewright: {error}", file=sys.stderr)
        return 2
    print(json.dumps(summary, indent=2, ensure_ascii=False, default=str))
    return 0
