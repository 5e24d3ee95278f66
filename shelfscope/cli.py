"""Command-line interface: ``python -m shelfscope <job> ...`` or ``... query <name> ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from shelfscope import registry
from shelfscope.profile import SiteProfile, load_profile
from shelfscope.session import build_session
from shelfscope.sources.databases import SqlTable
from shelfscope.sources.outputs import publish


def site_profile(text: str) -> SiteProfile:
    """Parse a site profile from inline JSON, or load it from the given directory."""
    if text.startswith("{"):
        return SiteProfile(**json.loads(text))
    return load_profile(build_session(), text)


def sql_table(text: str) -> SqlTable:
    """Build a ``SqlTable`` from a JSON object of constructor arguments."""
    return SqlTable(build_session(), **json.loads(text))


def path_or_sql_table(text: str) -> str | SqlTable:
    """Parse a JSON object as a ``SqlTable``; treat any other value as a path."""
    return sql_table(text) if text.startswith("{") else text


_ARGUMENT_TYPES = {
    "str": str,
    "int": int,
    "int | None": int,
    "float": float,
    "date": date.fromisoformat,
    "Mapping[str, int]": json.loads,
    "Mapping[str, Sequence[str]]": json.loads,
    "SiteProfile": site_profile,
    "str | SqlTable": path_or_sql_table,
    "KeyedTable | SqlTable | None": sql_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a registered shop job or query. Cluster configuration comes from ``spark-submit``."""
    run_command(build_parser("shelfscope", registry.jobs(), registry.queries()), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse ``argv`` with a parser from ``build_parser`` and run the selected command."""
    options = vars(parser.parse_args(argv))
    run = options.pop("run")
    save_to = options.pop("save_to")
    show = options.pop("show")
    logging.basicConfig()
    logging.getLogger("shelfscope").setLevel(logging.INFO)

    result = run(build_session(), **options)
    if save_to:
        result = publish(result, save_to)
    if show:
        result.show(show)


def build_parser(
    program: str, jobs: Mapping[str, Callable], queries: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and query, deriving options from its signature.

    ``@FILE`` reads arguments from a file, one per line, to keep passwords off the command line.
    """
    parser = argparse.ArgumentParser(prog=program, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_command(subparsers, name, job)
    query = subparsers.add_parser(
        "query", help="Run a query over one folder of input tables."
    )
    query_subparsers = query.add_subparsers(required=True, metavar="QUERY")
    for name, function in queries.items():
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(subparsers: argparse.Action, name: str, function: Callable) -> None:
    docstring = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )
    command.set_defaults(run=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.annotation in _ARGUMENT_TYPES:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_ARGUMENT_TYPES[parameter.annotation],
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    command.add_argument(
        "--save-to", help="publish the result here as versioned Parquet"
    )
    command.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
