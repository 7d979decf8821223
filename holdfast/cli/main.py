"""Build the CLI from the command functions and dispatch the requested command."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any, get_args

from holdfast.cli import model, monitoring, runs, scoring, streams, tables
from holdfast.cli.model import GateError
from holdfast.operators.learners import Settings
from holdfast.session import build_session

log = logging.getLogger(__name__)

COMMANDS = [
    command
    for module in (model, scoring, monitoring, runs, streams, tables)
    for command in module.COMMANDS
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a model lifecycle command and return its exit code."""
    return run_command(build_parser(), argv)


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> int:
    """Run a command and show the first rows of its result. Return exit code 1 if a quality gate fails."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if "settings" in inspect.signature(command).parameters:
        options["settings"] = Settings(
            **{field.name: options.pop(field.name) for field in fields(Settings)}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        result_df = command(build_session(master), **options)
    except GateError as exc:
        log.error("%s", exc)
        return 1
    if result_df is not None:
        result_df.show(truncate=60)
    return 0


def build_parser(
    commands: Sequence[Callable[..., Any]] = COMMANDS,
    prog: str = "holdfast",
    description: str = "The life cycle of a customer-churn model as Spark jobs.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, using each docstring as help text."""
    parser = argparse.ArgumentParser(prog, description=description)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable[..., Any]) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        flag = "--" + name.replace("_", "-")
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        converter = date.fromisoformat if param_type is date else param_type
        if name == "spark":
            continue
        if param_type is Settings:
            _add_options(parser, Settings)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True)
        else:
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
