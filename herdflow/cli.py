"""Command-line interface. Options are derived from the function signatures in ``commands``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from herdflow.commands import COMMANDS
from herdflow.errors import NotEnoughDataError
from herdflow.session import build_session

log = logging.getLogger("herdflow")

_PARSERS = {int: int, date: date.fromisoformat, datetime | None: datetime.fromisoformat}


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    if annotation is bool:
        options = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is Literal:
        options = {"choices": get_args(annotation)}
    elif get_origin(annotation) is Sequence:
        options = {"nargs": "+", "type": get_args(annotation)[0]}
    else:
        options = {"type": _PARSERS.get(annotation, str)}
    if parameter.default is parameter.empty:
        return {**options, "required": True}
    return {**options, "default": parameter.default, "help": "default: %(default)s"}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "herdflow", description="Dairy-herd telemetry on Spark."
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command, master, max_rows = (
        options.pop(name) for name in ("command", "master", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = command(build_session(master), **options)
    except (NotEnoughDataError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
    elif result is not None:
        print(result)
    return 0
