"""Command-line interface: ``python -m plumbline COMMAND --option value``.

Each command is a function. Its keyword parameters define the options and its docstring provides
the help text.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import NoReturn, get_args

from plumbline.cli import data_commands, model_commands
from plumbline.session import get_spark_session

# argparse defaults to exit code 2, which is reserved here for a blocked promotion.
USAGE_ERROR = 64

COMMANDS = (*model_commands.COMMANDS, *data_commands.COMMANDS)


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(USAGE_ERROR, f"{self.prog}: error: {message}\n")


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option, annotation = (
            "--" + parameter.name.replace("_", "-"),
            parameter.annotation,
        )
        if annotation is bool:
            parser.add_argument(option, action="store_true")
            continue
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            option,
            type=next(
                (t for t in (annotation, *get_args(annotation)) if t in (int, float)),
                str,
            ),
            nargs="+" if annotation == Sequence[str] else None,
            required=is_required,
            default=None if is_required else parameter.default,
            help=(
                "default: %(default)s"
                if not is_required and parameter.default
                else None
            ),
        )


def build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="plumbline", description="Spark jobs around a property-price model."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=help_text.splitlines()[0],
            description=help_text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    return options.pop("command")(get_spark_session(), **options) or 0
