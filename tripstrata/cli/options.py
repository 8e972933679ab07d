"""Command registration helpers and shared CLI options."""

import argparse
import inspect
from collections.abc import Callable
from typing import Any

from tripstrata.schemas import RIDES_TOPIC

Option = Callable[[argparse.ArgumentParser], Any]
Handler = Callable[..., None]


class CommandGroup:
    """A registry of command handlers. Each handler's docstring is used as its help text."""

    def __init__(self):
        self._commands: list[tuple[str, tuple[Option, ...], Handler]] = []

    def add(self, name: str, *options: Option) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a command with the given name and options."""

        def register(handler: Handler) -> Handler:
            self._commands.append((name, options, handler))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser for each registered command."""
        for name, options, handler in self._commands:
            help_text = inspect.getdoc(handler)
            parser = subparsers.add_parser(
                name, help=help_text.splitlines()[0], description=help_text
            )
            parser.set_defaults(handler=handler)
            combine_options(*options)(parser)


def option(*flags: str, **kwargs: Any) -> Option:
    """Define an option with the same arguments as `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def combine_options(*options: Option) -> Option:
    """Combine multiple options into one."""
    return lambda parser: [add_option(parser) for add_option in options]


def offsets(text: str) -> dict[int, int]:
    """Parse a string such as `0=120,1=87` into a partition-to-offset mapping."""
    pairs = (entry.split("=") for entry in text.split(","))
    return {int(partition): int(offset) for partition, offset in pairs}


def folder(name: str, help_text: str) -> Option:
    """Define a required folder option."""
    return option(f"--{name}", required=True, metavar="FOLDER", help=help_text)


def tables(*layers: str) -> Option:
    """Define the table location options: a shared root and per-layer overrides."""
    return combine_options(
        option(
            "--root", help="the folder with all tables, or db:[PREFIX] for the database"
        ),
        *(
            option(
                f"--{layer}",
                metavar="TABLE",
                help="a folder or db:NAME, if not under the root",
            )
            for layer in layers
        ),
    )


def log(topic: str = RIDES_TOPIC) -> Option:
    """Define the log location and topic options."""
    return combine_options(
        option(
            "--log", required=True, help="a folder of records, or kafka://HOST:PORT"
        ),
        option("--topic", default=topic, help="default: %(default)s"),
    )


PAGE_SIZE = option(
    "--page-size",
    type=int,
    help="rows (silver) or ids (gold) per commit; default: all at once",
)
NAN_AS_NULL = option(
    "--nan-as-null", action="store_true", help="store NaN and infinity as null"
)
OUTPUT_OPTIONS = combine_options(
    option(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    ),
    option(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise print so many rows",
    ),
)
