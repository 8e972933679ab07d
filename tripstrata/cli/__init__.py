"""Command-line interface. Each job is a subcommand that can be run manually or by a scheduler."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripstrata.cli import loads, reports, streams, upkeep
from tripstrata.cli.invocation import CommandContext


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tripstrata", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (loads, streams, upkeep, reports):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command in the given SparkSession or a new one. Job errors propagate to the caller."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripstrata").setLevel(logging.INFO)
    args.handler(CommandContext(args, spark))


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
