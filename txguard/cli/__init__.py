"""CLI entry point: ``python -m txguard <command>`` or ``spark-submit txguard/__main__.py``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txguard.cli.commands import COMMANDS
from txguard.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "txguard", description="Fraud screening for wallet payments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_sets in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_options in option_sets:
            add_options(subparser)

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txguard").setLevel(logging.INFO)
    args.command(spark or build_session(), args)
