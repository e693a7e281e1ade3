"""Command-line interface with one subcommand per job.

Every job runs against a lake. With `--inputs`, the tables in that directory override the
lake's own catalogs, saved responses and Bronze tables.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from econlake.cli.arguments import COMMON_ARGS, Invocation
from econlake.cli.commands import COMMANDS
from econlake.plans.lake import Lake
from econlake.queries.registry import QUERIES
from econlake.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="econlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, kwargs in (COMMON_ARGS | options).items():
            subparser.add_argument(name, **kwargs)
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(func)}" for name, func in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code, which is 1 if a data quality check failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("econlake").setLevel(logging.INFO)
    passed = args.command(
        Invocation(Lake(spark or build_session(), args.lake, args.parts), args)
    )
    return 1 if passed is False else 0
