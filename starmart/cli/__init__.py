"""The `starmart` CLI: batch builds, streaming jobs, data quality checks and reports."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

import starmart
from starmart.cli import builds, reports
from starmart.session import build_session


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart",
        description=starmart.__doc__,
        epilog="@FILE stands for the arguments in FILE, one to a line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    builds.add_commands(subparsers)
    reports.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if one is needed and none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(starmart.__name__).setLevel(logging.INFO)
    try:
        if options.needs_spark:
            options.run(
                spark or build_session(settings=dict(options.conf or ())), options
            )
        else:
            options.run()
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"starmart: {error}", file=sys.stderr)
        return 1
    return 0
