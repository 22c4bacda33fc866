"""Command-line interface. Failed jobs exit with a non-zero status so schedulers can detect them."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from chunkyard.cli import conversion, reports, tables
from chunkyard.cli.arguments import Commands
from chunkyard.session import build_session

MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_CHARS = 120


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and show the first rows if it returns a DataFrame."""
    parser = argparse.ArgumentParser(
        prog="chunkyard", description="Spark jobs for a CSV lake."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = Commands(parser)
    for module in (conversion, tables, reports):
        module.register(commands)
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chunkyard").setLevel(logging.INFO)
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    result = options.pop("command")(spark, **options)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_CHARS)
