"""Subcommand registration and shared command-line options."""

import argparse
from collections.abc import Callable, Sequence

from chunkyard.operators.splitting import DEFAULT_CHUNKS, DEFAULT_SEED
from chunkyard.plans.retries import PAUSE_SECONDS, RETRIES
from chunkyard.plans.staging import FORMATS


class _KeyValueAction(argparse.Action):
    """Parses ``NAME=VALUE`` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None):
        if malformed := [pair for pair in values if "=" not in pair]:
            raise argparse.ArgumentError(
                self, f"expected {self.metavar}, not {malformed[0]!r}"
            )
        setattr(namespace, self.dest, dict(pair.rsplit("=", 1) for pair in values))


class _ColumnsOrAllAction(argparse.Action):
    """Stores the given column names, or ``True`` if the option is passed without values."""

    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, values or True)


_COLUMN_LIST_KWARGS = {"nargs": "+", "metavar": "COLUMN"}
_KEY_VALUE_KWARGS = {"nargs": "+", "action": _KeyValueAction, "default": {}}

SHARED_OPTIONS = {
    "--chunks": {"type": int, "default": DEFAULT_CHUNKS, "help": "number of chunks"},
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of all random draws",
    },
    "--order-by": {
        **_COLUMN_LIST_KWARGS,
        "help": "columns that order the rows uniquely",
    },
    "--columns": {
        **_COLUMN_LIST_KWARGS,
        "help": "the columns that the CSV files are expected to have",
    },
    "--compared": {
        **_COLUMN_LIST_KWARGS,
        "help": "columns that decide whether two rows are equal",
    },
    "--types": {
        **_KEY_VALUE_KWARGS,
        "metavar": "COLUMN=TYPE",
        "help": "CSV columns that do not stay text",
    },
    "--csv-options": {
        **_KEY_VALUE_KWARGS,
        "metavar": "OPTION=VALUE",
        "help": "for Spark's CSV reader",
    },
    "--retries": {
        "type": int,
        "default": RETRIES,
        "help": "further attempts after a failure",
    },
    "--pause": {
        "type": float,
        "default": PAUSE_SECONDS,
        "help": "seconds before each of them",
    },
    "--format": {"dest": "data_format", "choices": FORMATS, "default": "csv"},
    "--distinct": {
        "nargs": "*",
        "action": _ColumnsOrAllAction,
        "default": False,
        "metavar": "COLUMN",
        "help": "keep only the first of rows that are equal in these columns, or in all",
    },
}


class Commands:
    """Registers subcommands on an argument parser."""

    def __init__(self, parser: argparse.ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, usage: str, handler: Callable, summary: str, required: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        """Add a subcommand that calls ``handler`` with a SparkSession and keyword arguments.

        ``usage`` lists the command name, its positional arguments and its optional shared options.
        ``required`` lists its mandatory shared options.
        """
        name, *arguments = usage.split()
        subparser = self._parsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **SHARED_OPTIONS.get(argument, {}))
        for option in required:
            subparser.add_argument(option, required=True, **SHARED_OPTIONS[option])
        return subparser
