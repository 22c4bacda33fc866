"""``python -m chunkyard.llm NAME DATA_DIR OUTPUT`` writes a corpus query's result to Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from chunkyard.llm import queries
from chunkyard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    registry = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m chunkyard.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in registry.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=list(registry), metavar="NAME", help="one of those below"
    )
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    registry[args.name](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
