"""``python -m starshelf.llm QUERY DATA_DIR NEW_FOLDER`` writes the result of a corpus query as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from starshelf.llm import queries
from starshelf.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starshelf.llm", description="Prepare training text on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0].replace("``", "")
            )
            subparser.add_argument(
                "data_dir", help="a folder with one <table>.parquet per input"
            )
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
