"""Run a corpus query and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from barrelbook.llm import queries
from barrelbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m barrelbook.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, metavar="PATH", help="corpus folder"
            )
            subparser.add_argument(
                "--output", required=True, metavar="PATH", help="new folder"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
