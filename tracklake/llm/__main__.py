"""Run one corpus report over a folder of tables and store it as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tracklake.llm import queries
from tracklake.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the report selected on the command line. Fails if the output directory already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m tracklake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="REPORT")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of documents, pages and benchmark"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the report"
        )
    args = parser.parse_args(argv)
    QUERIES[args.report](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
