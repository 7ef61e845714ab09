"""CLI entry point: `python -m tillbook.llm QUERY --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillbook.llm import queries
from tillbook.session import build_session
from tillbook.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus query and write the result to a table named after the query."""
    parser = argparse.ArgumentParser(
        prog="python -m tillbook.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name in queries.__all__:
        summary = inspect.getdoc(getattr(queries, name)).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary.replace("%", "%%"))
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="where the result is written"
        )
    args = parser.parse_args(argv)

    spark = build_session()
    result_df = getattr(queries, args.query)(spark, args.data)
    OutputFolder(spark, args.output).table(args.query).replace(result_df).show(
        truncate=60
    )


if __name__ == "__main__":
    main()
