"""Run one corpus query on a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from skyetl.llm import queries
from skyetl.runtime import build_session, own_scratch

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the query."""
    parser = argparse.ArgumentParser(prog="python -m skyetl.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--input", required=True, help="folder with one Parquet table per input"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(args.query)
    with own_scratch(spark):
        QUERIES[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
