"""Run a predefined corpus query and write its result: ``python -m changelake.llm QUERY CORPUS OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from changelake.llm import queries
from changelake.plans.catalog import discover_queries
from changelake.session import build_session

QUERIES = {
    name: query
    for name, query in discover_queries(queries).items()
    if query is not queries.read_table
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m changelake.llm", description="Run a query over a corpus folder."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(args.query), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
