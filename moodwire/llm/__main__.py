"""Run a corpus query on the standard tables and write the result under the query's name."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from moodwire.llm import queries
from moodwire.session import build_session
from moodwire.storage.outputs import overwrite_table

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m moodwire.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--tables", required=True, help="holds each table as <name>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="gets a subfolder for the result"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"moodwire {args.name}")
    overwrite_table(QUERIES[args.name](spark, args.tables), args.output, args.name)


if __name__ == "__main__":
    main()
