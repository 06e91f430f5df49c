"""Run a corpus query from the command line: python -m restframe.llm QUERY --data FOLDER --output FOLDER."""

import argparse
from collections.abc import Sequence

from restframe.llm import queries
from restframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in queries.QUERIES}
    parser = argparse.ArgumentParser(prog="restframe.llm", description=queries.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        build_session(f"restframe {args.query}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
