"""Run a predefined query from this package: ``python -m repomart.llm NAME --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from repomart.llm import queries
from repomart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="repomart.llm", description="Apply one operator to all documents."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        build_session(f"repomart {args.name}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
