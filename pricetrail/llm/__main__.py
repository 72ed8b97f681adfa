"""Run a training-data query over exported tables and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pricetrail.llm import queries
from pricetrail.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified by the command-line arguments."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        "pricetrail.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="query",
        help="one of those listed below",
    )
    parser.add_argument("tables", help="folder of the exported tables")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--master", help="where to run, unless spark-submit decides")
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.query](build_session(args.master), args.tables)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
