"""Run one corpus query over a corpus folder."""

import argparse
from collections.abc import Sequence

from wishlens.llm.queries import QUERIES
from wishlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments, run the query, and write or show the result."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="wishlens.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
