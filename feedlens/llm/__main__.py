"""Run a corpus query against a directory of tables. See `python -m feedlens.llm --help`."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from feedlens.llm.queries import QUERIES
from feedlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m feedlens.llm", description="Run one corpus query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of tables called NAME.parquet"
        )
        subparser.add_argument(
            "--output", help="new folder for the result, which is else printed"
        )
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
