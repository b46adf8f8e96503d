"""Run one corpus operator on a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from streamledger.llm import queries
from streamledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m streamledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if inspect.getmodule(query) is queries and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(query).splitlines()[0]
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("data_dir", help="the folder of input tables")
            subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("streamledger-corpus")
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
