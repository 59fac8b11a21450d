"""Run a predefined corpus query: `python -m shoppulse.llm NAME --data-dir IN --output OUT`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoppulse.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv` on the current Spark session, or on a new one."""
    parser = argparse.ArgumentParser(
        "shoppulse.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            query_parser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            query_parser.add_argument(
                "--data-dir", required=True, help="the folder of tables"
            )
            query_parser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            query_parser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("shoppulse.llm").getOrCreate()
    options.query(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
