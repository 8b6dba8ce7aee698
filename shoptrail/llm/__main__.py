"""Run one corpus query on a folder of tables and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.llm import queries

_QUERIES = (
    queries.page_main_texts,
    queries.document_languages,
    queries.document_licenses,
    queries.quality_scores,
    queries.text_near_duplicates,
    queries.embedding_near_duplicates,
    queries.benchmark_overlaps,
    queries.document_token_counts,
    queries.source_mix,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query. The Spark session is configured through ``spark-submit``."""
    parser = argparse.ArgumentParser(prog="shoptrail.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--tables", required=True, help="folder with the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("shoptrail.llm").config(
        "spark.ui.enabled", False
    )
    args.query(builder.getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
