"""Run one corpus operator with its production settings: ``python -m gradeloom.llm``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gradeloom.llm import queries
from gradeloom.session import build_session

REPORTS = (
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.archived_pages,
    queries.page_articles,
    queries.exact_copies,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.spelling_variants,
    queries.repaired_conversations,
    queries.pseudo_likelihoods,
    queries.sentence_pieces,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report in the active Spark session or a new one, and write it as Parquet."""
    parser = argparse.ArgumentParser(
        "gradeloom.llm", description="Report on a whole corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        subparser.add_argument("data", help="the folder with the Parquet tables")
        subparser.add_argument("output", help="a new folder for the report")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.report(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
