"""Apply one corpus operator to a folder of tables, and write its whole result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airseries.llm import queries
from airseries.session import build_session

_QUERIES = (
    queries.line_quality_rules,
    queries.ordinal_quality_grades,
    queries.license_digest_scan,
    queries.template_line_dedup,
    queries.repeated_passage_dedup,
    queries.simhash_classes,
    queries.benchmark_overlap,
    queries.recurrent_lm_scores,
    queries.retrieval_packing,
    queries.arrow_token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line."""
    parser = ArgumentParser(prog="airseries.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
