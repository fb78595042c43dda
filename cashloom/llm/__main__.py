"""Command-line interface for the corpus preparation jobs."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cashloom.llm import queries
from cashloom.session import build_session
from cashloom.sources.outputs import write_table

JOBS = (
    queries.quality_rules,
    queries.language_id,
    queries.toxicity_scores,
    queries.secret_scans,
    queries.ngram_jaccard_join,
    queries.embedding_near_dedup,
    queries.substring_dedup,
    queries.warc_revisits,
    queries.source_mixture,
    queries.sentencepiece_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result to ``<output>/<job>``, and show the first rows."""
    parser = argparse.ArgumentParser(prog="python -m cashloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder with one <table>.parquet per table"
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    job_kwargs = (
        {"output": f"{args.output}/archives"}
        if args.job is queries.warc_revisits
        else {}
    )
    write_table(
        args.job(spark, args.data, **job_kwargs), f"{args.output}/{args.name}"
    ).show(truncate=60)


if __name__ == "__main__":
    main()
