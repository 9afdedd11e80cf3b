"""Run one corpus job: `python -m tillmart.llm <job> --data-dir <folder> --save-to <new folder>`."""

import argparse
from collections.abc import Sequence

from tillmart.llm import jobs
from tillmart.session import build_session
from tillmart.storage.scratch import discarding_intermediates

JOBS = (
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.page_languages,
    jobs.url_verdicts,
    jobs.document_licenses,
    jobs.secret_findings,
    jobs.simhash_duplicates,
    jobs.embedding_duplicates,
    jobs.source_mix,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write its result as Parquet, and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        prog="python -m tillmart.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="holds one <table>.parquet per table"
        )
        subparser.add_argument(
            "--save-to", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with discarding_intermediates(spark):
        args.job(spark, args.data_dir).write.parquet(args.save_to)


if __name__ == "__main__":
    main()
