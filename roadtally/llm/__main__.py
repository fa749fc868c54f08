"""Run one text job on a folder of tables, and store its result as a new Parquet table."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadtally.errors import InputError
from roadtally.llm import queries
from roadtally.session import build_session
from roadtally.sources import filesystem

JOBS = (
    queries.url_verdicts,
    queries.page_texts,
    queries.document_licenses,
    queries.quality_verdicts,
    queries.resampled_quality,
    queries.toxicity_scores,
    queries.near_copy_components,
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    queries.token_file_checksums,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m roadtally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder of documents.parquet and the other text tables"
        )
        subparser.add_argument(
            "result", help="where the result goes; it must not exist yet"
        )
        if job is queries.token_file_checksums:
            subparser.add_argument(
                "output_dir",
                help="the folder in which the token files are written, as tokens/",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return its exit code: 2 if an input is missing or the result path already exists."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    spark = spark or build_session()
    try:
        if filesystem.exists(spark, result_path):
            raise InputError(f"{result_path} exists already.")
        job(spark, **options).write.parquet(result_path)
    except InputError as error:
        print(error, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
