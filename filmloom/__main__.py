"""Run the batch jobs: ``python -m filmloom all --csv films.csv --schema schema.json``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from filmloom.plans.jobs import COMMANDS, FEATURED_DIRECTOR, CatalogJobs
from filmloom.plans.loading import CsvCatalog, ParquetCatalog
from filmloom.session import build_session
from filmloom.similarity.index import INDEX_THRESHOLD
from filmloom.sources import files
from filmloom.sources.outputs import Output

logger = logging.getLogger("filmloom")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "filmloom", description="Load and analyse a film catalog."
    )
    add_arg = parser.add_argument
    add_arg("command", type=str.lower, choices=COMMANDS)
    add_source_arg = parser.add_mutually_exclusive_group(required=True).add_argument
    add_source_arg("--csv", help="CSV file, folder or glob; each file has a header")
    add_source_arg("--parquet", help="Parquet table of films, in place of CSV files")
    add_arg(
        "--schema", help="JSON schema of the CSV files; without one, types are inferred"
    )
    add_arg(
        "--output",
        default="output",
        help="folder for all outputs (default: %(default)s)",
    )
    add_arg(
        "--stop-words",
        help="text file of words to ignore (default: Spark's English list)",
    )
    add_arg(
        "--director",
        default=FEATURED_DIRECTOR,
        help="director that the standard reports feature",
    )
    add_arg(
        "--min-cosine",
        type=float,
        default=INDEX_THRESHOLD,
        help="lowest cosine in the index",
    )
    add_arg(
        "--date-format",
        action="append",
        default=[],
        help="further format of release dates",
    )
    add_arg(
        "--rebuild",
        action="store_true",
        help="write new versions of complete outputs too",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 1 if an input is missing or any job failed."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    source = CsvCatalog(args.csv, args.schema, args.date_format)
    if args.parquet:
        source = ParquetCatalog(args.parquet, args.date_format)
    try:
        stop_words = None
        if args.stop_words:
            files.require_input(spark, args.stop_words, "Stop list")
            stop_words = files.read_text(spark, args.stop_words).lower().split()
        output = Output(spark, args.output)
        jobs = CatalogJobs(
            source, output, stop_words, args.director, args.rebuild, args.min_cosine
        )
        failed = jobs.run(args.command)
    except FileNotFoundError as error:
        logger.error("%s", error)
        return 1
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
