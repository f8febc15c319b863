"""The three batch jobs: ETL, standard reports and similarity reports.

Each output is written to its own subdirectory of a shared root. Jobs are idempotent: they build
only incomplete outputs, so rerunning an interrupted job resumes it without repeating work.
"""

import logging
import re
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from filmloom.operators.cleaning import (
    add_derived_columns,
    clean_films,
    with_line_numbers,
)
from filmloom.operators.genre_membership import folder_membership
from filmloom.operators.quality import quality_report
from filmloom.plans import reports
from filmloom.plans.loading import CsvCatalog, ParquetCatalog
from filmloom.session import run_concurrently
from filmloom.similarity.index import INDEX_THRESHOLD, FilmVectors, similarity_index
from filmloom.similarity.tfidf import english_stop_words
from filmloom.sources.genre_folders import GenreFolders
from filmloom.sources.outputs import Output, read_table, write_table
from filmloom.sources.reports import Report, write_report
from filmloom.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

BUILT, SKIPPED = "built", "skipped"
JOBS = ("etl", "queries", "similarity")
COMMANDS = (*JOBS, "all")

# Parameters for the standard reports.
FEATURED_DIRECTOR = "Christopher Nolan"
FEATURED_GENRES = ("Action", "Drama")
YEAR_RANGES = ((2000, 2010), (1990, 2000))
ACCLAIMED_FILM_CONDITIONS = (
    {"column": "rating", "operator": "greater_than", "value": 8.0},
    {"column": "release_year", "operator": "between", "value": [2000, 2010]},
)
SIMILARITY_SEARCHES = (
    {"film_id": 1, "threshold": 0.7, "top_n": 5},
    {"film_id": 2, "threshold": 0.6, "top_n": 10},
)
FEATURED_YEARS = (2000, 2020)
FEATURED_NUM_RECOMMENDATIONS = 15

ReportBuilder = Callable[[DataFrame], Report]


def featured_preferences(director: str) -> dict:
    """Return the user preferences for the standard recommendations report."""
    return {
        "preferred_genres": FEATURED_GENRES,
        "preferred_directors": [director],
        "preferred_years": FEATURED_YEARS,
    }


def standard_reports(director: str) -> dict[str, ReportBuilder]:
    """Return the eight genre, director, year and custom report builders, keyed by output name."""
    builders = {"genre_analysis": reports.genre_report}
    for genre in FEATURED_GENRES:
        builders[f"genre_analysis_{genre}"] = partial(reports.genre_report, genre=genre)
    builders["director_analysis"] = reports.director_report
    sanitized_name = re.sub(r"[][{}*?:/\\]", "_", f"director_analysis_{director}")
    builders[sanitized_name] = partial(reports.director_report, director=director)
    for start, end in YEAR_RANGES:
        builders[f"year_analysis_{start}_{end}"] = partial(
            reports.year_range_report, start_year=start, end_year=end
        )
    builders["custom_query_results"] = partial(
        reports.custom_query_report, conditions=ACCLAIMED_FILM_CONDITIONS
    )
    return builders


def similarity_reports(
    director: str, stop_words: Collection[str]
) -> dict[str, ReportBuilder]:
    """Return builders for the two searches, recommendations and patterns, keyed by output name."""
    builders = {
        f"similar_films_{search['film_id']}": partial(
            reports.similar_films_report, stop_words=stop_words, **search
        )
        for search in SIMILARITY_SEARCHES
    }
    builders["recommendations"] = partial(
        reports.recommendations_report,
        preferences=featured_preferences(director),
        num_recommendations=FEATURED_NUM_RECOMMENDATIONS,
    )
    builders["similarity_patterns"] = reports.patterns_report
    return builders


class CatalogJobs:
    """Batch jobs for one catalog, sourced from CSV files, Parquet files or a typed DataFrame.

    Each job returns the status of each output: ``built`` or ``skipped``. Set ``rebuild`` to also
    write new versions of outputs from earlier runs, which is required after the source changes.
    """

    def __init__(
        self,
        source: CsvCatalog | ParquetCatalog | DataFrame,
        output: Output,
        stop_words: Collection[str] | None = None,
        director: str = FEATURED_DIRECTOR,
        rebuild: bool = False,
        index_threshold: float = INDEX_THRESHOLD,
    ):
        self.source = source
        self.output = output
        self.spark = output.spark
        self.stop_words = english_stop_words() if stop_words is None else stop_words
        self.director = director
        self.rebuild = rebuild
        self.index_threshold = index_threshold
        self._built: set[str] = set()

    def run(self, command: str) -> list[str]:
        """Run one job or ``all``, continuing on failure. Return the names of the failed jobs."""
        if command not in COMMANDS:
            raise ValueError(
                f"Unknown command {command!r}; use one of {', '.join(COMMANDS)}"
            )
        self._check_source()
        failed_jobs = []
        for job in JOBS if command == "all" else [command]:
            try:
                getattr(self, job)()
            except Exception:
                logger.exception("Job %s failed", job)
                failed_jobs.append(job)
        return failed_jobs

    def load(self) -> dict[str, str]:
        """Write the cleaned films, then the main dataset that all downstream outputs read."""
        self._check_source()
        statuses = {
            "films": self._ensure(
                "films", lambda dest: write_table(self._clean(), dest)
            )
        }
        statuses["main_dataset"] = self._ensure(
            "main_dataset",
            lambda dest: write_table(
                add_derived_columns(read_table(self.output / "films")), dest
            ),
        )
        return statuses

    def etl(self) -> dict[str, str]:
        """Load the catalog and write its genre partitions, similarity index and quality report."""

        def write_index(films: DataFrame, dest: Output) -> None:
            vectors = FilmVectors.fit(films, self.stop_words)
            write_table(
                similarity_index(vectors, self.index_threshold).hint("rebalance"), dest
            )

        return self._from_main_dataset(
            {
                "genres": lambda films, dest: GenreFolders(dest).publish(
                    folder_membership(films)
                ),
                "similarity_index": write_index,
                "quality_report": partial(_write_report, quality_report),
            }
        )

    def queries(self) -> dict[str, str]:
        """Write the eight standard reports, loading the catalog first if needed."""
        return self.write_reports(standard_reports(self.director))

    def similarity(self) -> dict[str, str]:
        """Write the four similarity reports, loading the catalog first if needed."""
        return self.write_reports(similarity_reports(self.director, self.stop_words))

    def write_reports(self, builders: Mapping[str, ReportBuilder]) -> dict[str, str]:
        """Write reports from the main dataset, given their builders keyed by output name."""
        return self._from_main_dataset(
            {
                name: partial(_write_report, builder)
                for name, builder in builders.items()
            }
        )

    def _from_main_dataset(
        self, writers: Mapping[str, Callable[[DataFrame, Output], object]]
    ) -> dict[str, str]:
        statuses = self.load()
        films = read_table(self.output / "main_dataset")
        actions = {
            name: partial(self._ensure, name, partial(writer, films))
            for name, writer in writers.items()
        }
        return statuses | run_concurrently(self.spark, actions)

    def _ensure(self, name: str, writer: Callable[[Output], object]) -> str:
        dest = self.output / name
        if name in self._built or (dest.is_complete() and not self.rebuild):
            return SKIPPED
        with scratch_scope():
            writer(dest)
        self._built.add(name)
        logger.info("Built %s", dest.path)
        return BUILT

    def _check_source(self) -> None:
        if not isinstance(self.source, DataFrame):
            self.source.check(self.spark)

    def _clean(self) -> DataFrame:
        if isinstance(self.source, DataFrame):
            return clean_films(with_line_numbers(self.source))
        return self.source.read_films(self.spark)


def _write_report(builder: ReportBuilder, films: DataFrame, output: Output) -> None:
    write_report(builder(films), output)
