"""Saved search requests: ``request_id``, ``film_id``, ``similarity_threshold`` and ``top_n``.

A request targets the first row for its film. Its candidates are all rows with a different or null
id. Requests for the same film are scored once, then filtered by each request's parameters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.operators.cleaning import deduplicate_films
from filmloom.scaling.ranking import largest, top_n_per_group

# Defaults for null request parameters.
DEFAULT_FILM_ID = 1
DEFAULT_THRESHOLD = 0.5
DEFAULT_TOP_N = 10


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null parameters with defaults. A NaN threshold is preserved and matches nothing."""
    defaults = {
        "film_id": DEFAULT_FILM_ID,
        "similarity_threshold": DEFAULT_THRESHOLD,
        "top_n": DEFAULT_TOP_N,
    }
    return requests.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def get_target_films(requests: DataFrame, films: DataFrame) -> DataFrame:
    """Return each requested film, with ``film_id`` and its lowest threshold as ``floor``."""
    min_thresholds = requests.groupBy(F.col("film_id").alias("id")).agg(
        F.min("similarity_threshold").alias("floor")
    )
    return deduplicate_films(films.join(min_thresholds, "id")).withColumnRenamed(
        "id", "film_id"
    )


def is_candidate() -> Column:
    """Return a null-safe predicate that a row's ``id`` differs from the target ``film_id``."""
    return ~F.col("id").eqNullSafe(F.col("film_id"))


def filter_by_threshold(matches: DataFrame, score_column: str) -> DataFrame:
    """Keep matches whose score is at or above their request's threshold."""
    return matches.filter(F.col(score_column) >= F.col("similarity_threshold"))


def rank_matches(
    requests: DataFrame, scored_candidates: DataFrame, score_column: str
) -> DataFrame:
    """Return each request's ``top_n`` matches with ``match_rank``, breaking ties by line number."""
    order_by = [-F.col(score_column), "line_no"]
    top_matches = top_n_per_group(
        scored_candidates,
        ["film_id"],
        order_by,
        largest(requests, "top_n"),
        "match_rank",
    )
    return top_matches.join(requests, "film_id").filter(
        F.col("match_rank") <= F.col("top_n")
    )
