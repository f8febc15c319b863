"""Assign films to genres and genre folders."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.genres import genre_tokens, safe_name
from filmloom.operators import statistics
from filmloom.scaling.joins import with_matching_substrings
from filmloom.sources.scratch import materialize

GenreMatch = Literal["substring", "token"]


def _with_genres(films: DataFrame, match: GenreMatch) -> tuple[DataFrame, Column]:
    if match == "token":
        return films, genre_tokens(F.col("genres"))
    if match == "substring":
        catalog_genres = statistics.distinct_genres(films)
        return with_matching_substrings(
            films, "genres", catalog_genres, "_genres"
        ), F.col("_genres")
    raise ValueError(f"match must be 'substring' or 'token', not {match!r}")


def genre_membership(films: DataFrame, match: GenreMatch = "substring") -> DataFrame:
    """Explode films into one row per film and ``genre``.

    With ``substring``, a film matches every catalog genre contained in its ``genres`` string, so
    Musical also matches Music. With ``token``, it matches only the genres it lists.
    """
    df, genres = _with_genres(films, match)
    return df.withColumn("genre", F.explode(F.array_distinct(genres))).drop("_genres")


def folder_membership(films: DataFrame, match: GenreMatch = "substring") -> DataFrame:
    """Explode films like :func:`genre_membership`, but into one row per distinct folder name."""
    df, genres = _with_genres(films, match)
    folders = F.array_distinct(F.transform(genres, safe_name))
    return df.withColumn("genre", F.explode(folders)).drop("_genres")


def genre_distribution_by_genre(films: DataFrame) -> DataFrame:
    """Compute the genre distribution and top ten genres of the films in each ``genre_filter``."""
    group_cols = ["genre_filter"]
    counts_df = materialize(statistics.aggregate_counts(films, "genres"))
    membership_df = genre_membership(counts_df).withColumnRenamed(
        "genre", "genre_filter"
    )
    distribution_df = materialize(
        statistics.genre_distribution(membership_df, group_cols)
    )
    ranks_df = statistics.top_genres(distribution_df, group=group_cols).drop(
        "occurrences"
    )
    return (
        distribution_df.join(ranks_df, [*group_cols, "genre"], "left")
        .join(statistics.total_films(membership_df, group_cols), group_cols)
        .drop("first_seen")
    )
