"""Report builders for the main dataset. Each returns named sections for ``write_report``.

A report scans the films once, materializes a compact scratch table and derives its sections from
it. Where row order breaks ties, films without ``line_no`` are ordered by id.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.films import FIRST_YEAR, LAST_YEAR, feature_text
from filmloom.operators import filters, recommendations, statistics
from filmloom.operators.cleaning import with_line_numbers
from filmloom.scaling.joins import with_totals
from filmloom.session import run_concurrently
from filmloom.similarity import requests, tfidf, weighted
from filmloom.similarity.groups import GROUP_THRESHOLD, similarity_groups
from filmloom.sources.reports import Report
from filmloom.sources.scratch import materialize


def _parameter_columns(**values: Any) -> dict[str, Column]:
    """Convert Python values to variant columns so that reports write them as native JSON."""
    return {
        name: F.try_parse_json(F.lit(json.dumps(value, default=str)))
        for name, value in values.items()
    }


def _genre_sections(counts: DataFrame) -> Report:
    distribution = statistics.genre_distribution(counts)
    return {
        "genre_distribution": distribution.drop("first_seen"),
        "top_genres": statistics.top_genres(distribution),
    }


def genre_report(films: DataFrame, genre: str = "") -> Report:
    """Report the genre distribution of films matching a genre pattern, or of all films."""
    filtered_df = with_line_numbers(filters.filter_genre(films, genre))
    counts = materialize(statistics.aggregate_counts(filtered_df, "genres"))
    summary = statistics.total_films(counts).withColumns(
        _parameter_columns(genre=genre)
    )
    return {"summary": summary, **_genre_sections(counts)}


def director_report(films: DataFrame, director: str = "") -> Report:
    """Report film counts and active years for directors matching a pattern, or all directors."""
    filtered_df = with_line_numbers(filters.filter_director(films, director))
    counts = materialize(
        statistics.aggregate_counts(filtered_df, "director", "release_year")
    )
    directors = statistics.director_statistics(counts)
    totals = directors.agg(F.count("*").alias("total_directors"))
    summary = with_totals(totals, statistics.total_films(counts))
    return {
        "summary": summary.withColumns(_parameter_columns(director=director)),
        "director_statistics": directors,
        "top_directors_by_film_count": statistics.top_directors(directors),
    }


def year_range_report(
    films: DataFrame, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR
) -> Report:
    """Report films per year and the genre distribution for an inclusive year range."""
    filtered_df = with_line_numbers(
        filters.filter_year_range(films, start_year, end_year)
    )
    counts = materialize(
        statistics.aggregate_counts(filtered_df, "release_year", "genres")
    )
    parameters = _parameter_columns(year_range={"start": start_year, "end": end_year})
    return {
        "summary": statistics.total_films(counts).withColumns(parameters),
        "films_per_year": statistics.films_per_year(counts),
        **_genre_sections(counts),
    }


def custom_query_report(
    films: DataFrame, conditions: Sequence[filters.Condition] = ()
) -> Report:
    """Report the films that match all conditions, keeping every column."""
    matches = filters.filter_conditions(films, conditions)
    total = matches.agg(F.count("*").alias("total_films_found"))
    return {
        "summary": total.withColumns(_parameter_columns(query_conditions=conditions)),
        "films": matches,
    }


def similar_films_report(
    films: DataFrame,
    stop_words: Collection[str],
    film_id: int = requests.DEFAULT_FILM_ID,
    threshold: float = requests.DEFAULT_THRESHOLD,
    top_n: int | None = requests.DEFAULT_TOP_N,
) -> Report:
    """Report the films most similar to a target film.

    An unknown id yields a null target and no matches.
    """
    films = with_line_numbers(films)
    scored = weighted.score_against_target(films, stop_words, film_id, threshold)
    matches = materialize(weighted.top_similar(scored, top_n))
    target = filters.film_by_id(weighted.select_scored_columns(films), film_id)
    summary = matches.agg(F.count("*").alias("total_similar_films")).withColumns(
        {
            "target_film": target.select(F.struct("*")).scalar(),
            **_parameter_columns(
                film_id=film_id, similarity_threshold=threshold, top_n=top_n
            ),
        }
    )
    return {"summary": summary, "similar_films": matches}


def _groups_report(
    films: DataFrame,
    stop_words: Collection[str],
    threshold: float,
    **filter_params: str
) -> Report:
    films = with_line_numbers(films)
    members = materialize(similarity_groups(films, stop_words, threshold))
    group_count = members.agg(
        F.coalesce(F.max("group_id") + 1, F.lit(0)).alias("total_groups")
    )
    summary = with_totals(statistics.total_films(films), group_count)
    features = feature_text(
        name for name in tfidf.GROUP_COLUMNS if name in films.columns
    )
    return {
        "summary": summary.withColumns(
            _parameter_columns(**filter_params, threshold=threshold)
        ),
        "similarity_groups": members.join(films.drop("id"), "line_no").withColumn(
            "features", features
        ),
    }


def genre_groups_report(
    films: DataFrame,
    stop_words: Collection[str],
    genre: str,
    threshold: float = GROUP_THRESHOLD,
) -> Report:
    """Report similarity groups among the films matching a genre pattern."""
    return _groups_report(
        filters.filter_genre(films, genre), stop_words, threshold, genre=genre
    )


def director_groups_report(
    films: DataFrame,
    stop_words: Collection[str],
    director: str,
    threshold: float = GROUP_THRESHOLD,
) -> Report:
    """Report similarity groups among the films matching a director pattern."""
    filtered_df = filters.filter_director(films, director)
    return _groups_report(filtered_df, stop_words, threshold, director=director)


def recommendations_report(
    films: DataFrame,
    preferences: Mapping[str, Any] | None = None,
    num_recommendations: int = recommendations.DEFAULT_NUM_RECOMMENDATIONS,
) -> Report:
    """Report one user's recommendations with all film columns, plus the candidate count."""
    films = with_line_numbers(films)
    candidates = materialize(
        recommendations.recommendation_candidates(films, preferences)
    )
    parameters = _parameter_columns(
        user_preferences=preferences or {}, num_recommendations=num_recommendations
    )
    recommended_df = recommendations.top_recommendations(
        films, candidates, num_recommendations
    )
    return {
        "summary": candidates.agg(F.count("*").alias("total_candidates")).withColumns(
            parameters
        ),
        "recommendations": recommended_df,
    }


def patterns_report(films: DataFrame) -> Report:
    """Report catalog-wide statistics by genre, genre pair, director, decade and year."""
    films = with_line_numbers(films)
    aggregates = run_concurrently(
        films.sparkSession,
        {
            "texts": lambda: materialize(
                statistics.aggregate_counts(films, "genres", "release_year")
            ),
            "directors": lambda: materialize(statistics.director_statistics(films)),
        },
    )
    counts = aggregates["texts"]
    directors = aggregates["directors"]
    genres = statistics.genre_distribution(counts)
    decades = statistics.decade_statistics(counts)
    year_range = F.struct(
        F.col("min_year").alias("min"), F.col("max_year").alias("max")
    )
    summary = statistics.dataset_summary(counts, directors).withColumn(
        "year_range", year_range
    )
    return {
        "summary": summary.drop("min_year", "max_year"),
        "genre_counts": genres.drop("first_seen"),
        "most_common_genres": statistics.top_genres(genres),
        "genre_cooccurrences": statistics.top_genre_pairs(
            statistics.genre_cooccurrence(counts)
        ),
        "director_statistics": directors,
        "prolific_directors": statistics.prolific_directors(directors),
        "top_directors_by_film_count": statistics.top_directors(directors),
        "decade_statistics": decades,
        "most_productive_decades": statistics.top_decades(decades),
        "yearly_film_trend": statistics.films_per_year(counts),
    }
