"""Single-user and batch film recommendation queries."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from filmloom.operators import recommendations as rules
from filmloom.operators import user_picks, user_totals
from filmloom.plans import jobs, reports
from filmloom.queries.inputs import (
    FEATURED_DIRECTOR,
    SECOND_DIRECTOR,
    load_films_with_defaults,
    load_main_films,
    create_scratch_output,
)
from filmloom.scaling.joins import with_totals
from filmloom.sources.outputs import write_table
from filmloom.sources.reports import write_report
from filmloom.sources.tables import load_table

FEATURED_PREFERENCES = jobs.featured_preferences(FEATURED_DIRECTOR)


def recommendations(
    spark: SparkSession,
    data_dir: str,
    preferences: Mapping[str, Any] = FEATURED_PREFERENCES,
    num_recommendations: int = jobs.FEATURED_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend films to one user based on their preferred genres, directors and years."""
    films = load_main_films(spark, data_dir)
    report = reports.recommendations_report(films, preferences, num_recommendations)
    report = write_report(report, create_scratch_output(spark, "recommendations"))
    recommended_films = report["recommendations"].select(
        "pick_rank",
        "id",
        "line_no",
        "title",
        "director",
        "genres",
        "release_year",
        "score",
    )
    return with_totals(recommended_films, report["summary"].select("total_candidates"))


def recommendations_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start recommendations for a new user: recent films and popular genres."""
    return recommendations(spark, data_dir, {}, rules.DEFAULT_NUM_RECOMMENDATIONS)


def recommendation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate film for one user, with its score and matched rules."""
    preferences = {
        "preferred_genres": ["Music", "Western"],
        "preferred_directors": [SECOND_DIRECTOR],
        "preferred_years": [1979, 2000],
    }
    candidates = rules.recommendation_candidates(
        load_films_with_defaults(spark, data_dir), preferences
    )
    return candidates.select("id", "score", "first_rule", "matched_rules")


def batch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store recommendations for every user."""
    users = load_table(spark, data_dir, "user_preferences")
    recommended_films = user_picks.recommend_for_users(
        users, load_films_with_defaults(spark, data_dir)
    )
    return write_table(
        recommended_films, create_scratch_output(spark, "recommendations")
    )


def batch_candidate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's candidate films, and how many come only from their preferences."""
    users = load_table(spark, data_dir, "user_preferences")
    return user_totals.candidate_totals(
        users, load_films_with_defaults(spark, data_dir)
    )


def top_rated_by_preferred_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated films by each user's preferred directors."""
    users = load_table(spark, data_dir, "user_preferences")
    return user_picks.top_rated_by_preferred_directors(
        users, load_main_films(spark, data_dir)
    )
