"""Rule-based recommendations for a single user.

Each row that matches a rule is a candidate. A film gets the highest score among its candidates, and
ties are broken by its first candidate: by rule number, then by line number.
Preferences only add candidates and never remove any.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.patterns import has_pattern
from filmloom.scaling.ranking import top_n_rows


@dataclass(frozen=True)
class RecommendationRule:
    """A rule's number and the score it assigns to matching films."""

    number: int
    score: float


# Rules in tie-break order, with their scores and the values they match on.
RECENT = RecommendationRule(1, 0.5)
POPULAR_GENRES = {
    "Action": RecommendationRule(2, 0.4),
    "Drama": RecommendationRule(3, 0.4),
    "Comedy": RecommendationRule(4, 0.4),
    "Thriller": RecommendationRule(5, 0.4),
}
PREFERRED_GENRE = RecommendationRule(6, 0.6)
PREFERRED_DIRECTOR = RecommendationRule(7, 0.7)
PREFERRED_YEARS = RecommendationRule(8, 0.5)
RECENT_SINCE = 2010
DEFAULT_NUM_RECOMMENDATIONS = 20


def general_rules() -> dict[RecommendationRule, Column]:
    """Map the rules that apply to all users (recent films, popular genres) to their predicates."""
    genre_rules = {
        rule: F.col("genres").contains(genre) for genre, rule in POPULAR_GENRES.items()
    }
    return {RECENT: F.col("release_year") >= RECENT_SINCE, **genre_rules}


def preference_rules(
    preferred_genres: Sequence[str] | None = None,
    preferred_directors: Sequence[str] | None = None,
    preferred_years: Sequence[int] | None = None,
) -> dict[RecommendationRule, Column]:
    """Map the rules for the given preferences to their predicates.

    Genres are regex patterns, and an empty list matches every film. Directors must equal the full
    ``director`` value. Years are the start and end of an inclusive range.
    """
    rules = {}
    if preferred_genres is not None:
        rules[PREFERRED_GENRE] = has_pattern(
            F.col("genres"), "|".join(preferred_genres)
        )
    if preferred_directors is not None:
        rules[PREFERRED_DIRECTOR] = F.col("director").isin(list(preferred_directors))
    if preferred_years is not None:
        rules[PREFERRED_YEARS] = F.col("release_year").between(*preferred_years)
    return rules


def generate_candidates(
    films: DataFrame, rules: Mapping[RecommendationRule, Column]
) -> DataFrame:
    """Return one row per film row and matching ``rule`` in a single scan, dropping null ids."""
    matched_rules = F.array(
        *(F.when(condition, rule.number) for rule, condition in rules.items())
    )
    return films.select(
        "id", "line_no", F.explode(matched_rules).alias("rule")
    ).dropna()


def best_candidate_per_film(
    candidates: DataFrame, rules: Sequence[RecommendationRule]
) -> DataFrame:
    """Return each id's top score and its ``line_no``, first candidate and matched rules."""
    rules_by_number = sorted(rules, key=lambda rule: rule.number)
    rules_by_score = sorted(rules_by_number, key=lambda rule: -rule.score)
    # One scalar min per rule keeps this a hash aggregate; a min over structs would force a sort.
    first_lines_df = candidates.groupBy("id").agg(
        *(
            F.min(F.when(F.col("rule") == rule.number, F.col("line_no"))).alias(
                f"_{rule.number}"
            )
            for rule in rules_by_number
        )
    )
    line_cols = {rule: F.col(f"_{rule.number}") for rule in rules}
    rule_numbers = [
        F.when(line_cols[rule].isNotNull(), rule.number) for rule in rules_by_number
    ]
    scores = [
        F.when(line_cols[rule].isNotNull(), rule.score) for rule in rules_by_score
    ]
    return first_lines_df.select(
        "id",
        F.coalesce(*scores).alias("score"),
        F.coalesce(*(line_cols[rule] for rule in rules_by_score)).alias("line_no"),
        F.coalesce(*rule_numbers).alias("first_rule"),
        F.coalesce(*(line_cols[rule] for rule in rules_by_number)).alias("first_line"),
        F.concat_ws(",", *(number.cast("string") for number in rule_numbers)).alias(
            "matched_rules"
        ),
    )


def recommendation_candidates(
    films: DataFrame, preferences: Mapping[str, Any] | None = None
) -> DataFrame:
    """Score every film that matches a rule. See :func:`preference_rules` for ``preferences``."""
    rules = {**general_rules(), **preference_rules(**preferences or {})}
    return best_candidate_per_film(generate_candidates(films, rules), list(rules))


def top_recommendations(
    films: DataFrame,
    candidates: DataFrame,
    num_recommendations: int = DEFAULT_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top candidates with their ``pick_rank``, ``score`` and all film columns."""
    order_by = [-F.col("score"), "first_rule", "first_line"]
    top_df = top_n_rows(candidates, order_by, num_recommendations, "pick_rank")
    return films.join(top_df.select("line_no", "pick_rank", "score"), "line_no")
