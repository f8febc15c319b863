"""DuckDB reference SQL for the recommendation queries."""

from filmloom.queries import shared_sql as sql
from filmloom.queries.shared_sql import MAIN


def _candidates(users: str) -> str:
    """Build a subquery with one row per matching combination of user, film row and rule."""
    return f"""(
    SELECT user_id, wanted, id, line_no, rule, CAST(score AS DOUBLE) AS score
    FROM (SELECT *, coalesce(num_recommendations, 20) AS wanted,
            [g FOR g IN preferred_genres IF g IS NOT NULL] AS liked FROM {users}),
        {MAIN},
        (VALUES (1, 0.5), (2, 0.4), (3, 0.4), (4, 0.4), (5, 0.4), (6, 0.6), (7, 0.7), (8, 0.5))
            AS rules(rule, score)
    WHERE id IS NOT NULL AND CASE rule
        WHEN 1 THEN release_year >= 2010
        WHEN 6 THEN len(liked) = 0 OR len([g FOR g IN liked IF contains(genres, g)]) > 0
        WHEN 7 THEN list_contains(preferred_directors, director)
        WHEN 8 THEN release_year BETWEEN preferred_years.first_year AND preferred_years.last_year
        ELSE contains(genres, ['Action', 'Drama', 'Comedy', 'Thriller'][rule - 1]) END)"""


def _ranked(users: str) -> str:
    return f"""(
    SELECT user_id, wanted, id, max(score) AS score, min(rule) AS first_rule,
        array_to_string(list_sort(list(DISTINCT rule)), ',') AS matched_rules,
        arg_min(line_no, (-score, rule, line_no)) AS line_no,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY max(score) DESC, min((rule, line_no)))
            AS INTEGER) AS pick_rank,
        count(*) OVER (PARTITION BY user_id) AS total_candidates
    FROM {_candidates(users)} GROUP BY user_id, wanted, id)"""


def _user_preferences(
    genres: str, directors: str, years: str, num_recommendations: int
) -> str:
    return f"""(
    SELECT 1 AS user_id, CAST({genres} AS VARCHAR[]) AS preferred_genres,
        CAST({directors} AS VARCHAR[]) AS preferred_directors,
        CAST({years} AS STRUCT(first_year INTEGER, last_year INTEGER)) AS preferred_years,
        {num_recommendations} AS num_recommendations)"""


def _recommendations(user: str) -> str:
    return f"""
SELECT pick_rank, id, line_no, title, director, genres, release_year, score, total_candidates
FROM {_ranked(user)} JOIN {MAIN} USING (id, line_no) WHERE pick_rank <= wanted"""


RECOMMENDATIONS = _recommendations(
    _user_preferences("['Action', 'Drama']", "['Ilvessa Drommek']", "(2000, 2020)", 15)
)

RECOMMENDATIONS_DEFAULT = _recommendations(
    _user_preferences("NULL", "NULL", "NULL", 20)
)

RECOMMENDATION_CANDIDATES = f"""
SELECT id, score, first_rule, matched_rules
FROM {_ranked(_user_preferences("['Music', 'Western']", "['Bexaro Quillomar']", "(1979, 2000)", 0))}"""

BATCH_RECOMMENDATIONS = f"""
SELECT user_id, pick_rank, id, score FROM {_ranked("user_preferences")} WHERE pick_rank <= wanted"""

BATCH_CANDIDATE_TOTALS = f"""
SELECT user_id, count(id) AS total_candidates, count(id) FILTER (first_rule > 5) AS added_candidates
FROM user_preferences LEFT JOIN {_ranked("user_preferences")} USING (user_id) GROUP BY user_id"""

TOP_RATED_BY_PREFERRED_DIRECTORS = f"""
SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, line_no) AS INTEGER)
        AS pick_rank,
    id, director, rating
FROM user_preferences JOIN {sql.deduplicate_films(MAIN)}
    ON list_contains(preferred_directors, director)
QUALIFY pick_rank <= coalesce(num_recommendations, 20)"""
