"""DuckDB SQL reference implementations of the similarity queries."""

from filmloom.queries import shared_sql as sql
from filmloom.queries.analysis_sql import DATASET_SUMMARY, SIMILARITY_PATTERNS
from filmloom.queries.catalog_sql import CATALOG_UPSERT, QUALITY_REPORT
from filmloom.queries.recommending_sql import RECOMMENDATIONS
from filmloom.queries.shared_sql import LATEST_CHANGES, MAIN

_INDEX_TEXT = "concat_ws(' ', title, director, genres)"
_INDEX = sql.tfidf_tables(f"(SELECT '' AS scope, * FROM {MAIN})", _INDEX_TEXT)
FIRST_LINES = """(
    SELECT id AS film_id, min(line_no) AS target FROM films WHERE id NOTNULL GROUP BY id)"""
REQUESTS = f"""(
    SELECT * FROM (
        SELECT request_id, coalesce(film_id, 1) AS film_id, coalesce(top_n, 10) AS top_n,
            coalesce(similarity_threshold, 0.5) AS threshold
        FROM similar_requests) JOIN {FIRST_LINES} USING (film_id))"""


def _cosines(condition: str) -> str:
    return f"""(
    SELECT scope, a.line_no AS line_a, b.line_no AS line_b, a.id AS id_a, b.id AS id_b,
        round(sum(a.weight * b.weight), 9) AS similarity
    FROM weights a JOIN weights b USING (scope, term) WHERE {condition} GROUP BY ALL)"""


def _rank(per: str, order: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {per} ORDER BY {order}) AS INTEGER) AS match_rank"


TEXT_TERMS = f"WITH {_INDEX} SELECT * EXCLUDE scope FROM counts"

TFIDF_VOCABULARY = f"WITH {_INDEX} SELECT * EXCLUDE scope FROM vocabulary"

TFIDF_VECTORS = f"WITH {_INDEX} SELECT * EXCLUDE scope FROM weights"

SIMILARITY_INDEX = f"""
WITH {_INDEX}
SELECT * EXCLUDE scope FROM {_cosines("a.line_no < b.line_no")} WHERE similarity >= 0.8"""

_NEW_FILMS = sql.main_dataset(
    f"(SELECT * FROM {LATEST_CHANGES} ANTI JOIN films USING (id) WHERE NOT withdrawn)"
)
INDEX_NEW_FILMS = f"""
WITH {_INDEX},
arrivals AS (
    SELECT id AS new_id, term,
        term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY id)) AS new_weight
    FROM {sql.term_counts(_NEW_FILMS, "id", _INDEX_TEXT)}
    JOIN vocabulary USING (term))
SELECT new_id, line_no, id, round(sum(weight * new_weight), 9) AS similarity
FROM arrivals JOIN weights USING (term) GROUP BY ALL HAVING similarity >= 0.8"""

SIMILARITY_INDEX_REFRESH = f"""
WITH {_INDEX},
changed AS MATERIALIZED (
    SELECT id, origin, term,
        term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY id)) AS weight
    FROM {sql.term_counts(f"({CATALOG_UPSERT})", "id, origin", _INDEX_TEXT)}
    JOIN vocabulary USING (term))
SELECT a.id AS id_a, b.id AS id_b, round(sum(a.weight * b.weight), 9) AS similarity,
    if(bool_and(a.origin = 'kept' AND b.origin = 'kept'), 'kept', 'changed') AS origin
FROM changed a JOIN changed b USING (term)
WHERE a.id < b.id GROUP BY a.id, b.id HAVING similarity >= 0.8"""

INDEX_TOP_NEIGHBOURS = f"""
WITH {_INDEX}
SELECT line_a AS line_no, {_rank("line_a", "similarity DESC, line_b")}, id_a AS id,
    line_b AS neighbour_line, id_b AS neighbour_id, similarity
FROM {_cosines("a.line_no <> b.line_no")}
WHERE similarity >= 0.7 QUALIFY match_rank <= 5"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({SIMILARITY_INDEX}),
links AS (SELECT line_a, line_b FROM pairs UNION ALL SELECT line_b, line_a FROM pairs),
reached(line_no, id, other) AS (
    SELECT line_no, id, line_no FROM films
    UNION SELECT line_no, id, line_b FROM reached JOIN links ON other = line_a)
SELECT line_no, id, min(other) AS family_line, count(*) AS family_size FROM reached GROUP BY ALL"""

_TO_TARGETS = _cosines(f"a.line_no IN (SELECT target FROM {REQUESTS})")

COSINE_SEARCH = f"""
WITH {_INDEX}
SELECT request_id, line_no, id, coalesce(similarity, 0) AS similarity
FROM {REQUESTS} JOIN films ON id IS DISTINCT FROM film_id
LEFT JOIN {_TO_TARGETS} ON line_a = target AND line_b = line_no
WHERE coalesce(similarity, 0) >= threshold"""

_SYNOPSES = sql.tfidf_tables(
    "(SELECT '' AS scope, * FROM films)",
    "concat_ws(' ', title, description)",
    False,
    None,
)
DESCRIPTION_SIMILAR_FILMS = f"""
WITH {_SYNOPSES}
SELECT request_id, {_rank("request_id", "similarity DESC, line_b")}, line_b AS line_no, id_b AS id,
    similarity
FROM {REQUESTS} JOIN {_TO_TARGETS} ON line_a = target AND id_b IS DISTINCT FROM film_id
QUALIFY match_rank <= top_n"""

DECADE_SIMILARITY_TREND = f"""
WITH {_INDEX}
SELECT least(x.decade, y.decade) AS decade_a, greatest(x.decade, y.decade) AS decade_b,
    count(*) AS pair_count, round(avg(coalesce(cosine, 0)), 12) AS mean_similarity
FROM docs x JOIN docs y ON x.line_no < y.line_no
LEFT JOIN (
    SELECT a.line_no AS line_a, b.line_no AS line_b, sum(a.weight * b.weight) AS cosine
    FROM weights a JOIN weights b USING (term) GROUP BY ALL)
    ON line_a = x.line_no AND line_b = y.line_no
WHERE x.decade NOTNULL AND y.decade NOTNULL GROUP BY ALL"""


def score_tables(pairs: str, films: str = MAIN) -> str:
    """Build the ``scores`` CTE for ``pairs``, whose ``target`` and ``other`` are line numbers."""
    return f"""
    profiles AS MATERIALIZED (
        SELECT line_no, {sql.lower("title")} AS title, director, release_year::BIGINT AS year,
            list_distinct({sql.genre_list(sql.lower("genres"))}) AS labels
        FROM {films}),
    terms AS MATERIALIZED {sql.term_counts("profiles", "line_no", "title")},
    asked AS MATERIALIZED (SELECT * FROM {pairs}),
    overlapping AS MATERIALIZED (
        SELECT DISTINCT target, other FROM asked JOIN terms a ON a.line_no = target
        JOIN terms b ON b.line_no = other AND a.term = b.term),
    kept AS (
        SELECT target, other, sum(x) AS in_a, sum(y) AS in_b,
            if(count(*) = 2, 1, 1 + ln(1.5)) AS idf
        FROM (
            SELECT target, other, term, term_count AS x, 0 AS y
            FROM overlapping JOIN terms ON line_no = target
            UNION ALL
            SELECT target, other, term, 0, term_count
            FROM overlapping JOIN terms ON line_no = other)
        GROUP BY target, other, term
        QUALIFY row_number() OVER (
            PARTITION BY target, other ORDER BY sum(x + y) DESC, term) <= 100),
    cosines AS (
        SELECT target, other, sum(in_a * in_b)
            / nullif(sqrt(sum(pow(in_a * idf, 2)) * sum(pow(in_b * idf, 2))), 0) AS cosine
        FROM kept GROUP BY ALL),
    parts AS (
        SELECT asked.*,
            CASE WHEN a.title = b.title AND a.title <> '' THEN 1 ELSE coalesce(cosine, 0) END
                AS title_similarity,
            len(list_intersect(a.labels, b.labels))
                / greatest(len(list_distinct(a.labels || b.labels)), 1) AS genre_similarity,
            CAST(a.director = b.director AS DOUBLE) AS director_similarity,
            CASE WHEN a.year = 0 OR b.year = 0 THEN 0 ELSE exp(-abs(a.year - b.year) / 20) END
                AS year_similarity
        FROM asked JOIN profiles a ON a.line_no = target JOIN profiles b ON b.line_no = other
        LEFT JOIN cosines USING (target, other)),
    scores AS (
        SELECT *, round(0.4 * title_similarity + 0.3 * genre_similarity + 0.2 * director_similarity
            + 0.1 * year_similarity, 9) AS similarity_score
        FROM parts)"""


_PROPOSED = f"""(
    SELECT pair_id, id_a, id_b, a.target, b.target AS other FROM film_pairs
    JOIN {FIRST_LINES} a ON a.film_id = id_a JOIN {FIRST_LINES} b ON b.film_id = id_b)"""

WEIGHTED_SIMILARITY = f"""
WITH {score_tables(_PROPOSED)} SELECT * EXCLUDE (target, other) FROM scores"""

TITLE_SIMILARITY = (
    f"SELECT pair_id, id_a, id_b, title_similarity FROM ({WEIGHTED_SIMILARITY})"
)

SIMILARITY_THRESHOLD_EVALUATION = f"""
WITH {_INDEX},
judged AS MATERIALIZED (
    SELECT pair_id, judged_similar, similarity_score
    FROM ({WEIGHTED_SIMILARITY}) JOIN film_pairs p USING (pair_id)
    WHERE p.id_a <> p.id_b AND judged_similar NOTNULL AND similarity_score NOTNULL),
products AS (
    SELECT pair_id, round(sum(a.weight * b.weight), 9) AS cosine
    FROM {_PROPOSED} JOIN weights a ON a.line_no = target
    JOIN weights b ON b.line_no = other AND a.term = b.term GROUP BY ALL),
measured AS (
    SELECT judged_similar, unnest(['weighted', 'cosine']) AS measure,
        unnest([similarity_score, coalesce(cosine, 0)])::DECIMAL(12, 9) * 100 AS reached
    FROM judged LEFT JOIN products USING (pair_id))
SELECT measure, CAST(pct AS INTEGER) AS threshold_pct,
    count(*) FILTER (reached >= pct AND judged_similar) AS true_positives,
    count(*) FILTER (reached >= pct AND NOT judged_similar) AS false_positives,
    count(*) FILTER (reached < pct AND judged_similar) AS false_negatives,
    count(*) FILTER (reached < pct AND NOT judged_similar) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS pair_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS pair_recall
FROM (VALUES ('weighted'), ('cosine')) m(measure) CROSS JOIN range(101) t(pct)
LEFT JOIN measured USING (measure) GROUP BY measure, pct"""


def _scores_against_targets(condition: str) -> str:
    return score_tables(
        f"""(
        SELECT film_id, target, line_no AS other, line_no, id
        FROM {FIRST_LINES} JOIN films ON id IS DISTINCT FROM film_id WHERE {condition})"""
    )


def _similarity_search(film_id: int, threshold: float) -> str:
    return f"""(
    WITH {_scores_against_targets(f"film_id = {film_id}")}
    SELECT {_rank("NULL", "similarity_score DESC, line_no")},
        line_no, scores.id, title, director, genres, release_year, rating, similarity_score
    FROM scores JOIN {MAIN} USING (line_no) WHERE similarity_score >= {threshold})"""


FIND_SIMILAR_FILMS = (
    f"SELECT * FROM {_similarity_search(1, 0.5)} WHERE match_rank <= 10"
)


def _fields(report: str, source: str, entry: str = "'summary'") -> str:
    """Build SQL that explodes the source's ``numbers`` and ``texts`` maps to one row per field."""
    return f"""
    SELECT '{report}' AS report, {entry} AS entry, unnest(map_keys(numbers)) AS field,
        NULL::VARCHAR AS text_value, unnest(map_values(numbers))::DOUBLE AS number_value
    FROM ({source})
    UNION ALL SELECT '{report}', {entry}, unnest(map_keys(texts)), unnest(map_values(texts)), NULL
    FROM ({source})"""


_NOTHING = "MAP {}::MAP(VARCHAR, VARCHAR)"
_CHECKS = f"""
    SELECT check_name, {_NOTHING} AS numbers,
        MAP {{'check': check_name, 'status': status, 'message': message}} AS texts
    FROM ({QUALITY_REPORT})"""
_SUMMARIES = {
    "quality_report": f"""
        SELECT {_NOTHING} AS texts, MAP {{
            'total_checks': 9, 'passed_checks': passed_checks, 'failed_checks': failed_checks,
            'total_rows': total_rows, 'total_columns': 14, 'duplicate_rows': duplicate_rows
        }} AS numbers FROM ({QUALITY_REPORT}) WHERE check_name = 'year_range'""",
    "year_range_analysis": f"""
        SELECT {_NOTHING} AS texts, MAP {{
            'year_range.start': 1990, 'year_range.end': 2000, 'total_films': count(*)
        }} AS numbers FROM films WHERE release_year BETWEEN 1990 AND 2000""",
    "similarity_patterns": f"""
        SELECT {_NOTHING} AS texts, MAP {{
            'total_films': total_films, 'unique_genres': unique_genres,
            'unique_directors': unique_directors,
            'year_range.min': min_year, 'year_range.max': max_year
        }} AS numbers FROM ({DATASET_SUMMARY})""",
    "find_similar_films": f"""
        SELECT MAP {{
            'target_film.title': title, 'target_film.director': director,
            'target_film.genres': genres
        }} AS texts, MAP {{
            'similarity_threshold': 0.5, 'top_n': 10,
            'total_similar_films': (SELECT count(*) FROM ({FIND_SIMILAR_FILMS})),
            'target_film.id': id, 'target_film.release_year': release_year
        }} AS numbers FROM {sql.deduplicate_films(MAIN)} WHERE id = 1""",
}
STORED_REPORT_FIELDS = " UNION ALL ".join(
    [
        *map(_fields, _SUMMARIES, _SUMMARIES.values()),
        _fields("quality_report", _CHECKS, "check_name"),
    ]
)

SIMILAR_FILMS_ABOVE_THRESHOLD = (
    f"SELECT * EXCLUDE match_rank FROM {_similarity_search(2, 0.4)}"
)

BATCH_SIMILAR_FILMS = f"""
WITH {_scores_against_targets(f"film_id IN (SELECT film_id FROM {REQUESTS})")}
SELECT request_id, {_rank("request_id", "similarity_score DESC, line_no")},
    line_no, scores.id, title, similarity_score
FROM {REQUESTS} JOIN scores USING (film_id) JOIN {MAIN} USING (line_no)
WHERE similarity_score >= threshold QUALIFY match_rank <= top_n"""

SIMILARITY_SCORE_DISTRIBUTION = f"""
WITH {_scores_against_targets("film_id IN (SELECT film_id FROM similar_requests)")}
SELECT film_id, bucket, count(*) AS film_count,
    CAST(sum(count(*)) OVER (PARTITION BY film_id ORDER BY bucket DESC) AS BIGINT)
        AS films_at_or_above
FROM (
    SELECT film_id,
        CAST(least(floor(similarity_score::DECIMAL(12, 9) * 10), 9) AS INTEGER) AS bucket
    FROM scores WHERE similarity_score NOTNULL)
GROUP BY film_id, bucket"""

SIMILAR_FILMS_FOR_ALL = f"""
WITH {_scores_against_targets("true")}
SELECT film_id, {_rank("film_id", "similarity_score DESC, line_no")}, line_no, id, similarity_score
FROM scores WHERE similarity_score >= 0.7 QUALIFY match_rank <= 5"""

SIMILARITY_JOB = f"""
SELECT 'similar_films_1' AS report, 'similar_films' AS section, match_rank AS entry_no, id,
    title AS label, similarity_score AS amount
FROM {_similarity_search(1, 0.7)} WHERE match_rank <= 5
UNION ALL SELECT 'similar_films_2', 'similar_films', match_rank, id, title, similarity_score
FROM {_similarity_search(2, 0.6)} WHERE match_rank <= 10
UNION ALL SELECT 'recommendations', 'recommendations', pick_rank, id, title, score
FROM ({RECOMMENDATIONS})
UNION ALL SELECT 'similarity_patterns', section, entry_no, NULL, label, amount
FROM ({SIMILARITY_PATTERNS})"""

# Greedy leader clustering: pick the lowest ungrouped node as a leader, remove it and its
# neighbours, and repeat until no nodes remain. ``edges`` must be symmetric and include self-loops.
_LEADERS = """
    circles AS MATERIALIZED (
        SELECT scope, line_a, list(line_b) AS members FROM edges GROUP BY ALL HAVING count(*) > 1),
    visits AS (
        SELECT scope, list(line_a ORDER BY line_a) AS ungrouped FROM circles GROUP BY scope
        UNION ALL
        SELECT visits.scope, [n FOR n IN ungrouped IF NOT list_contains(members, n)]
        FROM visits JOIN circles ON circles.scope = visits.scope AND line_a = ungrouped[1]),
    leaders AS (
        SELECT scope, ungrouped[1] AS line_a,
            row_number() OVER (PARTITION BY scope ORDER BY ungrouped[1]) - 1 AS group_id
        FROM visits WHERE len(ungrouped) > 0)"""


def _similarity_groups(scoped_films: str, threshold: float = 0.3) -> str:
    text_expr = "concat_ws(' ', title, genres, director, country)"
    return f"""(
    WITH RECURSIVE {sql.tfidf_tables(f"({scoped_films})", text_expr, bigrams=False)},
    edges AS MATERIALIZED (SELECT * FROM {_cosines("true")} WHERE similarity > {threshold}),
    {_LEADERS}
    SELECT scope, group_id, line_b AS line_no, id_b AS id, line_a AS leader_line,
        count(*) OVER (PARTITION BY scope, line_a) AS group_size, similarity AS similarity_score
    FROM leaders JOIN edges USING (scope, line_a))"""


GENRE_SIMILARITY_GROUPS = f"""
SELECT * EXCLUDE scope
FROM {_similarity_groups(f"SELECT '' AS scope, * FROM {MAIN} WHERE contains(genres, 'Action')")}"""

HIGH_THRESHOLD_GROUPS = f"""
SELECT * EXCLUDE scope
FROM {_similarity_groups(f"SELECT '' AS scope, * FROM {MAIN} WHERE contains(genres, 'Drama')", 0.8)}"""

DIRECTOR_SIMILARITY_GROUPS = f"""
SELECT * EXCLUDE scope
FROM {_similarity_groups(f"SELECT '' AS scope, * FROM {MAIN} WHERE contains(director, 'Orvane Teskwill')")}"""

GROUPS_FOR_EVERY_DIRECTOR = f"""
SELECT scope AS director, * EXCLUDE scope
FROM {_similarity_groups(f"SELECT director AS scope, * FROM {MAIN}")}"""

_BY_GENRE = f"""
    SELECT * FROM {MAIN} JOIN (SELECT DISTINCT unnest({sql.genre_list()}) AS scope FROM {MAIN})
    ON contains(genres, scope)"""
GROUPS_FOR_EVERY_GENRE = f"""
SELECT scope AS genre, group_id, leader_line, max(id) FILTER (line_no = leader_line) AS leader_id,
    count(*) AS group_size, avg(similarity_score) AS mean_similarity
FROM {_similarity_groups(_BY_GENRE)} GROUP BY scope, group_id, leader_line"""

GREEDY_GROUPS = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT '' AS scope, unnest([id_a, id_a, id_b, id_b]) AS line_a,
        unnest([id_a, id_b, id_a, id_b]) AS line_b
    FROM film_pairs WHERE judged_similar AND id_a <> id_b),
{_LEADERS}
SELECT group_id, line_b AS id, line_a AS leader_id,
    count(*) OVER (PARTITION BY line_a) AS group_size
FROM leaders JOIN edges USING (scope, line_a)"""
