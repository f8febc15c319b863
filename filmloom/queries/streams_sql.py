"""DuckDB SQL reference implementations of the streaming queries, run over the whole feed."""

from filmloom.queries import shared_sql as sql
from filmloom.queries.analysis_sql import saved_query_tables
from filmloom.queries.catalog_sql import CATALOG_UPSERT
from filmloom.queries.shared_sql import UPSERTED_FILMS, FILM_COLUMNS, MAIN
from filmloom.queries.similarity_sql import REQUESTS, score_tables

STREAM_MAIN_DATASET = f"""
SELECT change_id, {FILM_COLUMNS}, decade, genre_count, clean_title FROM {UPSERTED_FILMS}"""

STREAM_GENRE_DATASETS = f"""
SELECT {sql.genre_folder_names()} AS genre, change_id, id, title FROM {UPSERTED_FILMS}"""

STREAM_CATALOG_UPSERT = f"""
SELECT id, change_id, title, director, genres, release_year, rating FROM ({CATALOG_UPSERT})"""

STREAM_DIRECTOR_STATISTICS = f"""
SELECT director, count(*) AS film_count, min(release_year) AS earliest_year,
    max(release_year) AS latest_year
FROM ({CATALOG_UPSERT}) GROUP BY director"""

STREAM_DAILY_GENRE_COUNTS = f"""
SELECT CAST(changed_at AS DATE) AS change_day, genre, count(*) AS occurrences,
    count(*) FILTER (published_at > changed_at + INTERVAL 24 HOUR) AS late_occurrences
FROM (SELECT *, unnest({sql.genre_list()}) AS genre FROM {UPSERTED_FILMS}) GROUP BY ALL"""

STREAM_QUALITY_MONITOR = """
SELECT *, if(null_ids + null_titles + invalid_years = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT CAST(published_at AS DATE) AS feed_day, count(*) AS total_rows,
        count(*) - count(DISTINCT change_id) AS duplicate_rows,
        count(DISTINCT change_id) FILTER (id IS NULL) AS null_ids,
        count(DISTINCT change_id) FILTER (NOT withdrawn AND title IS NULL) AS null_titles,
        count(DISTINCT change_id)
            FILTER (NOT withdrawn AND (release_year BETWEEN 1900 AND 2030) IS NOT TRUE)
            AS invalid_years
    FROM film_feed GROUP BY ALL)"""

STREAM_SAVED_QUERY_ALERTS = f"""
WITH {saved_query_tables(UPSERTED_FILMS, "change_id", key_is_searchable=False)}
SELECT query_id, id, min(change_id) AS first_change_id, count(*) AS matching_changes
FROM matches WHERE id IS NOT NULL GROUP BY ALL"""

_FILMS_AND_CHANGES = f"""(
    SELECT 'line ' || line_no AS line_no, {FILM_COLUMNS} FROM {MAIN}
    UNION ALL SELECT 'change ' || change_id, {FILM_COLUMNS} FROM {UPSERTED_FILMS})"""
_REQUESTS_AND_CHANGES = f"""(
    SELECT request_id, threshold, change_id, id, 'line ' || target AS target,
        'change ' || change_id AS other
    FROM {REQUESTS} JOIN {UPSERTED_FILMS} ON id IS DISTINCT FROM film_id)"""

STREAM_SIMILAR_FILM_ALERTS = f"""
WITH {score_tables(_REQUESTS_AND_CHANGES, _FILMS_AND_CHANGES)}
SELECT request_id, change_id, id, similarity_score
FROM scores WHERE similarity_score >= threshold"""
