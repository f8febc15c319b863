"""DuckDB reference SQL for the analysis queries."""

from filmloom.queries import shared_sql as sql
from filmloom.queries.shared_sql import MAIN

_KNOWN_RATING = "CASE WHEN NOT isnan(rating) THEN least(greatest(rating, 0), 10) END"
_EACH_GENRE = (
    f"""unnest(list_distinct({sql.genre_list("coalesce(genres, 'Unknown')")}))"""
)


def _exploded_genres(films: str) -> str:
    return f"""(
    SELECT *, unnest(labels) AS genre, generate_subscripts(labels, 1) AS place
    FROM (SELECT *, {sql.genre_list()} AS labels FROM {films}))"""


def _top_rank(order: str, per: str = "NULL", limit: int = 10) -> str:
    rank = f"row_number() OVER (PARTITION BY {per} ORDER BY {order})"
    return f"CAST(CASE WHEN {rank} <= {limit} THEN {rank} END AS INTEGER) AS top_rank"


def _where(condition: str) -> str:
    return f"(SELECT * FROM {MAIN} WHERE {condition})"


def _genre_analysis(films: str) -> str:
    return f"""
SELECT genre, count(*) AS occurrences, {_top_rank("count(*) DESC, min((line_no, place))")},
    (SELECT count(*) FROM {films}) AS total_films
FROM {_exploded_genres(films)} GROUP BY genre"""


def _director_analysis(films: str) -> str:
    return f"""
SELECT director, count(id) AS film_count, min(release_year) AS earliest_year,
    max(release_year) AS latest_year, {_top_rank("count(id) DESC, director")},
    count(*) OVER () AS total_directors, CAST(sum(count(*)) OVER () AS BIGINT) AS total_films
FROM {films} GROUP BY director"""


GENRE_ANALYSIS = _genre_analysis(_where("contains(genres, 'Action')"))

GENRE_ANALYSIS_EVERY_GENRE = f"""
WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY genre_filter) AS total_films
    FROM {MAIN} JOIN (SELECT DISTINCT genre AS genre_filter FROM {_exploded_genres(MAIN)})
        ON contains(genres, genre_filter))
SELECT genre_filter, genre, count(*) AS occurrences,
    {_top_rank("count(*) DESC, min((line_no, place))", per="genre_filter")}, total_films
FROM {_exploded_genres("kept")} GROUP BY genre_filter, genre, total_films"""

DIRECTOR_ANALYSIS = _director_analysis(MAIN)

_NINETIES = _where("release_year BETWEEN 1990 AND 2000")
YEAR_RANGE_ANALYSIS = f"""
SELECT 'genre_distribution' AS section, genre AS label, occurrences AS amount, top_rank
FROM ({_genre_analysis(_NINETIES)})
UNION ALL SELECT 'summary', 'total_films', count(*), NULL FROM {_NINETIES}
UNION ALL SELECT 'films_per_year', CAST(release_year AS VARCHAR), count(id), NULL
FROM {_NINETIES} GROUP BY release_year"""

_ACCLAIMED = _where("rating > 8 AND release_year BETWEEN 2000 AND 2010")
CUSTOM_QUERY = f"SELECT * FROM {_ACCLAIMED}"

CUSTOM_QUERY_DIRECTORS = f"""
SELECT line_no, id, title, director, release_year, genres FROM {MAIN}
WHERE director IN ('Ilvessa Drommek', 'Bexaro Quillomar') AND release_year BETWEEN 1979 AND 2000"""

CUSTOM_QUERY_PATTERNS = f"""
SELECT line_no, id, title, cast_names, genres, description FROM {MAIN}
WHERE regexp_matches(title, '^The |Lantern|[0-9]') AND contains(cast_names, ', ')
    AND NOT regexp_matches(genres, 'Horror|Thriller')
    AND regexp_matches(description, 'curse|ransom') IS NOT TRUE"""

CUSTOM_QUERY_REPEATED_GROUPS = rf"""
SELECT line_no, id, title, cast_names, description
FROM (SELECT *, string_split(cast_names, ', ') AS names FROM {MAIN})
WHERE len(names) >= 3
    AND list_bool_and([regexp_full_match(n, '\p{{Lu}}\p{{Ll}}+ \p{{Lu}}\p{{Ll}}+') FOR n IN names])
    AND (description ILIKE '%ransom%' OR description ILIKE '%curse%') IS NOT TRUE"""

CUSTOM_QUERY_SKIPPED_CONDITIONS = f"""
SELECT line_no, id, title, country, adult, duration_mins FROM {MAIN}
WHERE country = 'Unknown' AND duration_mins < 100 AND adult IS NOT TRUE"""

_TEXTS = "title director cast_names country genres description clean_title".split()
_NUMBERS = "id release_year duration_mins rating decade genre_count".split()


def saved_query_tables(films: str, key: str, key_is_searchable: bool) -> str:
    """Build the CTEs that validate and evaluate the saved queries.

    ``verdicts`` holds each query's validation result, and ``matches`` holds the matching rows
    by query and row ``key``.
    """
    numeric_columns = [*_NUMBERS, "adult", *([key] if key_is_searchable else [])]
    unpivot_selects = [
        f"SELECT {key}, '{name}', {name}, NULL FROM searched" for name in _TEXTS
    ]
    unpivot_selects += [
        f"SELECT {key}, '{name}', NULL, {name}::DOUBLE FROM searched"
        for name in numeric_columns
    ]
    comparison_template = """CASE op WHEN 'equals' THEN {0} = {1}[1]
        WHEN 'greater_than' THEN {0} > {1}[1] WHEN 'less_than' THEN {0} < {1}[1]
        WHEN 'between' THEN {0} BETWEEN {1}[1] AND {1}[2]
        WHEN 'in' THEN if({0} IS NULL, list_count(operands) < len(operands),
            list_contains({1}, {0})) END"""
    return f"""
    searched AS MATERIALIZED (SELECT * FROM {films}),
    cells({key}, column_name, text, number) AS ({" UNION ALL ".join(unpivot_selects)}),
    known AS (
        SELECT *, column_name IN {tuple(_TEXTS)} AS is_text,
            [if(column_name = 'adult', CAST({sql.parse_boolean("o")} AS DOUBLE),
                {sql.parse_double("o")}) FOR o IN operands] AS numbers,
            if(is_text, operands, CAST(numbers AS VARCHAR[])) AS readable,
            CASE WHEN op IN ('equals', 'in') THEN true
                 WHEN op LIKE '%contains'
                    THEN is_text AND try(regexp_matches('', operands[1])) IS NOT NULL
                 ELSE readable[1] IS NOT NULL AND (op <> 'between' OR readable[2] IS NOT NULL)
            END AS valid
        FROM (SELECT query_id, unnest(conditions, max_depth := 2) FROM saved_queries)
        WHERE column_name IN {tuple(_TEXTS + numeric_columns)} AND op IN (
            'equals', 'in', 'between', 'greater_than', 'less_than', 'contains', 'not_contains')),
    verdicts AS MATERIALIZED (
        SELECT query_id, coalesce(bool_and(valid), true) AS ok, count(op) AS needed,
            coalesce(any_value(len(conditions)), 0) - count(op) AS skipped
        FROM saved_queries LEFT JOIN known USING (query_id) GROUP BY query_id),
    usable AS MATERIALIZED (SELECT * FROM known WHERE valid),
    met AS (
        SELECT query_id, {key}, count(*) FILTER (CASE
            WHEN op = 'contains' THEN regexp_matches(text, operands[1])
            WHEN op = 'not_contains' THEN regexp_matches(text, operands[1]) IS NOT TRUE
            WHEN is_text THEN {comparison_template.format("text", "operands")}
            ELSE {comparison_template.format("number", "numbers")} END) AS held
        FROM usable JOIN cells USING (column_name) GROUP BY ALL),
    matches AS (
        SELECT query_id, {key}, id FROM verdicts CROSS JOIN searched
        LEFT JOIN met USING (query_id, {key}) WHERE ok AND coalesce(held, 0) = needed)"""


BATCH_CUSTOM_QUERIES = f"""
WITH {saved_query_tables(MAIN, "line_no", key_is_searchable=True)}
SELECT query_id, if(ok, 'ok', 'invalid') AS status, CAST(skipped AS INTEGER) AS skipped_conditions,
    if(ok, count(line_no), NULL) AS total_films_found
FROM verdicts LEFT JOIN matches USING (query_id) GROUP BY query_id, ok, skipped"""

SAVED_QUERY_MATCHES = f"""
WITH {saved_query_tables(MAIN, "line_no", key_is_searchable=True)}
SELECT query_id, line_no, id FROM matches JOIN verdicts USING (query_id) WHERE ok"""

_GENRE_REPORTS = {
    "genre_analysis": MAIN,
    "genre_analysis_Action": _where("contains(genres, 'Action')"),
    "genre_analysis_Drama": _where("contains(genres, 'Drama')"),
    "year_analysis_2000_2010": _where("release_year BETWEEN 2000 AND 2010"),
    "year_analysis_1990_2000": _NINETIES,
}
_DIRECTOR_REPORTS = {
    "director_analysis": MAIN,
    "director_analysis_Ilvessa Drommek": _where(
        "contains(director, 'Ilvessa Drommek')"
    ),
}
_ALL_REPORTS = {
    **_GENRE_REPORTS,
    **_DIRECTOR_REPORTS,
    "custom_query_results": _ACCLAIMED,
}
QUERY_JOB = "\nUNION ALL ".join(
    [
        f"""SELECT '{name}' AS report, 0 AS top_rank, 'total_films' AS label, count(*) AS amount
        FROM {films}"""
        for name, films in _ALL_REPORTS.items()
    ]
    + [f"""SELECT '{name}', top_rank, genre, occurrences FROM ({_genre_analysis(films)})
        WHERE top_rank > 0""" for name, films in _GENRE_REPORTS.items()]
    + [
        f"""SELECT '{name}', top_rank, director, film_count FROM ({_director_analysis(films)})
        WHERE top_rank > 0"""
        for name, films in _DIRECTOR_REPORTS.items()
    ]
)

DISTINCT_GENRES = f"SELECT DISTINCT genre FROM {_exploded_genres(MAIN)}"

GENRE_MEMBERSHIP = f"""
SELECT genre, line_no, id FROM {MAIN} JOIN ({DISTINCT_GENRES}) ON contains(genres, genre)"""

GENRE_DISTRIBUTION = f"SELECT genre, occurrences FROM ({_genre_analysis(MAIN)})"

TOP_GENRES = f"""
SELECT top_rank, genre, occurrences FROM ({_genre_analysis(MAIN)}) WHERE top_rank > 0"""

FILMS_PER_YEAR = """
SELECT release_year, count(id) AS film_count FROM films WHERE release_year NOTNULL GROUP BY ALL"""

TOP_DECADES = f"""
SELECT {_top_rank("count(id) DESC, decade", limit=5)}, decade, count(id) AS film_count,
    list_sort(list_distinct(flatten(list({sql.genre_list()})))) AS genre_pieces
FROM {MAIN} WHERE decade IS NOT NULL GROUP BY decade QUALIFY top_rank > 0"""

GENRE_COOCCURRENCE = f"""
SELECT least(a.genre, b.genre) AS genre_a, greatest(a.genre, b.genre) AS genre_b,
    count(*) AS pair_count, {_top_rank("count(*) DESC, min((a.line_no, a.place, b.place))")}
FROM {_exploded_genres("films")} a JOIN {_exploded_genres("films")} b ON a.line_no = b.line_no AND a.place < b.place
GROUP BY genre_a, genre_b"""

DECADE_STATISTICS = f"""
SELECT decade, count(id) AS film_count,
    list_sort(list_distinct(flatten(list(string_split(genres, ','))))) AS genre_pieces
FROM {MAIN} WHERE decade IS NOT NULL GROUP BY decade"""

SIMILARITY_PATTERNS = f"""
SELECT * FROM (
    SELECT 'most_common_genres' AS section, top_rank AS entry_no, genre AS label,
        occurrences AS amount
    FROM ({_genre_analysis(MAIN)})
    UNION ALL SELECT 'genre_cooccurrences', top_rank, genre_a || ' & ' || genre_b, pair_count
    FROM ({GENRE_COOCCURRENCE})
    UNION ALL SELECT 'top_directors_by_film_count', top_rank, director, film_count
    FROM ({DIRECTOR_ANALYSIS})
    UNION ALL SELECT 'most_productive_decades', {_top_rank("film_count DESC, decade", limit=5)},
        CAST(decade AS VARCHAR), film_count
    FROM ({DECADE_STATISTICS})
    UNION ALL SELECT 'yearly_film_trend', CAST(row_number() OVER (ORDER BY release_year) AS INT),
        CAST(release_year AS VARCHAR), count(id)
    FROM films WHERE release_year IS NOT NULL GROUP BY release_year)
WHERE entry_no IS NOT NULL"""

DATASET_SUMMARY = f"""
SELECT count(*) AS total_films,
    coalesce(len(list_distinct(flatten(list(string_split(genres, ','))))), 0) AS unique_genres,
    coalesce(len(list_distinct(flatten(list({sql.genre_list()})))), 0) AS stripped_genres,
    count(DISTINCT director) AS unique_directors,
    min(release_year) AS min_year, max(release_year) AS max_year
FROM {MAIN}"""

PROLIFIC_DIRECTORS = f"""
SELECT director, film_count, earliest_year, latest_year FROM ({DIRECTOR_ANALYSIS})
WHERE film_count >= 2"""

GENRE_RATING_STATISTICS = f"""
SELECT genre, count(*) AS film_count, count(known) AS rated_count, avg(known) AS average_rating,
    median(known) AS median_rating
FROM (SELECT {_EACH_GENRE} AS genre, {_KNOWN_RATING} AS known FROM films) GROUP BY genre"""

DIRECTOR_FILMOGRAPHY = f"""
SELECT id, director, release_year, row_number() OVER in_order AS film_no,
    CAST(release_year AS BIGINT) - lag(release_year) OVER in_order AS years_since_previous,
    count(*) OVER career AS director_films,
    avg({_KNOWN_RATING}) OVER career AS director_average_rating
FROM (SELECT * REPLACE (coalesce(director, 'Unknown Director') AS director)
      FROM {sql.deduplicate_films("films")})
WINDOW career AS (PARTITION BY director),
    in_order AS (PARTITION BY director ORDER BY release_year NULLS LAST, line_no)"""

GENRE_TRENDS_BY_DECADE = f"""
WITH dated AS {_where("release_year BETWEEN 1900 AND 2030")},
sizes AS (SELECT decade, count(*) AS size FROM dated GROUP BY decade),
shares AS (
    SELECT decade, genre, count(*) AS film_count, count(*) / size AS share
    FROM (SELECT decade, {_EACH_GENRE} AS genre FROM dated) JOIN sizes USING (decade)
    GROUP BY decade, genre, size)
SELECT now.*,
    if(now.decade - 10 IN (SELECT decade FROM sizes), coalesce(past.share, 0), NULL)
        AS previous_share
FROM shares now LEFT JOIN shares past ON past.genre = now.genre AND past.decade = now.decade - 10"""

FREQUENT_GENRE_SETS = f"""
WITH RECURSIVE items AS (
    SELECT DISTINCT line_no, {sql.lower("genre")} AS item FROM {_exploded_genres(MAIN)}),
subsets AS (
    SELECT line_no, [item] AS members FROM items
    UNION ALL
    SELECT line_no, members || [item] FROM subsets JOIN items USING (line_no)
    WHERE item > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, item) >= 5)
SELECT array_to_string(members, ',') AS genre_set, CAST(len(members) AS INTEGER) AS set_size,
    count(*) AS film_count, count(*) / (SELECT count(*) FROM films) AS support
FROM subsets WHERE len(members) > 1
GROUP BY members HAVING count(*) * 1000 >= (SELECT count(*) FROM films)"""
