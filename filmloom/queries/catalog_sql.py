"""DuckDB reference SQL for the catalog queries."""

from filmloom.queries import shared_sql as sql
from filmloom.queries.shared_sql import EXPORT_CELLS, FILM_COLUMNS, LATEST_CHANGES, MAIN

_HEADER = "title,director,cast_names,country,release_year,adult,duration_mins,genres,description"
_FIELD = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_FIELDS = ", ".join(
    f"{sql.nullify_markers(f'cells[{position}]')} AS {name}"
    for position, name in enumerate(_HEADER.split(","), 1)
)
_UNQUOTED = """CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
_FIRST_YEAR = "TRY_CAST(regexp_extract(release_year, '[0-9]{4}') AS INTEGER)"
_REQUIRED = (
    "unnest(['id', 'title', 'release_year', 'genres', 'director']) AS required(name)"
)

CSV_SCAN = f"""
SELECT line_no, file_name, status, {_FIELDS}
FROM (
    SELECT *,
        CASE WHEN csv_text = '' THEN 'blank'
             WHEN csv_text = '{_HEADER}' THEN 'header'
             WHEN regexp_full_match(csv_text, '{_FIELD}(?:,{_FIELD}){{0,8}}') THEN 'ok'
             ELSE 'malformed' END AS status,
        CASE WHEN status = 'ok' THEN
            [{_UNQUOTED} FOR f IN regexp_extract_all(csv_text || ',', '({_FIELD}),', 1)]
        END AS cells
    FROM delivery_lines)"""

LOAD_WITHOUT_IDS = f"""
SELECT row_number() OVER (ORDER BY line_no) AS id, line_no,
    coalesce(title, 'Unknown Title') AS title, coalesce(director, 'Unknown Director') AS director,
    coalesce(country, 'Unknown') AS country, coalesce(genres, 'Unknown') AS genres
FROM ({CSV_SCAN}) WHERE status = 'ok'"""

CSV_TYPE_INFERENCE = f"""
SELECT column_name,
    CASE WHEN bool_and(kind = 'null') THEN 'string'
         WHEN bool_and(kind IN ('null', 'integer')) THEN 'bigint'
         WHEN bool_and(kind IN ('null', 'integer', 'decimal')) THEN 'double'
         WHEN bool_and(kind IN ('null', 'boolean')) THEN 'boolean'
         ELSE 'string' END AS inferred_type,
    count(*) FILTER (kind = 'null') AS null_cells,
    count(*) FILTER (kind = 'integer') AS integer_cells,
    count(*) FILTER (kind = 'decimal') AS decimal_cells,
    count(*) FILTER (kind = 'boolean') AS boolean_cells,
    count(*) FILTER (kind = 'text') AS text_cells
FROM (
    SELECT column_name,
        CASE WHEN cell IS NULL THEN 'null'
             WHEN {sql.parse_integer("cell", "BIGINT")} IS NOT NULL THEN 'integer'
             WHEN {sql.parse_double("cell")} IS NOT NULL THEN 'decimal'
             WHEN {sql.parse_boolean("cell")} IS NOT NULL THEN 'boolean'
             ELSE 'text' END AS kind
    FROM {EXPORT_CELLS} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE line_no)))
RIGHT JOIN (DESCRIBE SELECT * EXCLUDE line_no FROM film_exports) USING (column_name)
GROUP BY column_name"""

NORMALIZE_YEAR = f"""
SELECT line_no, release_year AS year_text, {_FIRST_YEAR} AS release_year,
    {_FIRST_YEAR} // 10 * 10 AS decade
FROM film_exports"""

MAIN_DATASET = f"SELECT * FROM {MAIN}"

GENRE_DATASETS = f"""
SELECT DISTINCT {sql.folder_name("label")} AS genre, line_no, id, title, genres
FROM {MAIN} JOIN (SELECT DISTINCT unnest({sql.genre_list()}) AS label FROM {MAIN})
    ON contains(genres, label)"""

GENRE_DATASETS_BY_TOKEN = f"""
SELECT {sql.genre_folder_names()} AS genre, line_no, id, title, genres FROM {MAIN}"""

_MERGED = f"""(
    SELECT {FILM_COLUMNS}, 'kept' AS origin, NULL AS change_id
    FROM {sql.deduplicate_films("films")} ANTI JOIN film_feed USING (id)
    UNION ALL
    SELECT {FILM_COLUMNS}, if(id IN (SELECT id FROM films), 'updated', 'inserted'), change_id
    FROM {LATEST_CHANGES} WHERE NOT withdrawn)"""

CATALOG_UPSERT = f"""
SELECT {FILM_COLUMNS}, decade, genre_count, clean_title, origin, change_id
FROM {sql.main_dataset(_MERGED)}"""

_VERSIONS = f"""(
    SELECT *, 0 AS version_no, false AS withdrawn FROM {sql.deduplicate_films("films")}
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) AS version_no
    FROM {sql.DISTINCT_CHANGES} WHERE id IS NOT NULL)"""

CATALOG_HISTORY = f"""
SELECT id, version_no, change_id, withdrawn, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    {", ".join(
        f"CASE WHEN NOT withdrawn THEN {name} END AS {name}"
        for name in ("title", "director", "genres", "release_year", "rating")
    )}
FROM {sql.main_dataset(_VERSIONS)}"""

CATALOG_AS_OF = f"""
WITH earlier AS (FROM film_feed WHERE changed_at <= '2024-02-15'), film_feed AS (FROM earlier)
SELECT * EXCLUDE (origin, change_id) FROM ({CATALOG_UPSERT})"""

GENRE_DATASETS_REFRESH = f"""
SELECT {sql.genre_folder_names()} AS genre, id, title, genres, change_id FROM ({CATALOG_UPSERT})"""


def _release_contents(number: int, feed_filter: str) -> str:
    return f"""(
    WITH film_feed AS (SELECT * FROM whole_feed WHERE {feed_filter}),
    listed AS MATERIALIZED ({CATALOG_UPSERT})
    SELECT {number} AS release_no, 'main_dataset' AS output_name, 'all' AS item,
        count(*) AS film_count, coalesce(sum(rating), 0) AS rating_sum
    FROM listed
    UNION ALL SELECT {number}, 'genres', genre, count(*), sum(rating)
    FROM (SELECT {sql.genre_folder_names()} AS genre, rating FROM listed) GROUP BY genre)"""


CATALOG_RELEASES = f"""
WITH whole_feed AS MATERIALIZED (SELECT * FROM film_feed)
{_release_contents(0, "false")}
UNION ALL {_release_contents(1, "published_at < '2024-02-01'")}
UNION ALL {_release_contents(2, "published_at < '2024-02-01' OR published_at >= '2024-03-01'")}
UNION ALL {_release_contents(3, "true")}"""

QUALITY_REPORT = f"""
WITH checked AS (SELECT * EXCLUDE line_no FROM {MAIN}),
counted AS (
    SELECT 'id' AS name, count(*) - count(id) AS bad FROM checked
    UNION ALL SELECT 'title', count(*) - count(title) FROM checked),
checks(check_name, bad_rows, message) AS (
    SELECT 'column_exists_' || name, NULL, 'Column ' || name || ' exists' FROM {_REQUIRED}
    UNION ALL SELECT 'id_data_type', NULL, 'ID column has correct integer type'
    UNION ALL SELECT 'no_nulls_' || name, bad,
        if(bad = 0, 'No null values in ', bad || ' null values found in ') || name FROM counted
    UNION ALL SELECT 'year_range', bad,
        if(bad = 0, 'All years are within', bad || ' years outside') || ' valid range (1900-2030)'
    FROM (SELECT count(*) AS bad FROM checked
          WHERE (release_year BETWEEN 1900 AND 2030) IS NOT TRUE))
SELECT check_name, if(bad_rows > 0, 'FAIL', 'PASS') AS status, bad_rows, message,
    (SELECT count(*) FROM checked) AS total_rows,
    14 AS total_columns,
    CAST(9 - count(*) FILTER (bad_rows > 0) OVER () AS INTEGER) AS passed_checks,
    CAST(count(*) FILTER (bad_rows > 0) OVER () AS INTEGER) AS failed_checks,
    (SELECT count(*) FROM (FROM checked EXCEPT ALL SELECT DISTINCT * FROM checked))
        AS duplicate_rows
FROM checks"""

QUALITY_REPORT_RAW = f"""
WITH datasets(dataset) AS (VALUES ('film_exports'), ('delivery_lines')),
checked AS (
    SELECT 'film_exports' AS dataset, line_no, id, title, release_year FROM {EXPORT_CELLS}
    UNION ALL
    SELECT 'delivery_lines', line_no, NULL, title, release_year FROM ({CSV_SCAN})
    WHERE status = 'ok'),
counted AS (
    UNPIVOT (
        SELECT dataset,
            if(dataset = 'film_exports', count(line_no) - count(id), NULL) AS no_nulls_id,
            count(line_no) - count(title) AS no_nulls_title,
            count(line_no) FILTER (({_FIRST_YEAR} BETWEEN 1900 AND 2030) IS NOT TRUE) AS year_range
        FROM datasets LEFT JOIN checked USING (dataset) GROUP BY dataset)
    ON no_nulls_id, no_nulls_title, year_range INTO NAME check_name VALUE bad_rows)
SELECT dataset, check_name, if(bad_rows > 0, 'FAIL', 'PASS') AS status, bad_rows FROM counted
UNION ALL SELECT 'film_exports', 'id_data_type', 'FAIL', NULL
UNION ALL SELECT dataset, 'column_exists_' || name,
    if(dataset = 'delivery_lines' AND name = 'id', 'FAIL', 'PASS'), NULL
FROM datasets, {_REQUIRED}"""

QUALITY_QUARANTINE = f"""
SELECT line_no, id, title, release_year, concat_ws(',',
    if(id IS NULL, 'no_nulls_id', NULL),
    if(title IS NULL, 'no_nulls_title', NULL),
    if(release_year BETWEEN 1900 AND 2030, NULL, 'year_range'),
    if(line_no > min(line_no) OVER (PARTITION BY {FILM_COLUMNS}), 'duplicate_row', NULL)) AS reasons
FROM films QUALIFY reasons <> ''"""

DUPLICATE_ROWS = f"""
SELECT line_no, id, min(line_no) OVER alike AS first_line, count(*) OVER alike AS copies
FROM {MAIN} WINDOW alike AS (PARTITION BY {FILM_COLUMNS}) QUALIFY line_no > first_line"""

DUPLICATE_TITLES = f"""
SELECT {sql.lower(sql.strip("title"))} AS clean_title, director, release_year,
    count(DISTINCT id) AS id_count, count(*) AS row_count, arg_min(id, line_no) AS first_id,
    list_sort(list(DISTINCT id)) AS ids
FROM films
WHERE id IS NOT NULL AND director IS NOT NULL AND release_year IS NOT NULL AND clean_title <> ''
GROUP BY ALL HAVING id_count > 1"""
