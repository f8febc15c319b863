"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL favors simplicity over performance, using brute-force pairwise comparisons where
needed. It reuses none of the Spark code, so the tests compare two independent implementations.
"""

_WHITESPACE_PATTERN = r"[\s\p{Z}\x{0B}\x{85}]+"
_NULL_MARKERS = """'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
    '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""

FILM_COLUMNS = """id, title, director, cast_names, country, release_year, adult, duration_mins,
    genres, description, rating"""


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def lower(text: str) -> str:
    """Build a lowercase expression with the Unicode rules for dotted I and final sigma.

    DuckDB's ``lower`` only maps individual characters, so it misses these special cases.
    """
    final_sigma_args = r"'([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g'"
    return f"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), {final_sigma_args}))"


def genre_list(genres: str = "genres") -> str:
    return (
        f"[g FOR g IN [{strip('p')} FOR p IN string_split({genres}, ',')] IF g <> '']"
    )


def folder_name(genre: str) -> str:
    return f"replace(replace({genre}, ' ', '_'), '&', 'and')"


def genre_folder_names(genres: str = "genres") -> str:
    return f"unnest(list_distinct([{folder_name('label')} FOR label IN {genre_list(genres)}]))"


def nullify_markers(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ({_NULL_MARKERS}) THEN {column} END"


def parse_integer(column: str, sql_type: str) -> str:
    return f"TRY_CAST(regexp_extract({column}, '^ *([+-]?[0-9]+) *$', 1) AS {sql_type})"


def parse_double(column: str) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"TRY_CAST(regexp_extract({column}, '^ *({number_pattern}) *$', 1) AS DOUBLE)"
    )


def parse_boolean(column: str) -> str:
    return f"CASE lower(trim({column}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END"


def main_dataset(source: str = "films") -> str:
    return f"""(
    SELECT *,
        CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade,
        CAST(len(string_split(genres, ',')) AS INTEGER) AS genre_count,
        {lower(strip("title"))} AS clean_title
    FROM (
        SELECT * REPLACE (
            coalesce(title, 'Unknown Title') AS title,
            coalesce(director, 'Unknown Director') AS director,
            coalesce(genres, 'Unknown') AS genres,
            coalesce(country, 'Unknown') AS country,
            CASE WHEN NOT isnan(rating) THEN least(greatest(rating, 0), 10) ELSE 0 END AS rating)
        FROM {source}))"""


def deduplicate_films(source: str) -> str:
    return f"""(SELECT * FROM {source} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1)"""


def term_counts(source: str, keys: str, text: str, bigrams: bool = True) -> str:
    """Build a term frequency subquery with the columns in ``keys``, ``term`` and ``term_count``."""
    tokens_expr = rf"regexp_extract_all({lower(text)}, '[\p{{L}}\p{{N}}_]{{2,}}')"
    bigrams_expr = (
        "[words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]"
        if bigrams
        else "[]"
    )
    return f"""(
    SELECT {keys}, term, CAST(count(*) AS INTEGER) AS term_count
    FROM (
        SELECT {keys}, unnest(words || {bigrams_expr}) AS term
        FROM (
            SELECT {keys}, [w FOR w IN {tokens_expr} IF NOT list_contains(ignored, w)] AS words
            FROM {source}, (SELECT coalesce(list(word), []) AS ignored FROM stop_words)))
    GROUP BY ALL)"""


def tfidf_tables(
    source: str, text: str, bigrams: bool = True, max_terms: int | None = 1000
) -> str:
    """Build the TF-IDF CTEs ``docs``, ``vocabulary`` and ``weights``, fitted per ``scope``."""
    return f"""
    docs AS MATERIALIZED (SELECT * FROM {source}),
    counts AS MATERIALIZED {term_counts("docs", "scope, line_no, id", text, bigrams)},
    vocabulary AS MATERIALIZED (
        SELECT scope, term,
            CAST(row_number() OVER (PARTITION BY scope ORDER BY sum(term_count) DESC, term)
                AS INTEGER) AS term_rank,
            CAST(sum(term_count) AS BIGINT) AS occurrences,
            count(*) AS film_count,
            ln((1 + n) / (1 + count(*))) + 1 AS idf
        FROM counts JOIN (SELECT scope, count(*) AS n FROM docs GROUP BY scope) USING (scope)
        GROUP BY scope, term, n
        {f"QUALIFY term_rank <= {max_terms}" if max_terms else ""}),
    weights AS MATERIALIZED (
        SELECT scope, line_no, id, term, term_count, term_count * idf
            / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY scope, line_no)) AS weight
        FROM counts JOIN vocabulary USING (scope, term))"""


MAIN = main_dataset()
EXPORT_CELLS = f"""(
    SELECT line_no, {nullify_markers("COLUMNS(* EXCLUDE line_no)")} FROM film_exports)"""
DISTINCT_CHANGES = "(SELECT DISTINCT * FROM film_feed)"
UPSERTED_FILMS = main_dataset(f"(SELECT * FROM {DISTINCT_CHANGES} WHERE NOT withdrawn)")
LATEST_CHANGES = """(SELECT * FROM film_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)"""
