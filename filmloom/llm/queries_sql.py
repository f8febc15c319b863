"""DuckDB SQL reference implementations of the corpus queries that have a fixed expected result."""

_LOWER_TEXT_SQL = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

RULE_COUNTS = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w,
           [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS l
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS i,
           unnest(list_transform(range(1, len(w) - 1), lambda n: w[n:n + 2])) AS three
    FROM parts
), repeated AS (
    SELECT doc_id, count(DISTINCT i + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(l) - len(list_distinct(l)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeated USING (doc_id)
"""

BENCHMARK_HITS = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w,
           least(len(w), 10) AS size
    FROM benchmark WHERE size > 0
), phrases AS (
    SELECT item_id,
           unnest(list_transform(range(len(w) - size + 1), lambda n: w[n + 1:n + size])) AS run
    FROM items
), runs AS (
    SELECT doc_id, size, unnest(range(len(w) - size + 1)) AS start,
           unnest(list_transform(range(len(w) - size + 1), lambda n: w[n + 1:n + size])) AS run
    FROM texts, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS hit
    FROM runs JOIN phrases USING (run)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(w[n + 1:n + 3], ' ') FOR n IN range(greatest(len(w) - 2, least(len(w), 1)))
    ]) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, far) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON far = one
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(far) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sets
"""
