"""Synthetic texts and tables for tests."""

import random
import string

from filmloom.sources.tables import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc_key text_key host words score kept spans size count block epoch n_tokens source_key "
    "surplus changes label term position _salt"
).split()
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def random_text(seed, num_words):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    letters = (
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))
        for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


def apply_random_edits(text, seed, num_edits):
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position, (num_removed, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_removed] = [random_text(rng.random(), 1)] * max(
            num_inserted, len(words) == 1
        )
    return " ".join(words)


LONG_TEXT = random_text("long", 60_000)
# Covers null, blank, long and non-Latin texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\n\x0b\x0c"),
    (903, LONG_TEXT),
    (904, "ÉTÉ Ünï 日本語のテキスト 🎬 \xa0 a\x00b"),
    (905, random_text("twice", 70)),
    (905, random_text("twice", 70)),
    (906, random_text("one id", 70)),
    (906, random_text("two texts", 70)),
    (None, random_text("no id", 70)),
    (None, random_text("no id either", 70)),
    (None, None),
]


def make_documents(spark, rows):
    """Build a document DataFrame from (id, text) pairs, with some null sources and conflicting columns."""
    schema_ddl = ", ".join(
        [
            DOCUMENT_SCHEMA,
            *(f"`{name}` string" for name in [*CONFLICTING_COLUMNS, "a.b"]),
        ]
    )
    extra_values = ["mine"] * (len(CONFLICTING_COLUMNS) + 1)
    full_rows = [
        (
            doc_id,
            text,
            None,
            ("x", "y", None)[(doc_id or 0) % 3],
            len(text or ""),
            *extra_values,
        )
        for doc_id, text in rows
    ]
    return literal_table(spark, full_rows, schema_ddl)
