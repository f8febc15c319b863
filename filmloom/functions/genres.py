"""Parsers for comma-separated genre lists. They intentionally differ in how they normalize."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one non-empty list item, excluding leading and trailing Unicode whitespace.
_GENRE_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def genre_pieces(genres: Column) -> Column:
    """Split on commas, preserving whitespace and empty items."""
    return F.split(genres, ",")


def genre_count(genres: Column) -> Column:
    """Count the items, including empty ones (``'Drama,'`` has two). Returns 0 for null."""
    return F.coalesce(F.array_size(genre_pieces(genres)), F.lit(0))


def genre_tokens(genres: Column) -> Column:
    """Return the trimmed, non-empty items, preserving order, case and duplicates."""
    return F.regexp_extract_all(genres, F.lit(_GENRE_PATTERN), 0)


def genre_set(genres: Column) -> Column:
    """Return the distinct lowercased genres in sorted order."""
    return F.sort_array(F.array_distinct(genre_tokens(F.lower(genres))))


def main_genre(genres: Column) -> Column:
    """Return the first listed genre in lowercase, or null if there is none."""
    return F.lower(F.get(genre_tokens(genres), 0))


def safe_name(genre: Column) -> Column:
    """Convert a genre to a directory name, replacing spaces with ``_`` and ``&`` with ``and``."""
    return F.replace(F.translate(genre, " ", "_"), F.lit("&"), F.lit("and"))
