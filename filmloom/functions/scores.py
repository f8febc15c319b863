"""Weighted pairwise film similarity based on title, genres, director and release year.

The scoring functions take the structs built by :func:`film_profile`, so each film is tokenized
only once regardless of how many pairs it appears in.
"""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmloom.functions.genres import genre_set
from filmloom.functions.text import term_counts, text_terms

# Weight of each component in the overall score.
TITLE_WEIGHT = 0.4
GENRE_WEIGHT = 0.3
DIRECTOR_WEIGHT = 0.2
YEAR_WEIGHT = 0.1
# Year difference over which year similarity decays by a factor of e.
YEAR_DECAY = 20.0
# Maximum vocabulary size for a pair of titles; the most frequent terms are kept.
MAX_TITLE_TERMS = 100
# Smoothed IDF of a term that occurs in one of two documents. A term in both has an IDF of 1.
UNSHARED_TERM_IDF = 1 + math.log(1.5)

COMPONENT_WEIGHTS = {
    "title_similarity": TITLE_WEIGHT,
    "genre_similarity": GENRE_WEIGHT,
    "director_similarity": DIRECTOR_WEIGHT,
    "year_similarity": YEAR_WEIGHT,
}

# Scores are compared at this precision so that floating-point summation order cannot affect matches.
SCORE_DECIMALS = 9
# Tolerance that prevents a pruning bound from rejecting a score that meets its threshold.
SCORE_TOLERANCE = 1e-8


def round_score(score: Column) -> Column:
    """Round a score to the precision used for thresholds and ranking."""
    scale = 10.0**SCORE_DECIMALS
    return F.rint(score * scale) / scale


def film_profile(stop_words: Collection[str]) -> Column:
    """Build a struct of scoring features from title, genres, director and release_year."""
    title = F.col("title")
    return F.struct(
        F.lower(F.coalesce(title, F.lit(""))).alias("title"),
        F.map_from_entries(term_counts(text_terms(title, stop_words))).alias("terms"),
        genre_set(F.coalesce("genres", F.lit(""))).alias("genres"),
        F.col("director"),
        F.col("release_year").cast("bigint").alias("year"),
    )


def title_similarity(a: Column, b: Column) -> Column:
    """Compute the TF-IDF cosine similarity of two titles, with IDF fitted on that pair only.

    Non-empty titles with no terms, such as "It", score 1 if they match case-insensitively.
    """
    terms_a, terms_b = a["terms"], b["terms"]
    size_a, size_b = F.size(terms_a), F.size(terms_b)
    num_shared = F.size(F.array_intersect(F.map_keys(terms_a), F.map_keys(terms_b)))
    max_tf = F.greatest(
        F.array_max(F.map_values(terms_a)), F.array_max(F.map_values(terms_b))
    )

    def squared_norm(size: Column) -> Column:
        return num_shared + (size - num_shared) * UNSHARED_TERM_IDF**2

    cosine = (
        F.when(
            (size_a == 0) | (size_b == 0),
            ((a["title"] == b["title"]) & (a["title"] != "")).cast("double"),
        )
        .when(~F.arrays_overlap(F.map_keys(terms_a), F.map_keys(terms_b)), 0.0)
        .when(
            (max_tf == 1) & (size_a + size_b <= MAX_TITLE_TERMS),
            num_shared / F.sqrt(squared_norm(size_a) * squared_norm(size_b)),
        )
        .otherwise(_cosine_of_counts(terms_a, terms_b))
    )
    return F.least(cosine, F.lit(1.0))


def _cosine_of_counts(terms_a: Column, terms_b: Column) -> Column:
    """Compute the full TF-IDF cosine, for titles that repeat a term or exceed the term limit."""
    zero = F.lit(0.0)

    def build_tfidf_entry(term: Column, tf_a: Column, tf_b: Column) -> Column:
        idf = F.when(tf_a.isNull() | tf_b.isNull(), UNSHARED_TERM_IDF).otherwise(1.0)
        tf_a = F.coalesce(tf_a, zero)
        tf_b = F.coalesce(tf_b, zero)
        return F.struct(
            (-tf_a - tf_b).alias("rarity"),
            term.alias("term"),
            (tf_a * idf).alias("a"),
            (tf_b * idf).alias("b"),
        )

    def accumulate(acc: Column, entry: Column) -> Column:
        a, b = entry["a"], entry["b"]
        return F.array(acc[0] + a * b, acc[1] + a * a, acc[2] + b * b)

    entries = F.sort_array(
        F.map_values(F.map_zip_with(terms_a, terms_b, build_tfidf_entry))
    )
    return F.aggregate(
        F.slice(entries, 1, MAX_TITLE_TERMS),
        F.array(zero, zero, zero),
        accumulate,
        lambda acc: F.coalesce(F.try_divide(acc[0], F.sqrt(acc[1] * acc[2])), zero),
    )


def genre_jaccard(a: Column, b: Column) -> Column:
    """Compute the Jaccard similarity of two films' genre sets, or 0 if either is empty."""
    num_shared = F.size(F.array_intersect(a["genres"], b["genres"]))
    return num_shared / F.greatest(
        F.size(a["genres"]) + F.size(b["genres"]) - num_shared, F.lit(1)
    )


def director_match(a: Column, b: Column) -> Column:
    """Return 1 if the director fields match exactly (null-safe), otherwise 0."""
    return a["director"].eqNullSafe(b["director"]).cast("double")


def year_similarity(year_a: Column, year_b: Column) -> Column:
    """Compute a similarity that decays exponentially with the year difference.

    Returns 0 if either year is 0, otherwise null if either year is null.
    """
    similarity = F.exp(-F.abs(year_a - year_b) / YEAR_DECAY)
    return F.when((year_a == 0) | (year_b == 0), 0.0).otherwise(similarity)


def score_components(a: Column, b: Column) -> dict[str, Column]:
    """Return the four component similarities of two profiles, keyed by column name."""
    return {
        "title_similarity": title_similarity(a, b),
        "genre_similarity": genre_jaccard(a, b),
        "director_similarity": director_match(a, b),
        "year_similarity": year_similarity(a["year"], b["year"]),
    }


def weighted_sum(components: Mapping[str, Column]) -> Column:
    """Sum the given components, weighted by ``COMPONENT_WEIGHTS``."""
    first, *rest = (
        score * COMPONENT_WEIGHTS[name] for name, score in components.items()
    )
    return sum(rest, first)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Compute the similarity of two profiles in [0, 1], or null if year similarity is null."""
    return round_score(weighted_sum(score_components(a, b)))
