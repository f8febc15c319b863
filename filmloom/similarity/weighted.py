"""Similarity search over cleaned films by the weighted score of title, genres, director and year."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.functions import scores
from filmloom.functions.base import with_costly
from filmloom.functions.films import DEFAULT_YEAR
from filmloom.operators.cleaning import deduplicate_films
from filmloom.operators.filters import film_by_id
from filmloom.scaling.joins import lookup, repartition_if_small, with_totals
from filmloom.scaling.ranking import add_row_numbers, top_n_rows
from filmloom.similarity import requests as searches
from filmloom.sources.scratch import materialize

SCORED_COLUMNS = ("line_no", "id", "title", "director", "genres", "release_year")
SCORE_BUCKETS = 10


def select_scored_columns(films: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the columns used for scoring, adding a default ``release_year`` column if absent."""
    if "release_year" not in films.columns:
        films = films.withColumn("release_year", F.lit(DEFAULT_YEAR))
    return films.select(*SCORED_COLUMNS, *extra_cols)


def _with_score(rows: DataFrame) -> DataFrame:
    score = scores.weighted_similarity(F.col("target"), F.col("profile"))
    return with_costly(rows, "similarity_score", score)


def score_pairs(
    pairs: DataFrame, films: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Add the four component similarities and the weighted score to ``id_a``, ``id_b`` pairs.

    Pairs with an unknown film id are dropped.
    """
    profiles = materialize(
        deduplicate_films(select_scored_columns(films)).select(
            "id", scores.film_profile(stop_words).alias("profile")
        )
    )
    components = scores.score_components(F.col("a"), F.col("b"))
    score = scores.round_score(
        scores.weighted_sum({name: F.col(name) for name in components})
    )
    joined = repartition_if_small(pairs, F.struct(*pairs.columns))
    for side in "ab":
        join_key = f"id_{side}"
        joined = lookup(
            joined, profiles.toDF(join_key, side), [join_key], spread_by=pairs.columns
        )
    return joined.withColumns(components).select(
        *pairs.columns, *components, score.alias("similarity_score")
    )


def score_against_target(
    films: DataFrame,
    stop_words: Collection[str],
    film_id: int = searches.DEFAULT_FILM_ID,
    threshold: float = searches.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return all other films that score at least ``threshold`` against the target film.

    The result is empty if ``film_id`` is unknown. The target is a scalar subquery, so scoring
    needs no join.
    """
    rating = (
        F.col("rating") if "rating" in films.columns else F.lit(0.0).alias("rating")
    )
    films = select_scored_columns(films, rating)
    profile = scores.film_profile(stop_words)
    target = film_by_id(films, film_id).select(profile).scalar()
    return (
        repartition_if_small(films.filter(~F.col("id").eqNullSafe(film_id)))
        .transform(with_costly, "target", target)
        .filter(F.col("target").isNotNull())
        .transform(with_costly, "profile", profile)
        .transform(_with_score)
        .filter(F.col("similarity_score") >= threshold)
        .drop("target", "profile")
    )


def top_similar(
    scored: DataFrame, top_n: int | None = searches.DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` films (all if None) with ``match_rank``, breaking ties by ``line_no``."""
    order = [-F.col("similarity_score"), "line_no"]
    if top_n is None:
        return add_row_numbers(scored, order, "match_rank").select(
            "match_rank", *scored.columns
        )
    return top_n_rows(scored, order, top_n, "match_rank")


def _blocking_keys(profile: Column, min_score: Column | None = None) -> Column:
    """Build an array of hashed blocking keys from the attributes two films can share.

    With ``min_score``, include only the keys needed to find every film that reaches it. For example,
    a film with no shared title term scores at most 0.6, so above that the title keys are enough.
    """

    def hash_keys(key_type: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.xxhash64(F.lit(key_type), value))

    terms = F.map_keys(profile["terms"])
    title_terms = F.when(F.size(terms) > 0, terms).otherwise(F.array(profile["title"]))
    max_genre_year_score = scores.GENRE_WEIGHT + scores.YEAR_WEIGHT
    # Each tier of keys, with the maximum score of a film that shares no key from an earlier tier.
    key_tiers = [
        (hash_keys("title", title_terms), 1.0),
        (
            hash_keys("director", F.array(profile["director"])),
            scores.DIRECTOR_WEIGHT + max_genre_year_score,
        ),
        (hash_keys("genre", profile["genres"]), max_genre_year_score),
        (hash_keys("year", F.array(profile["year"])), scores.YEAR_WEIGHT),
        (
            hash_keys("any", F.lit([0])),
            scores.YEAR_WEIGHT * math.exp(-1 / scores.YEAR_DECAY),
        ),
    ]
    if min_score is None:
        return F.array_distinct(F.concat(*(keys for keys, _ in key_tiers)))
    required_keys = [
        F.when(min_score <= max_score + scores.SCORE_TOLERANCE, keys)
        for keys, max_score in key_tiers
    ]
    return F.array_distinct(F.flatten(F.array_compact(F.array(*required_keys))))


def index_targets(targets: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Materialize one row per target and blocking key. Targets need ``film_id`` and ``floor``."""
    return materialize(
        targets.select(
            "film_id", "floor", scores.film_profile(stop_words).alias("target")
        )
        .withColumn("target_keys", _blocking_keys(F.col("target"), F.col("floor")))
        .withColumn("key", F.explode_outer("target_keys"))
    )


def match_targets(
    films: DataFrame, target_index: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Add ``film_id`` and ``similarity_score`` for each target whose ``floor`` score a film meets.

    ``films`` may be a streaming DataFrame. To avoid duplicates, a pair that shares several blocking
    keys is scored only under the smallest one.
    """
    min_shared_key = F.array_min(F.array_intersect("target_keys", "film_keys"))
    return (
        with_costly(films, "profile", scores.film_profile(stop_words))
        .withColumn("film_keys", _blocking_keys(F.col("profile")))
        .withColumn("key", F.explode_outer("film_keys"))
        .join(target_index, "key")
        .filter(searches.is_candidate() & (F.col("key") == min_shared_key))
        .transform(_with_score)
        .filter(F.col("similarity_score") >= F.col("floor"))
        .select(*films.columns, "film_id", "similarity_score")
    )


def run_search_requests(
    requests: DataFrame, films: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Run all saved search requests, each with its own target, threshold and result limit."""
    requests = searches.with_defaults(requests)
    films = select_scored_columns(films)
    target_index = index_targets(searches.get_target_films(requests, films), stop_words)
    scored = match_targets(repartition_if_small(films), target_index, stop_words)
    matches = searches.rank_matches(requests, scored, "similarity_score")
    return searches.filter_by_threshold(matches, "similarity_score").select(
        "request_id", "match_rank", "line_no", "id", "title", "similarity_score"
    )


def score_distribution(
    film_ids: DataFrame, films: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Build a ten-bucket histogram of catalog scores per ``film_id``, with cumulative counts.

    Only films that could score above the lowest bucket are scored. That bucket's count is derived
    by subtraction from the total.
    """
    films = select_scored_columns(films)
    requests = film_ids.select(
        "film_id", F.lit(1 / SCORE_BUCKETS).alias("similarity_threshold")
    )
    target_index = index_targets(searches.get_target_films(requests, films), stop_words)
    raw_bucket = F.floor(
        F.col("similarity_score") * SCORE_BUCKETS
        + scores.SCORE_TOLERANCE / SCORE_BUCKETS
    )
    bucket = F.least(raw_bucket, F.lit(SCORE_BUCKETS - 1)).cast("int").alias("bucket")
    upper_buckets = (
        match_targets(repartition_if_small(films), target_index, stop_words)
        .groupBy("film_id", bucket)
        .count()
    )
    totals = _count_scorable_candidates(
        target_index.select("film_id", "target.year").distinct(), films
    )

    count = F.col("count")
    is_lowest = F.col("bucket") == 0
    bucket_window = Window.partitionBy("film_id").orderBy(F.desc("bucket"))
    cumulative_count = F.sum(F.when(~is_lowest, count).otherwise(0)).over(bucket_window)
    return (
        upper_buckets.unionByName(totals.withColumn("bucket", F.lit(0)))
        .select(
            "film_id",
            "bucket",
            F.when(is_lowest, count - cumulative_count)
            .otherwise(count)
            .alias("film_count"),
            F.when(is_lowest, count)
            .otherwise(cumulative_count)
            .alias("films_at_or_above"),
        )
        .filter(F.col("film_count") > 0)
    )


def _count_scorable_candidates(targets: DataFrame, films: DataFrame) -> DataFrame:
    """Count each target's candidates, excluding those whose score is null due to a missing year."""
    year = F.col("release_year")
    target_year = F.col("year")
    counts = F.struct(
        F.count("*").alias("rows"),
        F.count(year).alias("dated"),
        F.count_if(year == 0).alias("zero"),
    )

    def get_scorable_count(year_counts: Column) -> Column:
        null_year_case = F.when(target_year.isNull(), year_counts["zero"])
        return null_year_case.when(target_year == 0, year_counts["rows"]).otherwise(
            year_counts["dated"]
        )

    target_rows = films.withColumnRenamed("id", "film_id").join(targets, "film_id")
    counts_df = with_totals(
        target_rows.groupBy("film_id", "year").agg(counts.alias("own")),
        films.agg(counts.alias("all")),
    )
    return counts_df.select(
        "film_id",
        (get_scorable_count(F.col("all")) - get_scorable_count(F.col("own"))).alias(
            "count"
        ),
    )
