"""Per-user counts of recommendation candidates, without cross joining users with films.

Films that match no general rule are pre-aggregated by genres and years, and users are deduplicated
by preference key. The candidates added by a user's preferences are then the sum of three disjoint
counts: year matches, remaining genre matches, and remaining director matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.operators.recommendations import POPULAR_GENRES, general_rules
from filmloom.operators.user_picks import normalize_preferences, with_liked_genres
from filmloom.scaling.joins import range_join, tiled_join, with_totals
from filmloom.scaling.ranking import first_per_group
from filmloom.session import run_concurrently
from filmloom.sources.scratch import materialize

_YEAR_RANGE_COLUMNS = ["first_year", "last_year"]
_PREFERENCE_KEY_COLUMNS = ["genres", *_YEAR_RANGE_COLUMNS]


def candidate_totals(preferences: DataFrame, films: DataFrame) -> DataFrame:
    """Count each user's eligible films, and how many qualify only through their preferences."""
    users = normalize_preferences(preferences).withColumn(
        "genres", F.filter("genres", _can_add_candidates)
    )
    is_general = F.greatest(F.lit(False), *general_rules().values())
    # A row matching a general rule counts for every user, so only its id needs to be shuffled.
    match_cols = ["liked", "release_year", "director"]
    # A film with duplicate rows is eligible if any of them matches.
    film_profiles = materialize(
        with_liked_genres(films, users)
        .withColumn("general", is_general)
        .withColumns(
            {name: F.when(~F.col("general"), F.col(name)) for name in match_cols}
        )
        .groupBy("id")
        .agg(
            F.bool_or("general").alias("general"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("liked")))).alias(
                "liked"
            ),
            F.sort_array(F.collect_set("release_year")).alias("years"),
            F.when(F.min("director") == F.max("director"), F.min("director")).alias(
                "director"
            ),
        )
    )
    non_general_films = film_profiles.filter(~F.col("general"))
    match_counts = run_concurrently(
        films.sparkSession,
        {
            "years": lambda: _count_year_matches(users, non_general_films),
            "genres": lambda: _count_genre_only_matches(users, non_general_films),
            "directors": lambda: _count_director_only_matches(
                users, non_general_films, films.filter(~is_general)
            ),
        },
    )
    user_counts = (
        users.join(match_counts["years"], _YEAR_RANGE_COLUMNS, "left")
        .join(match_counts["genres"], _PREFERENCE_KEY_COLUMNS, "left")
        .join(match_counts["directors"], "user_id", "left")
    )
    added_count = (
        F.zeroifnull("in_years")
        + F.zeroifnull("in_genres")
        + F.zeroifnull("by_directors")
    )
    return with_totals(
        user_counts, film_profiles.agg(F.count_if("general").alias("general"))
    ).select(
        "user_id",
        (F.col("general") + added_count).alias("total_candidates"),
        added_count.alias("added_candidates"),
    )


def _can_add_candidates(genre: Column) -> Column:
    """Return false if ``genre`` contains a popular genre, as all users already get its films."""
    return ~F.greatest(
        F.lit(False), *(genre.contains(popular) for popular in POPULAR_GENRES)
    )


def _years_in_range() -> Column:
    return F.filter(
        "years", lambda year: year.between(*map(F.col, _YEAR_RANGE_COLUMNS))
    )


def _first_year_in_range() -> Column:
    return F.get(_years_in_range(), 0)


def _count_year_matches(users: DataFrame, films: DataFrame) -> DataFrame:
    film_counts = films.groupBy("years").count().withColumn("year", F.explode("years"))
    return (
        range_join(
            film_counts,
            "year",
            users.select(_YEAR_RANGE_COLUMNS).distinct(),
            *_YEAR_RANGE_COLUMNS
        )
        .filter(F.col("year") == _first_year_in_range())
        .groupBy(_YEAR_RANGE_COLUMNS)
        .agg(F.sum("count").alias("in_years"))
    )


def _count_genre_only_matches(users: DataFrame, films: DataFrame) -> DataFrame:
    """Count the films that match each preference key's genres but not its year range.

    Counts for a genre list are broken down by year only within the overall span of its users' year
    ranges. All other years are equivalent for those users, so they are summed before the shuffle.
    """
    preference_keys = materialize(users.select(_PREFERENCE_KEY_COLUMNS).distinct())
    first_year, last_year = map(F.col, _YEAR_RANGE_COLUMNS)
    year_spans = preference_keys.groupBy("genres").agg(
        F.min(F.when(first_year <= last_year, first_year)).alias("first_year"),
        F.max(F.when(first_year <= last_year, last_year)).alias("last_year"),
    )
    genre_lists = materialize(year_spans).withColumn("genre", F.explode("genres"))
    film_counts = materialize(films.groupBy("liked", "years").count())
    film_counts = film_counts.withColumn("genre", F.explode("liked"))
    counts_by_years = (
        tiled_join(
            genre_lists, film_counts, ["genre"], "genres", F.struct("liked", "years")
        )
        .filter(F.col("genre") == F.array_min(F.array_intersect("genres", "liked")))
        .groupBy("genres", _years_in_range().alias("years"))
        .agg(F.sum("count").alias("count"))
    )
    return (
        preference_keys.join(counts_by_years, "genres")
        .filter(_first_year_in_range().isNull())
        .groupBy(_PREFERENCE_KEY_COLUMNS)
        .agg(F.sum("count").alias("in_genres"))
    )


def _bucket_by_director(
    films: DataFrame, film_rows: DataFrame, user_directors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the films with a bucket key (``shelf``), and a director-to-bucket mapping.

    A film whose duplicate rows have different directors goes in the bucket of the director that
    most users prefer. It also gets its own bucket, for users who prefer only its other directors.
    """
    conflicting_credits = materialize(
        films.filter(F.col("director").isNull())
        .drop("director")
        .join(film_rows.select("id", "director"), "id")
        .distinct()
    )
    preferred_credits = conflicting_credits.join(
        user_directors.groupBy("director").count(), "director"
    )
    primary_credits = first_per_group(
        preferred_credits, ["id"], [F.desc("count"), "director"]
    ).drop("count")
    primary_credits = materialize(primary_credits).withColumn(
        "shelf", F.struct("director", "id")
    )
    shared_buckets = films.dropna(subset="director").unionByName(
        primary_credits.drop("shelf")
    )
    shared_buckets = shared_buckets.withColumn(
        "shelf", F.struct("director", F.lit(None).alias("id"))
    )
    per_film_mapping = (
        primary_credits.select("id", "shelf")
        .join(conflicting_credits, "id")
        .select("director", "shelf")
    )
    bucket_mapping = (
        shared_buckets.select("director", "shelf").union(per_film_mapping).distinct()
    )
    is_needed = F.col("shelf.id").isNull() | (
        F.col("director") != F.col("shelf.director")
    )
    return shared_buckets.unionByName(primary_credits), bucket_mapping.filter(is_needed)


def _count_director_only_matches(
    users: DataFrame, films: DataFrame, film_rows: DataFrame
) -> DataFrame:
    """Count each user's films that match only by director, using per-director buckets."""
    user_directors = users.withColumn("director", F.explode("directors"))
    bucketed_films, bucket_mapping = _bucket_by_director(
        films, film_rows, user_directors
    )
    is_counted_elsewhere = F.col("shelf.id").isNotNull() & F.array_contains(
        "directors", F.col("shelf.director")
    )
    user_buckets = materialize(
        user_directors.join(bucket_mapping, "director")
        .filter(~is_counted_elsewhere)
        .select("user_id", "shelf", *_PREFERENCE_KEY_COLUMNS)
        .distinct()
    )
    # The tiled join reads each side twice, so materialize both to avoid repeating the aggregation.
    preference_keys = materialize(user_buckets.drop("user_id").distinct())
    film_counts = materialize(bucketed_films.groupBy("shelf", "liked", "years").count())
    match_counts = (
        tiled_join(
            preference_keys,
            film_counts,
            ["shelf"],
            F.struct(*_PREFERENCE_KEY_COLUMNS),
            F.struct("liked", "years"),
        )
        .filter(~F.arrays_overlap("genres", "liked") & _first_year_in_range().isNull())
        .groupBy("shelf", *_PREFERENCE_KEY_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
    user_bucket_counts = user_buckets.join(
        match_counts, ["shelf", *_PREFERENCE_KEY_COLUMNS]
    )
    return user_bucket_counts.groupBy("user_id").agg(
        F.sum("count").alias("by_directors")
    )
