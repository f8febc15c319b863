"""Batch recommendations for all users, without cross joining users with the catalog.

One ranked shortlist is built for each preferred genre, director and year range. A user's top n
films are always within the top n of the shortlists for their preferences, so only those rows are
read per user, regardless of catalog size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.operators.cleaning import deduplicate_films
from filmloom.operators.recommendations import (
    DEFAULT_NUM_RECOMMENDATIONS,
    PREFERRED_DIRECTOR,
    PREFERRED_GENRE,
    PREFERRED_YEARS,
    RecommendationRule,
    general_rules,
)
from filmloom.scaling.joins import lookup, range_join, with_matching_substrings
from filmloom.scaling.ranking import Ordering, largest, top_n_per_group
from filmloom.sources.scratch import materialize


def normalize_preferences(users: DataFrame) -> DataFrame:
    """Normalize preferences to non-null sorted sets, a year range and a ``wanted`` pick count.

    Null lists become empty arrays and null years become an empty range. An explicitly empty genre
    list matches every film, so it becomes ``[""]``: the empty string is a substring of any value.
    """
    empty_array = F.array().cast("array<string>")

    def to_sorted_set(col_name: str) -> Column:
        return F.sort_array(F.array_distinct(F.array_compact(col_name)))

    genres = to_sorted_set("preferred_genres")
    first_year = F.col("preferred_years.first_year")
    last_year = F.col("preferred_years.last_year")
    return users.select(
        "user_id",
        F.when(genres == empty_array, F.lit([""]))
        .otherwise(F.coalesce(genres, empty_array))
        .alias("genres"),
        F.coalesce(to_sorted_set("preferred_directors"), empty_array).alias(
            "directors"
        ),
        F.when(first_year <= last_year, first_year).otherwise(1).alias("first_year"),
        F.when(first_year <= last_year, last_year).otherwise(0).alias("last_year"),
        F.coalesce("num_recommendations", F.lit(DEFAULT_NUM_RECOMMENDATIONS)).alias(
            "wanted"
        ),
    )


def with_liked_genres(films: DataFrame, users: DataFrame) -> DataFrame:
    """Drop null ids and add ``liked``: the preferred genres that are substrings of ``genres``."""
    preferred_genres = users.select(F.explode("genres")).distinct()
    return with_matching_substrings(
        films.filter(F.col("id").isNotNull()), "genres", preferred_genres, "liked"
    )


def _shortlist_key(kind: str, *parts: Column | str) -> Column:
    """Build a compact, unambiguous key for a shortlist."""
    return F.concat(F.lit(kind), F.to_json(F.array(*parts)))


def _read_shortlists(
    users: DataFrame, shortlist_keys: Column, shortlists: DataFrame
) -> DataFrame:
    """Return each user's top ``wanted`` entries from every shortlist in ``shortlist_keys``.

    Shortlists are joined in pages of doubling size, so one user requesting a very long list does
    not force every other user to read it. Popular lists are spread across tasks to avoid skew.
    """

    def page_number(rank_col: str) -> Column:
        return F.length(F.bin(F.shiftright(rank_col, 5)))

    requested_pages = (
        users.filter(F.col("wanted") > 0)
        .select("user_id", "wanted", F.explode(shortlist_keys).alias("list"))
        .withColumn("page", F.explode(F.sequence(F.lit(1), page_number("wanted"))))
    )
    pages = materialize(shortlists.withColumn("page", page_number("place")))
    entries = lookup(requested_pages, pages, ["list", "page"], spread_by=["user_id"])
    return entries.filter(F.col("place") <= F.col("wanted"))


def _take_top_picks(entries: DataFrame, order_by: Ordering, max_rank: int) -> DataFrame:
    ranked = top_n_per_group(entries, ["user_id"], order_by, max_rank, "pick_rank")
    return ranked.filter(F.col("pick_rank") <= F.col("wanted"))


def _merge_entries(entries: DataFrame, *group: str) -> DataFrame:
    """Deduplicate entries by group and film, keeping the highest score and earliest candidate."""
    aggregations = [
        F.max("score").alias("score"),
        F.min("candidate").alias("candidate"),
    ]
    return entries.groupBy(*group, "id").agg(*aggregations)


def _rule_matches(films: DataFrame) -> DataFrame:
    """Return each film's first candidate per rule and value, with its first general candidate."""

    def build_match(kind: str, rule: RecommendationRule, value: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            value.cast("string").alias("value"),
            F.lit(rule.score).alias("score"),
            F.struct(F.lit(rule.number).alias("rule"), "line_no").alias("candidate"),
        )

    general_matches = [
        F.when(condition, build_match("general", rule, F.lit("")))
        for rule, condition in general_rules().items()
    ]
    single_value_matches = F.array(
        F.coalesce(*general_matches),
        build_match("director", PREFERRED_DIRECTOR, F.col("director")),
        build_match("year", PREFERRED_YEARS, F.col("release_year")),
    )
    genre_matches = F.transform(
        "liked", lambda genre: build_match("genre", PREFERRED_GENRE, genre)
    )
    match_rows = films.select(
        "id", F.inline(F.concat(single_value_matches, genre_matches))
    ).dropna(subset="value")
    matches = materialize(_merge_entries(match_rows, "kind", "value"))
    general_candidates = matches.filter(F.col("kind") == "general").select(
        "id", F.col("candidate").alias("general")
    )
    return matches.join(general_candidates, "id", "left")


def _build_shortlists(films: DataFrame, users: DataFrame, max_rank: int) -> DataFrame:
    """Return the top ``max_rank`` films of every shortlist that a user may request."""
    kind, value = F.col("kind"), F.col("value")

    def take_top_n(entries: DataFrame) -> DataFrame:
        return top_n_per_group(entries, ["list"], ["candidate"], max_rank, "place")

    matches = _rule_matches(with_liked_genres(films, users))
    # General rules have the lowest rule numbers, so they determine a film's order for all users.
    single_rule_entries = matches.select(
        F.concat(kind, _shortlist_key("", value)).alias("list"),
        "id",
        "score",
        F.coalesce("general", "candidate").alias("candidate"),
        F.when(kind == "year", value).cast("int").alias("year"),
    )
    # A director's non-general films rank higher in a preferred genre, so each pair needs a list.
    personalized_matches = matches.filter(F.col("general").isNull())
    director_matches = personalized_matches.filter(kind == "director").select(
        "id", value.alias("director"), "score"
    )
    director_genre_entries = director_matches.join(
        personalized_matches.filter(kind == "genre").drop("score"), "id"
    ).select(
        _shortlist_key("both", "director", "value").alias("list"),
        "id",
        "score",
        "candidate",
    )
    shortlists = materialize(
        take_top_n(
            single_rule_entries.unionByName(
                director_genre_entries, allowMissingColumns=True
            )
        )
    )

    range_cols = ["first_year", "last_year"]
    range_matches = range_join(
        shortlists.dropna(subset="year"),
        "year",
        users[range_cols].distinct(),
        *range_cols
    )
    range_entries = _merge_entries(
        range_matches.withColumn("list", _shortlist_key("years", *range_cols)), "list"
    )
    return (
        shortlists.filter(F.col("year").isNull())
        .drop("year")
        .union(take_top_n(range_entries))
    )


def recommend_for_users(preferences: DataFrame, films: DataFrame) -> DataFrame:
    """Rank recommendations from cleaned films for every user, following the single-user rules.

    Preferred genres are matched as literal strings here, not as patterns.
    """
    users = normalize_preferences(preferences)
    max_rank = largest(users, "wanted")

    def build_director_genre_keys(director: Column) -> Column:
        return F.transform(
            "genres", lambda genre: _shortlist_key("both", director, genre)
        )

    shortlist_keys = F.concat(
        F.array(
            _shortlist_key("general", F.lit("")),
            _shortlist_key("years", "first_year", "last_year"),
        ),
        F.transform("genres", lambda genre: _shortlist_key("genre", genre)),
        F.transform("directors", lambda director: _shortlist_key("director", director)),
        F.flatten(F.transform("directors", build_director_genre_keys)),
    )
    entries = _read_shortlists(
        users, shortlist_keys, _build_shortlists(films, users, max_rank)
    )
    picks = _take_top_picks(
        _merge_entries(entries, "user_id", "wanted"),
        [-F.col("score"), "candidate"],
        max_rank,
    )
    return picks.select("user_id", "pick_rank", "id", "score")


def top_rated_by_preferred_directors(
    preferences: DataFrame, films: DataFrame
) -> DataFrame:
    """Return the highest-rated cleaned films by each user's preferred directors."""
    users = normalize_preferences(preferences)
    max_rank = largest(users, "wanted")
    order_by = [-F.col("rating"), "line_no"]
    unique_films = deduplicate_films(
        films.select("line_no", "id", "director", "rating")
    )
    shortlists = top_n_per_group(
        unique_films, ["director"], order_by, max_rank, "place"
    )
    entries = _read_shortlists(
        users, F.col("directors"), shortlists.withColumn("list", F.col("director"))
    )
    picks = _take_top_picks(entries, order_by, max_rank)
    return picks.select("user_id", "pick_rank", "id", "director", "rating")
