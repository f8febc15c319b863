"""Rating statistics, director filmographies and genre trends across the catalog."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.functions.films import decade, clip_rating
from filmloom.functions.genres import genre_set, genre_tokens
from filmloom.operators.cleaning import deduplicate_films
from filmloom.operators.filters import filter_year_range
from filmloom.scaling.joins import lookup
from filmloom.scaling.ranking import add_row_numbers
from filmloom.sources.scratch import materialize, materialize_and_count

# The median is computed in two passes: find its histogram bucket, then search within that bucket.
_BUCKETS_PER_RATING_POINT = 1_000


def _explode_genres() -> Column:
    return F.explode(F.array_distinct(genre_tokens(F.col("genres"))))


def genre_rating_statistics(films: DataFrame) -> DataFrame:
    """Compute the film count, rated film count, and mean and exact median rating per genre.

    Pass uncleaned ratings so that missing values are excluded rather than counted as 0.
    The median is derived from cumulative counts, so no task holds all of a genre's ratings.
    """
    count, rating = F.col("films"), F.col("rating")
    histogram = materialize(
        films.groupBy("genres", clip_rating(rating).alias("rating"))
        .count()
        .withColumn("genre", _explode_genres())
        .groupBy("genre", "rating")
        .agg(F.sum("count").alias("films"))
        .withColumn("band", F.floor(rating * _BUCKETS_PER_RATING_POINT))
    )
    rated_count = F.sum(F.when(rating.isNotNull(), count).otherwise(0))
    means = histogram.groupBy("genre").agg(
        F.sum(count).alias("film_count"),
        rated_count.alias("rated_count"),
        F.try_divide(F.sum(rating * count), rated_count).alias("average_rating"),
    )

    contains_median = F.col("half").between(F.col("through") - count, F.col("through"))
    genre_window = Window.partitionBy("genre")
    median_buckets = (
        histogram.filter(rating.isNotNull())
        .groupBy("genre", "band")
        .agg(F.sum(count).alias("films"))
        .withColumn("half", F.sum(count).over(genre_window) / 2)
        .withColumn("through", F.sum(count).over(genre_window.orderBy("band")))
        .filter(contains_median)
        .select("genre", "band", "half", (F.col("through") - count).alias("before"))
    )
    bucket_window = Window.partitionBy("genre", "band").orderBy("rating")
    medians = (
        histogram.join(median_buckets, ["genre", "band"])
        .withColumn("through", F.col("before") + F.sum(count).over(bucket_window))
        .filter(contains_median)
        .groupBy("genre")
        .agg(F.avg(rating).alias("median_rating"))
    )
    return means.join(medians, "genre", "left")


def director_filmography(films: DataFrame) -> DataFrame:
    """Return each film's career position, years since the previous film, and director totals.

    Pass uncleaned ratings. A window partitioned by director would put every film of a skewed key,
    such as a shared pseudonym, in one task. Instead, films are numbered by a distributed sort, and
    the window runs only over each director's distinct years.
    """
    year = F.col("release_year")
    unique_films = deduplicate_films(
        films.select("line_no", "id", "director", "release_year", "rating")
    )
    numbered_films = add_row_numbers(
        unique_films, ["director", year.asc_nulls_last(), "line_no"], "position"
    )
    # Use a struct as the join key so that null years also match.
    numbered_films = numbered_films.withColumn(
        "season", F.struct("director", "release_year")
    )

    director_window = Window.partitionBy("season.director")
    rating = clip_rating(F.col("rating"))
    director_year_stats = (
        numbered_films.groupBy("season")
        .agg(
            F.min("position").alias("start"),
            F.count("*").alias("films"),
            F.sum(rating).alias("points"),
            F.count(rating).alias("rated"),
        )
        .select(
            "season",
            "start",
            "films",
            F.min("start").over(director_window).alias("debut"),
            F.lag("season.release_year")
            .over(director_window.orderBy("start"))
            .alias("year_before"),
            F.sum("films").over(director_window).alias("director_films"),
            F.try_divide(
                F.sum("points").over(director_window),
                F.sum("rated").over(director_window),
            ).alias("mean"),
        )
    )
    previous_year = F.when(
        F.col("position") == F.col("start"), F.col("year_before")
    ).otherwise(year)
    enriched_films = lookup(
        numbered_films,
        materialize(director_year_stats),
        ["season"],
        spread_by=["id"],
        row_count="films",
    )
    return enriched_films.select(
        "id",
        "director",
        "release_year",
        (F.col("position") - F.col("debut") + 1).alias("film_no"),
        (year.cast("bigint") - previous_year).alias("years_since_previous"),
        "director_films",
        F.col("mean").alias("director_average_rating"),
    )


def genre_trends_by_decade(films: DataFrame) -> DataFrame:
    """Compute each genre's share of films per decade, along with its previous decade's share.

    Only years in the valid range count. ``previous_share`` is null if that decade has no films.
    """
    genre_string_counts = materialize(
        filter_year_range(films)
        .groupBy(decade(F.col("release_year")).alias("decade"), "genres")
        .count()
    )
    # Each decade's films count towards its own total and the next decade's ``earlier_films``.
    decade_totals = (
        genre_string_counts.withColumn("gap", F.explode(F.lit([0, 10])))
        .groupBy((F.col("decade") + F.col("gap")).alias("decade"))
        .agg(
            F.sum(F.when(F.col("gap") == 0, F.col("count"))).alias("films"),
            F.sum(F.when(F.col("gap") > 0, F.col("count"))).alias("earlier_films"),
        )
    )
    previous_decade_window = (
        Window.partitionBy("genre").orderBy("decade").rangeBetween(-10, -10)
    )
    previous_count = F.zeroifnull(F.col("earlier_count"))
    return (
        genre_string_counts.withColumn("genre", _explode_genres())
        .groupBy("decade", "genre")
        .agg(F.sum("count").alias("film_count"))
        .withColumn("earlier_count", F.sum("film_count").over(previous_decade_window))
        .join(decade_totals, "decade")
        .select(
            "decade",
            "genre",
            "film_count",
            (F.col("film_count") / F.col("films")).alias("share"),
            (previous_count / F.col("earlier_films")).alias("previous_share"),
        )
    )


def frequent_genre_sets(
    films: DataFrame, min_films: int = 5, inverse_min_support: int = 1_000
) -> DataFrame:
    """Find frequent itemsets of two or more genres using FP-growth.

    A set must occur in at least ``min_films`` rows and ``1 / inverse_min_support`` of all rows.
    """
    items = genre_set(F.coalesce("genres", F.lit("")))
    transactions, row_count = materialize_and_count(films.select(items.alias("items")))
    total = max(row_count, 1)
    min_count = max(min_films, math.ceil(row_count / inverse_min_support))
    # minSupport is a fraction; subtract 0.5 so rounding cannot drop sets exactly at the threshold.
    model = FPGrowth(minSupport=min((min_count - 0.5) / total, 1.0)).fit(transactions)
    return model.freqItemsets.filter(
        (F.size("items") >= 2) & (F.col("freq") >= min_count)
    ).select(
        F.array_join(F.sort_array("items"), ",").alias("genre_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("film_count"),
        (F.col("freq") / total).alias("support"),
    )
