"""Film counts by genre, director, year and decade.

Films are pre-aggregated by the raw ``genres`` string, so each distinct string is split only once.
Every function here also accepts the output of :func:`aggregate_counts` if it has the required
columns, which lets a report derive all its sections from a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.films import decade
from filmloom.functions.genres import genre_pieces, genre_tokens
from filmloom.scaling.ranking import top_n_per_group, top_n_rows

TOP_ENTRIES = 10
TOP_DECADES = 5
PROLIFIC_MIN_FILMS = 2


def _is_aggregated(films: DataFrame) -> bool:
    return "tally_rows" in films.columns


def aggregate_counts(films: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, non-null id count and first line number per group.

    Accepts either raw film rows or pre-aggregated counts.
    """
    if _is_aggregated(films):
        row_count = F.sum("tally_rows")
        id_count = F.sum("tally_ids")
        first_line = F.min("tally_line")
    else:
        row_count = F.count("*")
        id_count = F.count("id")
        first_line = F.min("line_no")
    return films.groupBy(*keys).agg(
        row_count.alias("tally_rows"),
        id_count.alias("tally_ids"),
        first_line.alias("tally_line"),
    )


def _ensure_aggregated(films: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys`` unless the input is already aggregated, even at a finer grain."""
    return films if _is_aggregated(films) else aggregate_counts(films, *keys)


def total_films(films: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Return the row count as ``total_films``, including duplicates and null ids."""
    return aggregate_counts(films, *group).select(
        *group, F.zeroifnull("tally_rows").alias("total_films")
    )


def distinct_genres(films: DataFrame) -> DataFrame:
    """Return the distinct genres across all films."""
    genre_strings = films.select("genres").distinct()
    return genre_strings.select(
        F.explode(genre_tokens(F.col("genres"))).alias("genre")
    ).distinct()


def genre_distribution(films: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Count each genre's occurrences, recording its first line and position as ``first_seen``."""
    return (
        _ensure_aggregated(films, *group, "genres")
        .select(
            "*", F.posexplode(genre_tokens(F.col("genres"))).alias("place", "genre")
        )
        .groupBy(*group, "genre")
        .agg(
            F.sum("tally_rows").alias("occurrences"),
            F.min(F.struct("tally_line", "place")).alias("first_seen"),
        )
    )


def top_genres(
    distribution: DataFrame, limit: int = TOP_ENTRIES, group: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent genres in a distribution, breaking ties by first occurrence."""
    order_by = [-F.col("occurrences"), "first_seen"]
    return top_n_per_group(distribution, group, order_by, limit, "top_rank").drop(
        "first_seen"
    )


def genre_cooccurrence(films: DataFrame) -> DataFrame:
    """Count genre pairs that occur on the same film. A genre listed twice pairs with itself."""
    subsequent_genres = F.slice("listed", F.col("place") + 2, F.size("listed"))
    return (
        _ensure_aggregated(films, "genres")
        .withColumn("listed", genre_tokens(F.col("genres")))
        .select("*", F.posexplode_outer("listed").alias("place", "genre"))
        .select("*", F.posexplode(subsequent_genres).alias("gap", "other"))
        .groupBy(
            F.least("genre", "other").alias("genre_a"),
            F.greatest("genre", "other").alias("genre_b"),
        )
        .agg(
            F.sum("tally_rows").alias("pair_count"),
            F.min(F.struct("tally_line", "place", "gap")).alias("first_seen"),
        )
    )


def top_genre_pairs(cooccurrence: DataFrame, limit: int = TOP_ENTRIES) -> DataFrame:
    """Return the most frequent pairs, labelled ``A & B``, breaking ties by first occurrence."""
    top_pairs = top_n_rows(
        cooccurrence, [-F.col("pair_count"), "first_seen"], limit, "top_rank"
    )
    return top_pairs.drop("first_seen").withColumn(
        "label", F.concat_ws(" & ", "genre_a", "genre_b")
    )


def director_statistics(films: DataFrame) -> DataFrame:
    """Compute the non-null id count and release year range per unsplit ``director`` value."""
    film_count = F.sum("tally_ids") if _is_aggregated(films) else F.count("id")
    return (
        films.filter(F.col("director").isNotNull())
        .groupBy("director")
        .agg(
            film_count.alias("film_count"),
            F.min("release_year").alias("earliest_year"),
            F.max("release_year").alias("latest_year"),
        )
    )


def prolific_directors(
    director_stats: DataFrame, min_films: int = PROLIFIC_MIN_FILMS
) -> DataFrame:
    """Filter director statistics to directors with at least ``min_films`` films."""
    return director_stats.filter(F.col("film_count") >= min_films)


def top_directors(director_stats: DataFrame, limit: int = TOP_ENTRIES) -> DataFrame:
    """Return the directors with the most films, breaking ties by name."""
    return top_n_rows(
        director_stats, [-F.col("film_count"), "director"], limit, "top_rank"
    )


def films_per_year(films: DataFrame) -> DataFrame:
    """Count films with a non-null id for each release year present in the input."""
    year_counts = aggregate_counts(films, "release_year").filter(
        F.col("release_year").isNotNull()
    )
    return year_counts.select("release_year", F.col("tally_ids").alias("film_count"))


def _sum_before_explode(col_name: str) -> Column:
    """Sum a count column over exploded genres, using only position 0 to avoid double counting."""
    return F.zeroifnull(F.sum(F.when(F.zeroifnull("place") == 0, F.col(col_name))))


def decade_statistics(films: DataFrame, strip: bool = False) -> DataFrame:
    """Compute each decade's non-null id count and sorted genre tokens (raw unless ``strip``)."""
    tokens = (genre_tokens if strip else genre_pieces)(F.col("genres"))
    films_with_decade = films.withColumn(
        "decade", decade(F.col("release_year"))
    ).dropna(subset="decade")
    return (
        _ensure_aggregated(films_with_decade, "decade", "genres")
        .select("*", F.posexplode_outer(tokens).alias("place", "piece"))
        .groupBy("decade")
        .agg(
            _sum_before_explode("tally_ids").alias("film_count"),
            F.sort_array(F.collect_set("piece")).alias("genre_pieces"),
        )
    )


def top_decades(decade_stats: DataFrame, limit: int = TOP_DECADES) -> DataFrame:
    """Return the decades with the most films, breaking ties by earliest decade."""
    return top_n_rows(decade_stats, [-F.col("film_count"), "decade"], limit, "top_rank")


def dataset_summary(films: DataFrame, directors: DataFrame | None = None) -> DataFrame:
    """Return one row with the film count, distinct genre and director counts, and year range.

    ``unique_genres`` counts raw genre tokens and ``stripped_genres`` counts stripped ones. Pass
    ``directors`` when ``films`` is pre-aggregated and has no ``director`` column.
    """
    director_source = films if directors is None else directors
    raw_tokens = F.posexplode_outer(genre_pieces(F.col("genres"))).alias(
        "place", "piece"
    )
    summary = (
        _ensure_aggregated(films, "genres", "release_year")
        .select("*", raw_tokens)
        .agg(
            _sum_before_explode("tally_rows").alias("total_films"),
            F.count_distinct("piece").alias("unique_genres"),
            F.count_distinct(F.get(genre_tokens(F.col("piece")), 0)).alias(
                "stripped_genres"
            ),
            F.min("release_year").alias("min_year"),
            F.max("release_year").alias("max_year"),
        )
    )
    unique_directors = director_source.agg(F.count_distinct("director")).scalar()
    *count_cols, min_year, max_year = summary.columns
    return summary.select(
        *count_cols, unique_directors.alias("unique_directors"), min_year, max_year
    )
