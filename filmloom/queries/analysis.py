"""Queries that filter the catalog and aggregate it by genre, director and year."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.operators import filters, sketches, statistics, trends
from filmloom.operators import genre_membership as membership
from filmloom.operators.saved_queries import SavedQueries, count_saved_query_matches
from filmloom.plans import digests, jobs, reports
from filmloom.queries.inputs import (
    FEATURED_DIRECTOR,
    SECOND_DIRECTOR,
    load_films_with_defaults,
    load_main_films,
    create_scratch_output,
)
from filmloom.scaling.joins import repartition_if_small, with_totals
from filmloom.sources.reports import write_report
from filmloom.sources.scratch import materialize
from filmloom.sources.tables import load_stop_words, load_table


def genre_analysis(
    spark: SparkSession, data_dir: str, genre: str = "Action"
) -> DataFrame:
    """Return the genre distribution of films matching ``genre``, with the top ten ranked."""
    films = load_films_with_defaults(
        spark, data_dir, filters.pattern_conditions("genres", genre)
    )
    report = reports.genre_report(films, genre)
    report = write_report(report, create_scratch_output(spark, "genre_analysis"))
    ranked = _with_rank(report["genre_distribution"], report["top_genres"], "genre")
    return with_totals(ranked, report["summary"].select("total_films"))


def genre_analysis_every_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre analysis for every genre in the catalog."""
    return membership.genre_distribution_by_genre(
        load_films_with_defaults(spark, data_dir)
    )


def director_analysis(
    spark: SparkSession, data_dir: str, director: str = ""
) -> DataFrame:
    """Return each director's film count and active years, ranking the top ten by film count."""
    films = load_films_with_defaults(
        spark, data_dir, filters.pattern_conditions("director", director)
    )
    report = reports.director_report(films, director)
    report = write_report(report, create_scratch_output(spark, "director_analysis"))
    top_directors = report["top_directors_by_film_count"]
    ranked = _with_rank(report["director_statistics"], top_directors, "director")
    return with_totals(
        ranked, report["summary"].select("total_directors", "total_films")
    )


def year_range_analysis(
    spark: SparkSession, data_dir: str, start_year: int = 1990, end_year: int = 2000
) -> DataFrame:
    """Return the total film count, films per year and ranked genres for a year range."""
    report = reports.year_range_report(
        load_films_with_defaults(spark, data_dir), start_year, end_year
    )
    report = write_report(report, create_scratch_output(spark, "year_analysis"))
    null_rank = F.lit(None).cast("int")
    year = F.col("release_year").cast("string")
    sections = {
        "summary": report["summary"].select(
            F.lit("total_films"), "total_films", null_rank
        ),
        "films_per_year": report["films_per_year"].select(
            year, "film_count", null_rank
        ),
        "genre_distribution": _with_rank(
            report["genre_distribution"], report["top_genres"], "genre"
        ),
    }
    labeled_dfs = (df.select(F.lit(name), "*") for name, df in sections.items())
    return reduce(DataFrame.union, labeled_dfs).toDF(
        "section", "label", "amount", "top_rank"
    )


def _with_rank(df: DataFrame, ranked_df: DataFrame, key: str) -> DataFrame:
    return df.join(ranked_df.select(key, "top_rank"), key, "left")


def _conditions(*triples: Sequence) -> list[filters.Condition]:
    return [dict(zip(("column", "operator", "value"), triple)) for triple in triples]


def custom_query(
    spark: SparkSession,
    data_dir: str,
    conditions: Sequence[filters.Condition] = jobs.ACCLAIMED_FILM_CONDITIONS,
) -> DataFrame:
    """Return films matching all conditions; by default, those from 2000 to 2010 rated above 8."""
    report = reports.custom_query_report(
        load_main_films(spark, data_dir, conditions), conditions
    )
    write_report(report, create_scratch_output(spark, "custom_query_results"))
    return report["films"]


def custom_query_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films by either of two directors, released from 1979 to 2000."""
    conditions = _conditions(
        ("director", "in", [FEATURED_DIRECTOR, SECOND_DIRECTOR]),
        ("release_year", "between", [1979, 2000]),
    )
    matches = filters.filter_conditions(
        load_films_with_defaults(spark, data_dir, conditions), conditions
    )
    return matches.select(
        "line_no", "id", "title", "director", "release_year", "genres"
    )


def custom_query_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter films with ``contains`` and ``not_contains`` regex conditions on string columns."""
    conditions = _conditions(
        ("title", "contains", "^The |Lantern|[0-9]"),
        ("cast_names", "contains", ", "),
        ("genres", "not_contains", "Horror|Thriller"),
        ("description", "not_contains", "curse|ransom"),
    )
    matches = filters.filter_conditions(
        load_films_with_defaults(spark, data_dir, conditions), conditions
    )
    return matches.select(
        "line_no", "id", "title", "cast_names", "genres", "description"
    )


def custom_query_repeated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter films with regexes that contain repeated groups.

    The cast must consist of three or more two-word names, and no line of the description may
    contain "ransom" or "curse".
    """
    conditions = _conditions(
        (
            "cast_names",
            "contains",
            r"^(?:\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+(?:\Q, \E|\z)){3,}\z",
        ),
        ("description", "not_contains", r"^(.|\n)*(?i:ransom|curse)"),
    )
    matches = filters.filter_conditions(
        load_films_with_defaults(spark, data_dir), conditions
    )
    return matches.select("line_no", "id", "title", "cast_names", "description")


def custom_query_skipped_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-adult films under 100 minutes whose country is unknown.

    The last three conditions are skipped with a warning.
    """
    conditions = _conditions(
        ("country", "equals", "Unknown"),
        ("duration_mins", "less_than", 100),
        ("adult", "in", [False, None]),
        ("budget", "greater_than", 1000),
        ("Rating", "greater_than", 9),
        ("title", "starts_with", "The"),
    )
    matches = filters.filter_conditions(
        load_films_with_defaults(spark, data_dir, conditions), conditions
    )
    return matches.select("line_no", "id", "title", "country", "adult", "duration_mins")


def batch_custom_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's status and match count in the main dataset."""
    saved_queries = load_table(spark, data_dir, "saved_queries")
    return count_saved_query_matches(saved_queries, load_main_films(spark, data_dir))


def saved_query_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every matching (saved query, film) pair, using the saved query index."""
    films = load_main_films(spark, data_dir)
    queries = SavedQueries.indexed(
        load_table(spark, data_dir, "saved_queries"), films.schema
    )
    return queries.matches(repartition_if_small(films), ["line_no", "id"])


def query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight standard reports and read back each one's film count and top ten."""
    output = create_scratch_output(spark, "catalog")
    films = load_table(spark, data_dir, "films")
    jobs.CatalogJobs(films, output, stop_words=(), director=FEATURED_DIRECTOR).queries()
    return digests.standard_report_entries(output, FEATURED_DIRECTOR)


def similarity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the patterns report and read back its rankings and yearly trend.

    The rankings cover the top genres, genre pairs, directors and decades.
    """
    output = create_scratch_output(spark, "similarity_patterns")
    write_report(
        reports.patterns_report(load_films_with_defaults(spark, data_dir)), output
    )
    return digests.pattern_entries(output)


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genres in the catalog."""
    return statistics.distinct_genres(load_films_with_defaults(spark, data_dir))


def genre_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each genre with every film whose ``genres`` string contains it."""
    members = membership.genre_membership(load_films_with_defaults(spark, data_dir))
    return members.select("genre", "line_no", "id")


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each genre across the catalog."""
    return statistics.genre_distribution(
        load_films_with_defaults(spark, data_dir)
    ).drop("first_seen")


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent genres in the catalog."""
    return statistics.top_genres(
        statistics.genre_distribution(load_films_with_defaults(spark, data_dir))
    )


def films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by release year."""
    return statistics.films_per_year(load_table(spark, data_dir, "films"))


def top_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five decades by film count, with their genres."""
    decades = statistics.decade_statistics(
        load_films_with_defaults(spark, data_dir), strip=True
    )
    return statistics.top_decades(decades)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-occurrences of each genre pair, with the top ten pairs ranked."""
    pairs = materialize(
        statistics.genre_cooccurrence(load_table(spark, data_dir, "films"))
    )
    ranks = statistics.top_genre_pairs(pairs).select("genre_a", "genre_b", "top_rank")
    return pairs.drop("first_seen").join(ranks, ["genre_a", "genre_b"], "left")


def decade_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count and genre labels for each decade."""
    return statistics.decade_statistics(load_films_with_defaults(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the catalog."""
    return statistics.dataset_summary(load_films_with_defaults(spark, data_dir))


def prolific_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directors with at least two films, and their active years."""
    directors = statistics.director_statistics(
        load_films_with_defaults(spark, data_dir)
    )
    return statistics.prolific_directors(directors)


def genre_rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count and the mean and median rating for each genre."""
    return trends.genre_rating_statistics(load_films_with_defaults(spark, data_dir))


def director_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's position in its director's filmography."""
    return trends.director_filmography(load_films_with_defaults(spark, data_dir))


def genre_trends_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share per decade, alongside its share in the previous decade."""
    return trends.genre_trends_by_decade(load_films_with_defaults(spark, data_dir))


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of genres across films."""
    return trends.frequent_genre_sets(load_films_with_defaults(spark, data_dir))


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts and median duration, by decade and overall."""
    return sketches.approx_dataset_summary(load_main_films(spark, data_dir))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent unigrams and bigrams in the film descriptions, with approximate counts."""
    films = load_table(spark, data_dir, "films")
    return sketches.approx_frequent_terms(films, load_stop_words(spark, data_dir))
