"""Queries that replay the archived change feed through a streaming job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.queries.inputs import load_films_with_defaults, create_scratch_output
from filmloom.sources.tables import load_stop_words, load_table
from filmloom.streaming import jobs
from filmloom.streaming.feed import replay_feed


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_feed(load_table(spark, data_dir, "film_feed"))


def stream_main_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's inserts and updates, deduplicated, cleaned and enriched."""
    return jobs.append_main_dataset(
        _read_feed_stream(spark, data_dir), create_scratch_output(spark, "films")
    ).catch_up()


def stream_genre_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's films to per-genre folders and return the written rows."""
    job = jobs.route_to_genre_folders(
        _read_feed_stream(spark, data_dir), create_scratch_output(spark, "genres")
    )
    return job.catch_up().select("genre", "change_id", "id", "title")


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after applying all micro-batches of changes."""
    films = load_table(spark, data_dir, "films")
    job = jobs.maintain_catalog(
        _read_feed_stream(spark, data_dir),
        films,
        create_scratch_output(spark, "catalog"),
    )
    return job.catch_up().select(
        "id", "change_id", "title", "director", "genres", "release_year", "rating"
    )


def stream_director_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's film count and release year range after applying all changes."""
    films = load_table(spark, data_dir, "films")
    output = create_scratch_output(spark, "directors")
    return jobs.maintain_director_statistics(
        _read_feed_stream(spark, data_dir), films, output
    ).catch_up()


def stream_daily_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre occurrences by change date, including late-arriving events."""
    output = create_scratch_output(spark, "daily_genres")
    return jobs.count_daily_genres(
        _read_feed_stream(spark, data_dir), output
    ).catch_up()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's duplicate and invalid rows per day."""
    return jobs.monitor_quality(
        _read_feed_stream(spark, data_dir), create_scratch_output(spark, "quality")
    ).catch_up()


def stream_saved_query_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per saved query and matching incoming film."""
    saved_queries = load_table(spark, data_dir, "saved_queries")
    output = create_scratch_output(spark, "alerts")
    return jobs.alert_saved_queries(
        _read_feed_stream(spark, data_dir), saved_queries, output
    ).catch_up()


def stream_similar_film_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per saved search and change that meets its similarity threshold."""
    return jobs.alert_similar_films(
        _read_feed_stream(spark, data_dir),
        load_table(spark, data_dir, "similar_requests"),
        load_films_with_defaults(spark, data_dir),
        load_stop_words(spark, data_dir),
        create_scratch_output(spark, "alerts"),
    ).catch_up()
