"""Streaming jobs over the catalog change feed.

Results are independent of micro-batch boundaries, delivery order, duplicate deliveries and
restarts. To resume a job, build it again with the same output.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.films import is_implausible_year
from filmloom.functions.genres import genre_tokens
from filmloom.operators import changes, quality
from filmloom.operators.cleaning import DEFAULTS
from filmloom.operators.genre_membership import folder_membership
from filmloom.operators.saved_queries import QUERIES_PER_SCAN, SavedQueries
from filmloom.operators.statistics import director_statistics
from filmloom.plans.catalog import Catalog
from filmloom.session import get_shuffle_partitions
from filmloom.similarity import requests as searches
from filmloom.similarity import weighted
from filmloom.sources.genre_folders import (
    decode_genre_partition,
    encode_genre_partition,
)
from filmloom.sources.keyed_table import KeyedTable
from filmloom.sources.outputs import Output
from filmloom.sources.scratch import materialize
from filmloom.streaming.feed import get_upserted_films, deduplicate_changes
from filmloom.streaming.sinks import (
    StreamJob,
    append_rows,
    for_each_batch,
    read_or_empty,
    upsert_aggregates,
)

_FEED_TIMESTAMP_COLUMNS = ("published_at", "changed_at")
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
_ALERT_SCHEMA = (
    "query_id bigint, id bigint, first_change_id bigint, matching_changes bigint"
)
# Each genre is salted into one bucket per this many shuffle partitions.
_TASKS_PER_GENRE_WRITER = 8


def append_main_dataset(feed: DataFrame, output: Output) -> StreamJob:
    """Append each incoming film exactly once, after cleaning and enrichment."""
    return append_rows(get_upserted_films(feed).drop(*_FEED_TIMESTAMP_COLUMNS), output)


def route_to_genre_folders(feed: DataFrame, output: Output) -> StreamJob:
    """Append each incoming film to the partition directory of each of its genres."""
    film_genres = encode_genre_partition(
        folder_membership(
            get_upserted_films(feed).drop(*_FEED_TIMESTAMP_COLUMNS), "token"
        )
    )
    writers_per_genre = max(
        get_shuffle_partitions(output.spark) // _TASKS_PER_GENRE_WRITER, 1
    )
    repartitioned = film_genres.repartition(
        "genre", F.pmod(F.xxhash64("change_id"), F.lit(writers_per_genre))
    )
    job = append_rows(repartitioned, output, partition_by=["genre"])
    return StreamJob(job.writer, lambda: decode_genre_partition(job.read()))


def maintain_catalog(feed: DataFrame, films: DataFrame, output: Output) -> StreamJob:
    """Merge the change feed into a stored catalog initialized from ``films``."""
    catalog = Catalog(output / "catalog")
    catalog.start(films)
    return for_each_batch(
        feed, output, lambda batch, _: catalog.merge(batch), catalog.films
    )


def maintain_director_statistics(
    feed: DataFrame, films: DataFrame, output: Output
) -> StreamJob:
    """Incrementally update each director's film count and active years, starting from ``films``.

    Min and max years cannot be retracted when a film is removed, so each batch recomputes the
    statistics of every director who gains or loses a film.
    """
    catalog = Catalog(output / "catalog")
    # This job's copy of the catalog omits the long text columns.
    catalog.start(films.select("line_no", "id", "release_year", *DEFAULTS))
    table = KeyedTable(output / "rows", ["director"])
    if not table.output.is_complete():
        table.replace(director_statistics(catalog.films()))

    def process_batch(batch: DataFrame, _: int) -> None:
        current_films = catalog.films()
        updates = materialize(catalog.updates_from(batch))
        upserted = changes.get_active_films(updates)
        replaced = current_films.join(updates, "id", "left_semi")
        affected_directors = materialize(
            replaced.unionByName(upserted).select("director").distinct()
        )
        unchanged = current_films.join(
            affected_directors, "director", "left_semi"
        ).join(updates, "id", "left_anti")
        # Null-id placeholder rows are not counted, so a director with no films left gets a count of 0.
        stats_input = unchanged.unionByName(upserted).unionByName(
            affected_directors, allowMissingColumns=True
        )
        # Write statistics first: until the catalog changes, a retried batch derives the same updates.
        table.upsert(director_statistics(stats_input))
        catalog.table.upsert(updates)

    return for_each_batch(
        feed,
        output,
        process_batch,
        lambda: table.read().filter(F.col("film_count") > 0),
    )


def count_daily_genres(feed: DataFrame, output: Output) -> StreamJob:
    """Count total and late-arriving occurrences of each genre by change date."""
    is_late = F.col("published_at") > F.col("changed_at") + F.expr(LATENESS_THRESHOLD)
    counts = (
        get_upserted_films(feed)
        .withColumn("genre", F.explode(genre_tokens(F.col("genres"))))
        .groupBy(F.to_date("changed_at").alias("change_day"), "genre")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_late).alias("late_occurrences"),
        )
    )
    return upsert_aggregates(counts, output, ["change_day", "genre"])


def monitor_quality(feed: DataFrame, output: Output) -> StreamJob:
    """Maintain daily counts of delivered rows, duplicates and changes that fail quality checks."""
    is_change = F.col("is_change")
    has_film = ~F.col("withdrawn")

    def count_invalid_changes(is_invalid: Column) -> Column:
        return F.count_if(is_change & is_invalid)

    violation_counts = {
        "null_ids": count_invalid_changes(F.col("id").isNull()),
        "null_titles": count_invalid_changes(has_film & F.col("title").isNull()),
        "invalid_years": count_invalid_changes(
            has_film & is_implausible_year(F.col("release_year"))
        ),
    }
    # Union the raw and deduplicated feeds to count both deliveries and distinct changes.
    flagged_rows = feed.withColumn("is_change", F.lit(False)).union(
        deduplicate_changes(feed).withColumn("is_change", F.lit(True))
    )
    daily_metrics = flagged_rows.groupBy(
        F.to_date("published_at").alias("feed_day")
    ).agg(
        F.count_if(~is_change).alias("total_rows"),
        (F.count_if(~is_change) - F.count_if(is_change)).alias("duplicate_rows"),
        *(count.alias(name) for name, count in violation_counts.items()),
        quality.status(sum(violation_counts.values()) == 0).alias("status"),
    )
    return upsert_aggregates(daily_metrics, output, ["feed_day"])


def alert_saved_queries(
    feed: DataFrame,
    saved_queries: DataFrame,
    output: Output,
    queries_per_scan: int = QUERIES_PER_SCAN,
) -> StreamJob:
    """Upsert one alert per saved query and matching film, with a count of matching changes."""
    films = get_upserted_films(feed).filter(F.col("id").isNotNull())
    searchable_schema = films.drop("change_id", *_FEED_TIMESTAMP_COLUMNS).schema
    queries = SavedQueries.of(saved_queries, searchable_schema, queries_per_scan)
    table = KeyedTable(output / "rows", ["query_id", "id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        matches = materialize(queries.matches(materialize(batch), ["id", "change_id"]))
        alerts = matches.toDF(*table.keys, "first_change_id")
        alerts = alerts.withColumns(
            {"matching_changes": F.lit(1), "batch_id": F.lit(batch_id)}
        )
        if table.output.is_complete():
            existing = materialize(table.read().join(alerts, table.keys, "left_semi"))
            # Alerts with this batch id were written by an earlier attempt; skip them for idempotency.
            already_written = existing.filter(F.col("batch_id") == batch_id)
            alerts = alerts.unionByName(existing).join(
                already_written, table.keys, "left_anti"
            )
        table.upsert(
            alerts.groupBy(table.keys).agg(
                F.min("first_change_id").alias("first_change_id"),
                F.sum("matching_changes").alias("matching_changes"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
        )

    return for_each_batch(
        films, output, process_batch, lambda: read_or_empty(table, _ALERT_SCHEMA)
    )


def alert_similar_films(
    feed: DataFrame,
    requests: DataFrame,
    films: DataFrame,
    stop_words: Collection[str],
    output: Output,
) -> StreamJob:
    """Append an alert when an incoming film's similarity to a request's target meets its threshold.

    Target films are looked up in the cleaned ``films`` when the job is built.
    """
    requests = searches.with_defaults(requests)
    targets = searches.get_target_films(requests, weighted.select_scored_columns(films))
    target_index = weighted.index_targets(targets, stop_words)
    scored = weighted.match_targets(get_upserted_films(feed), target_index, stop_words)
    alerts = searches.filter_by_threshold(
        scored.join(requests, "film_id"), "similarity_score"
    )
    return append_rows(
        alerts.select("request_id", "change_id", "id", "similarity_score"), output
    )
