"""Test that streaming jobs recover from an uncommitted batch and process the remaining input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filmloom.queries import streams_sql
from filmloom.queries.inputs import load_films_with_defaults
from filmloom.sources.keyed_table import KeyedTable
from filmloom.sources.tables import SCHEMAS, load_table
from filmloom.streaming import jobs
from filmloom.streaming.feed import read_feed
from tests.awkward_catalog import STOP_WORDS, write_tables
from tests.comparing import assert_matches_sql, connect, collect_rows

EXPECTED_SQL = {
    jobs.append_main_dataset: streams_sql.STREAM_MAIN_DATASET,
    jobs.route_to_genre_folders: streams_sql.STREAM_GENRE_DATASETS,
    jobs.maintain_catalog: streams_sql.STREAM_CATALOG_UPSERT,
    jobs.maintain_director_statistics: streams_sql.STREAM_DIRECTOR_STATISTICS,
    jobs.count_daily_genres: streams_sql.STREAM_DAILY_GENRE_COUNTS,
    jobs.monitor_quality: streams_sql.STREAM_QUALITY_MONITOR,
    jobs.alert_saved_queries: streams_sql.STREAM_SAVED_QUERY_ALERTS,
    jobs.alert_similar_films: streams_sql.STREAM_SIMILAR_FILM_ALERTS,
}


@pytest.fixture
def deliver(awkward_dir, tmp_path):
    """Return a function that writes half of the feed to the inbox. Some changes are in both halves."""
    feed = pq.read_table(f"{awkward_dir}/film_feed.parquet")
    (tmp_path / "inbox").mkdir()
    batches = [feed[: len(feed) // 2], feed[len(feed) // 2 :]]

    def write_batch(batch_index):
        pq.write_table(batches[batch_index], tmp_path / "arriving")
        (tmp_path / "arriving").rename(tmp_path / "inbox" / f"{batch_index}.parquet")

    return write_batch


@pytest.fixture
def catch_up(spark, awkward_dir, tmp_path, output):
    """Return a function that rebuilds a job to simulate a restart and processes available files."""
    films = load_films_with_defaults(spark, awkward_dir)
    requests = load_table(spark, awkward_dir, "similar_requests")
    job_args = {
        jobs.maintain_catalog: [films],
        jobs.maintain_director_statistics: [films],
        jobs.alert_saved_queries: [load_table(spark, awkward_dir, "saved_queries")],
        jobs.alert_similar_films: [requests, films, STOP_WORDS],
    }

    def run_job(job):
        feed = read_feed(spark, str(tmp_path / "inbox"))
        return job(feed, *job_args.get(job, []), output).catch_up()

    return run_job


def assert_final_output(result_df, job, data_dir):
    with connect(data_dir) as connection:
        columns = connection.sql(EXPECTED_SQL[job]).columns
    assert_matches_sql(result_df.select(columns), EXPECTED_SQL[job], data_dir)


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_batch_replay_does_not_lose_or_duplicate_rows(
    job, deliver, catch_up, output, awkward_dir
):
    deliver(0)
    assert not catch_up(job).isEmpty()
    # Delete the commit log to simulate a crash after the batch is written but before it commits.
    for commit_file in Path(output.path, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    deliver(1)
    assert_final_output(catch_up(job), job, awkward_dir)


def test_running_job_processes_new_files(spark, deliver, output, tmp_path, awkward_dir):
    job = jobs.count_daily_genres(read_feed(spark, str(tmp_path / "inbox")), output)
    assert job.read().isEmpty()
    query = job.start(every="100 milliseconds")
    try:
        for batch_index in (0, 1):
            deliver(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_final_output(job.read(), jobs.count_daily_genres, awkward_dir)


def test_director_statistics_recover_from_failure_between_writes(
    deliver, catch_up, awkward_dir, monkeypatch
):
    job = jobs.maintain_director_statistics
    original_upsert = KeyedTable.upsert

    def fail_catalog_upsert(table, df):
        if table.keys == ["id"]:
            raise OSError("made to fail")
        original_upsert(table, df)

    deliver(0)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(KeyedTable, "upsert", fail_catalog_upsert)
        catch_up(job)
    assert_final_output(catch_up(job), job, awkward_dir)


def test_alerts_handle_thousands_of_queries_and_long_texts(
    spark, table, output, tmp_path
):
    synopsis = "a line\n" * 6_000 + "ransom"
    change = {"change_id": 1, "withdrawn": False, "id": 5, "description": synopsis}
    write_tables(tmp_path, {"film_feed": [change]})
    conditions = [("description", "contains", [r"^(.|\n)*ransom"])]
    queries_df = table(
        [*((n, []) for n in range(5_000)), (5_000, conditions)],
        SCHEMAS["saved_queries"],
    )
    job = jobs.alert_saved_queries(
        read_feed(spark, f"{tmp_path}/film_feed*"), queries_df, output
    )
    assert collect_rows(job.catch_up()) == [(n, 5, 1, 1) for n in range(5_001)]
