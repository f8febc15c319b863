import json
from datetime import datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filmloom.operators.cleaning import fill_defaults
from filmloom.operators.quality import quality_report
from filmloom.plans import catalog, reports
from filmloom.session import run_concurrently
from filmloom.similarity.stored_index import StoredIndex
from filmloom.sources.genre_folders import GenreFolders
from filmloom.sources.keyed_table import KeyedTable
from filmloom.sources.outputs import read_table, write_table
from filmloom.sources.reports import write_report
from filmloom.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tests.comparing import get_file_mtimes, collect_rows
from tests.settings import broadcast_bytes
from tests.shuffles import shuffle_files


@pytest.fixture
def changes(films):
    """Return a factory that builds a change feed from dicts. Rows without genres are deletes."""

    def make_feed(*rows, day=1):
        feed = (
            films(*rows)
            .withColumn("change_id", F.col("line_no") + 10 * day)
            .drop("line_no")
        )
        changed_at = F.lit(datetime(2024, 1, day)).cast("timestamp_ntz")
        return feed.withColumns(
            {"changed_at": changed_at, "withdrawn": F.col("genres").isNull()}
        )

    return make_feed


def inject_failure(df):
    return df.filter(F.raise_error("made to fail").isNull())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    materialize(spark.range(3))
    mtimes_before = get_file_mtimes(checkpoint_dir)
    with scratch_scope():
        run_concurrently(spark, {"table": lambda: materialize(spark.range(3))})
        assert len(get_file_mtimes(checkpoint_dir)) > len(mtimes_before)
    assert get_file_mtimes(checkpoint_dir) == mtimes_before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_failed_write_keeps_previous_version_current(spark, output):
    assert not output.is_complete()
    write_table(spark.range(2), output)
    mtimes_before = get_file_mtimes(output.current())
    with pytest.raises(Exception, match="made to fail"):
        write_table(inject_failure(spark.range(5)), output)
    assert read_table(output).count() == 2
    write_table(spark.range(3), output)
    assert read_table(output).count() == 3
    assert mtimes_before.items() <= get_file_mtimes(output.path).items()


def test_report_is_json_lines_with_native_numbers_nulls_and_timestamp(films, output):
    conditions = [{"column": "id", "operator": "in", "value": [1, None]}]
    write_report(
        reports.custom_query_report(films({"title": "É"}, {}), conditions), output
    )
    entries = {
        path.parent.name.removeprefix("section="): json.loads(line)
        for path in Path(output.current()).glob("*/*.json")
        for line in path.read_text().splitlines()
    }
    assert datetime.fromisoformat(entries["summary"].pop("generated_at"))
    assert entries["summary"] == {
        "query_conditions": conditions,
        "total_films_found": 1,
    }
    assert {"id": 1, "title": "É", "genres": None}.items() <= entries["films"].items()


def test_report_is_incomplete_if_any_section_fails(spark, output):
    with pytest.raises(Exception, match="made to fail"):
        write_report(
            {"summary": spark.range(1), "films": inject_failure(spark.range(1))}, output
        )
    assert not output.is_complete()


@pytest.mark.parametrize(("size", "is_rewritten"), [(2, True), (5_000, False)])
def test_keyed_table_keeps_latest_rows_across_compactions(
    table, output, size, is_rewritten
):
    expected = {}
    updates = [{0: step, -(step % 4): step} for step in range(6)]
    for batch in [{key: key for key in range(size)}, *updates]:
        keyed_table = KeyedTable(output, ["key"], fold_after=3)
        keyed_table.upsert(table(batch.items(), "key int, value int"))
        expected |= batch
        assert dict(keyed_table.read().collect()) == expected
        assert len(output.layers()) <= 3
    assert keyed_table.read().count() == len(expected)
    assert output.current().endswith("v000001") != is_rewritten


def test_stale_change_does_not_override_update_or_delete(films, changes, output):
    film_catalog = catalog.Catalog(output)
    film_catalog.start(films({"genres": "Old"}, {"genres": "Old"}, {"genres": "Old"}))
    newer_feed = changes({"genres": "New"}, {}, {"id": 4, "genres": "New"}, day=2)
    for feed in (
        newer_feed,
        changes({"genres": "Late"}, {"genres": "Late"}),
        newer_feed,
    ):
        film_catalog.merge(feed)
        assert collect_rows(film_catalog.films(), "id", "genres", "origin") == [
            (1, "New", "updated"),
            (3, "Old", "kept"),
            (4, "New", "inserted"),
        ]


def test_films_and_changes_with_null_id_are_quarantined(films, changes, output):
    feed = changes({"id": None, "genres": "War"})
    assert catalog.upsert_catalog(films({}, {"id": None}), feed, output).count() == 1
    assert collect_rows(read_table(output / "films_without_id"), "line_no") == [(2,)]
    assert collect_rows(read_table(output / "changes_without_id"), "genres") == [
        ("War",)
    ]


def test_refresh_rewrites_only_changed_partitions(spark, films, changes, output):
    folders = GenreFolders(output)
    genre_values = ["Quiet", "A/B, War", "War", "Gone"]
    catalog.publish_genre_folders(
        films(*({"genres": value} for value in genre_values)), folders
    )
    unchanged_path = folders.locations()["Quiet"]
    assert unchanged_path.endswith("/genre=Quiet")
    unchanged_mtimes = get_file_mtimes(unchanged_path)

    feed = changes({"id": 2, "genres": "New"}, {"id": 4})
    assert catalog.refresh_genre_folders(feed, folders) == {"A/B", "War", "Gone", "New"}
    assert collect_rows(folders.read(), "genre", "id") == [
        ("New", 2),
        ("Quiet", 1),
        ("War", 3),
    ]
    assert get_file_mtimes(folders.locations()["Quiet"]) == unchanged_mtimes
    assert not get_file_mtimes(folders.locations()["Gone"])
    assert collect_rows(
        spark.read.parquet(folders.locations()["War"]), "id", "genre_count"
    ) == [(3, 1)]

    mtimes_after_refresh = get_file_mtimes(output.path)
    assert catalog.refresh_genre_folders(feed, folders) == set()
    assert get_file_mtimes(output.path) == mtimes_after_refresh


def read_manifest(output):
    return json.loads(Path(output.path, "manifest.json").read_text())


def read_published_ids(output):
    """Read the ids in each genre partition and the main dataset without using Spark."""
    manifest = read_manifest(output)
    paths = manifest["genres"] | {"all": manifest["tables"]["main_dataset"]}
    datasets = {name: pq.read_table(path).to_pylist() for name, path in paths.items()}
    return {
        name: sorted(row["id"] for row in rows)
        for name, rows in datasets.items()
        if rows
    }


@pytest.mark.parametrize("days", [(1, 5), (5, 1)])
def test_refresh_result_is_independent_of_feed_order(films, changes, output, days):
    feeds = {
        1: changes(
            {"genres": "Revived"}, {"genres": "Stale"}, {"id": 4, "genres": "New"}
        ),
        5: changes({}, {"genres": "Edited"}, day=5),
    }
    folders = GenreFolders(output)
    catalog.publish_genre_folders(
        films(*[{"genres": "Old"}] * 3), folders, with_main_dataset=True
    )
    for day in days:
        catalog.refresh_genre_folders(feeds[day], folders)
    assert read_published_ids(output) == {
        "all": [2, 3, 4],
        "Edited": [2],
        "Old": [3],
        "New": [4],
    }


@pytest.mark.parametrize("limit", [1_000_000, 1_024])
def test_refresh_does_not_shuffle_unchanged_films(spark, films, changes, output, limit):
    rows = [
        {"title": Random(n).randbytes(100).hex(), "genres": "War, Drama"}
        for n in range(1_000)
    ]
    folders = GenreFolders(output)
    catalog.publish_genre_folders(films(*rows), folders, with_main_dataset=True)
    with broadcast_bytes(spark, limit), shuffle_files(spark) as shuffle_sizes:
        catalog.refresh_genre_folders(changes(*[{"genres": "War"}] * 30), folders)
    ids = list(range(1, 1_001))
    assert read_published_ids(output) == {"all": ids, "War": ids, "Drama": ids[30:]}
    assert sum(shuffle_sizes.values()) / len(rows) < 150


def test_refresh_skips_lookup_in_partitions_receiving_films(
    films, changes, output, monkeypatch
):
    folders = GenreFolders(output)
    valid_rows = [{"genres": "War, Quiet"}, {"genres": "War, Gone"}, {"genres": None}]
    invalid_rows = [{"id": 1, "genres": "Repeated"}, {"id": None, "genres": "No id"}]
    catalog.publish_genre_folders(
        films(*valid_rows, *invalid_rows), folders, with_main_dataset=True
    )
    assert read_published_ids(output) == {
        "all": [1, 2, 3],
        "War": [1, 2],
        "Quiet": [1],
        "Gone": [2],
        "Unknown": [3],
    }
    original_lookup = catalog.lookup
    scanned_partitions = set()

    def spy_lookup(df, *args):
        scanned_partitions.update(Path(file).parent.name for file in df.inputFiles())
        return original_lookup(df, *args)

    monkeypatch.setattr(catalog, "lookup", spy_lookup)
    feed = changes(
        {"id": 2}, {"id": 4, "genres": "War"}, {"id": None, "genres": "Quiet"}
    )
    assert catalog.refresh_genre_folders(feed, folders) == {"War", "Gone"}
    assert scanned_partitions == {"genre=Quiet", "genre=Gone", "genre=Unknown"}
    assert read_published_ids(output) == {
        "all": [1, 3, 4],
        "War": [1, 4],
        "Quiet": [1],
        "Unknown": [3],
    }


def test_failed_refresh_keeps_previous_release_current(films, output):
    folders = GenreFolders(output)
    catalog.publish_genre_folders(
        films({"genres": "Old"}), folders, with_main_dataset=True
    )
    with pytest.raises(Exception, match="made to fail"):
        folders.replace_folders(
            {"Old"}, inject_failure(folders.read()), main_dataset=films()
        )
    assert read_published_ids(output) == {"all": [1], "Old": [1]}
    assert folders.table("main_dataset").count() == 1


def test_partition_is_named_after_genre_within_length_limit(table, output):
    names_within_limit = ["a" * 84, "霧" * 83, "b" * 249, "/" * 83]
    names = [*names_within_limit, "c" * 250, "/" * 84]
    folders = GenreFolders(output)
    folders.publish(table(enumerate(names), "id long, genre string"))
    assert set(folders.locations()) & set(names) == set(names_within_limit)
    assert collect_rows(folders.read(), "id", "genre") == list(enumerate(names))


def test_manifest_points_to_latest_table_version(spark, output):
    for row_count in (2, 3):
        write_table(spark.range(row_count), output)
        assert len(pq.read_table(read_manifest(output)["path"])) == row_count


def test_stored_reports_use_published_field_names(three_films, output):
    def write_and_read_section(report, section):
        write_report(report, output)
        parts = Path(read_manifest(output)["sections"][section]).glob("*.json")
        return [
            json.loads(line) for part in parts for line in part.read_text().splitlines()
        ]

    checks = write_and_read_section(quality_report(three_films), "validation_results")
    assert "no_nulls_id" in {entry["check"] for entry in checks}
    (summary,) = write_and_read_section(reports.patterns_report(three_films), "summary")
    assert summary["year_range"] == {"min": 1999, "max": 2001}


def test_index_refresh_drops_stale_pairs_and_ignores_older_changes(
    films, changes, output
):
    fox_film = {"title": "Red Fox Run", "genres": "Drama", "director": "Ann"}
    whale_film = {"title": "Blue Whale Song", "genres": "Nature", "director": "Bo"}
    index = StoredIndex(output, stop_words=[])
    index.build(
        fill_defaults(films(fox_film, fox_film, fox_film, fox_film, whale_film))
    )
    index.refresh(changes(whale_film, {}, {"id": 9, **whale_film}, day=5))
    expected = [(1, 5, "changed"), (1, 9, "changed"), (3, 4, "kept"), (5, 9, "changed")]
    assert collect_rows(index.pairs(), "id_a", "id_b", "origin") == expected
    mtimes_before = get_file_mtimes(output.path)
    index.refresh(changes(fox_film, fox_film))
    assert get_file_mtimes(output.path) == mtimes_before
