"""Incremental updates to the stored catalog and its genre folders from a change feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.operators import changes
from filmloom.operators.cleaning import main_dataset
from filmloom.operators.genre_membership import folder_membership
from filmloom.scaling.joins import lookup, estimate_table_size, split_anti_join
from filmloom.session import run_concurrently
from filmloom.sources.genre_folders import GenreFolders, genre_partition_name
from filmloom.sources.keyed_table import KeyedTable
from filmloom.sources.outputs import Output, write_table
from filmloom.sources.scratch import materialize, materialize_and_count

_STAMP = ["id", "changed_at", "change_id"]


class Catalog:
    """A persisted main dataset with one current row per film."""

    def __init__(self, output: Output):
        self.table = KeyedTable(output, ["id"])

    def start(self, films: DataFrame) -> None:
        """Initialize the catalog with the first row of each film, unless it already exists."""
        if not self.table.output.is_complete():
            self.table.replace(changes.build_initial_catalog(films))

    def updates_from(self, feed: DataFrame) -> DataFrame:
        """Return the rows that merging the change feed would upsert."""
        return changes.get_catalog_updates(
            self.table.read(), materialize(changes.get_latest_changes(feed))
        )

    def merge(self, feed: DataFrame) -> None:
        """Apply changes atomically: readers see the previous version until the upsert completes."""
        self.table.upsert(self.updates_from(feed))

    def films(self) -> DataFrame:
        """Return the active films, with their ``origin`` and last applied ``change_id``."""
        return changes.get_active_films(self.table.read())


def upsert_catalog(films: DataFrame, feed: DataFrame, output: Output) -> DataFrame:
    """Merge a change feed into the ``catalog`` table for ``films``, quarantining null-id rows."""
    catalog = Catalog(output / "catalog")
    has_null_id = F.col("id").isNull()
    run_concurrently(
        output.spark,
        {
            "catalog": lambda: catalog.start(films),
            "films": lambda: write_table(
                films.filter(has_null_id), output / "films_without_id"
            ),
            "changes": lambda: write_table(
                feed.filter(has_null_id), output / "changes_without_id"
            ),
        },
    )
    catalog.merge(feed)
    return catalog.films()


def publish_genre_folders(
    films: DataFrame, folders: GenreFolders, with_main_dataset: bool = False
) -> None:
    """Publish each film's first row partitioned by its genres, ready for incremental refresh.

    With ``with_main_dataset``, each version is a full release that includes a table of all films.
    """
    initial_catalog = changes.build_initial_catalog(films)
    active_films = changes.get_active_films(initial_catalog).drop("origin")
    tables = {"applied_changes": initial_catalog.select(_STAMP).limit(0)}
    build_membership = partial(folder_membership, match="token")
    if with_main_dataset:
        folders.publish_from("main_dataset", active_films, build_membership, **tables)
    else:
        folders.publish(build_membership(active_films), **tables)


def _folder_names(membership: DataFrame) -> set[str]:
    # Safe to collect: one name per folder is no more than Spark lists to read or write them.
    return {
        row[0]
        for row in membership.select(genre_partition_name(F.col("genre")))
        .distinct()
        .collect()
    }


def refresh_genre_folders(feed: DataFrame, folders: GenreFolders) -> set[str]:
    """Apply changes newer than those already applied and return the rewritten folder names.

    Each film's last change timestamp and id are retained, even after a withdrawal, so feeds may
    arrive out of order and replaying one writes nothing. Only folders with an inserted, updated or
    deleted film are rewritten. If the refresh is interrupted, the previous version stays current.
    """
    applied_changes = folders.table("applied_changes")
    if applied_changes is None:
        raise ValueError(
            f"The folders in {folders.output.path} were not published to be refreshed"
        )
    pending_changes, pending_count = materialize_and_count(
        changes.get_unapplied_changes(feed, applied_changes)
    )
    if not pending_count:
        # A previous run may have stopped after writing its version but before updating the manifest.
        folders.write_manifest()
        return set()

    changed_ids = pending_changes.select("id")
    ids_size = estimate_table_size(changed_ids)

    def replace_changed_rows(
        existing: DataFrame, updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Drop changed ids and return the unshuffled rows, and the other rows plus ``updates``."""
        unshuffled_rows, shuffled_rows = (
            part[existing.columns]
            for part in split_anti_join(existing, changed_ids, ["id"], ids_size)
        )
        return unshuffled_rows, shuffled_rows.union(updates[existing.columns])

    upserted_films = main_dataset(pending_changes.filter(~F.col("withdrawn")))
    tables = {
        "applied_changes": DataFrame.union(
            *replace_changed_rows(applied_changes, pending_changes)
        )
    }
    if (all_films := folders.table("main_dataset")) is not None:
        tables["main_dataset"] = DataFrame.union(
            *replace_changed_rows(all_films, upserted_films)
        )

    new_membership = folder_membership(upserted_films, "token")
    affected_folders = _folder_names(new_membership)
    # Folders that receive a film are rewritten anyway, so only scan the others for removed rows.
    if other_folders := folders.locations().keys() - affected_folders:
        affected_folders |= _folder_names(
            lookup(folders.read(other_folders), changed_ids, ["id"], "left_semi")
        )
    unshuffled_rows, shuffled_rows = replace_changed_rows(
        folders.read(affected_folders), new_membership
    )
    folders.replace_folders(affected_folders, shuffled_rows, unshuffled_rows, **tables)
    return affected_folders
