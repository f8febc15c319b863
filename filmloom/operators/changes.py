"""Apply a change data capture (CDC) feed to the catalog.

Each change either upserts a full film record or withdraws the film. Changes may be late, duplicated
or out of order; the one with the greatest ``changed_at``, then ``change_id``, wins. The stored
catalog keeps withdrawn films as tombstones, so that an older change cannot restore them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.operators.cleaning import deduplicate_films, main_dataset
from filmloom.scaling.ranking import first_per_group


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each non-null id."""
    newest_first = [F.desc("changed_at"), F.desc("change_id")]
    return first_per_group(
        changes.filter(F.col("id").isNotNull()), ["id"], newest_first
    )


def get_unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each id's latest change, unless the same or a newer version is already applied.

    Versions are compared by ``changed_at``, then ``change_id``.
    """
    version = F.struct("changed_at", "change_id")
    applied_versions = applied.dropna(subset="change_id").select(
        "id", version.alias("applied")
    )
    joined = get_latest_changes(changes).join(applied_versions, "id", "left")
    return joined.filter(F.col("applied").isNull() | (version > F.col("applied"))).drop(
        "applied"
    )


def build_initial_catalog(films: DataFrame) -> DataFrame:
    """Build the catalog from the first row of each film, before any changes are applied."""
    metadata_cols = {
        "origin": F.lit("kept"),
        "change_id": F.lit(None).cast("bigint"),
        "changed_at": F.lit(None).cast("timestamp_ntz"),
        "withdrawn": F.lit(False),
    }
    return (
        main_dataset(deduplicate_films(films))
        .drop("line_no")
        .withColumns(metadata_cols)
    )


def get_catalog_updates(catalog: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the catalog rows to upsert for changes that are newer than the stored version."""
    version = F.struct("changed_at", "change_id")
    # The semi-join reduces the catalog to the changed ids before any shuffle.
    stored_versions = catalog.join(latest_changes, "id", "left_semi").select(
        "id", version.alias("stored_stamp"), F.col("origin").alias("stored_origin")
    )
    origin = F.when(F.col("stored_origin") != "inserted", "updated").otherwise(
        "inserted"
    )
    return (
        latest_changes.join(stored_versions, "id", "left")
        .filter(
            F.col("stored_stamp.change_id").isNull() | (version > F.col("stored_stamp"))
        )
        .withColumn("origin", origin)
        .transform(main_dataset)
        .select(catalog.columns)
    )


def get_active_films(catalog: DataFrame) -> DataFrame:
    """Return the films in a stored catalog that are not withdrawn."""
    return catalog.filter(~F.col("withdrawn")).drop("changed_at", "withdrawn")


def get_new_films(films: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each film that the feed inserts, unless it is withdrawn."""
    return (
        get_latest_changes(changes)
        .filter(~F.col("withdrawn"))
        .join(films, "id", "left_anti")
    )
