"""Film version history (SCD Type 2) and point-in-time snapshots of the catalog.

A film's first catalog row is version 0, which has no start time. Its changes are ordered by
``changed_at`` and ``change_id``, regardless of arrival order. Validity periods include
``valid_from`` and exclude ``valid_to``; null means unbounded.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.functions.base import column
from filmloom.operators.cleaning import deduplicate_films, main_dataset
from filmloom.scaling.joins import lookup
from filmloom.scaling.ranking import add_row_numbers
from filmloom.sources.scratch import materialize

VERSION_COLUMNS = (
    "id",
    "version_no",
    "change_id",
    "withdrawn",
    "valid_from",
    "valid_to",
)
_CHANGE_VERSION_COLUMNS = ["id", "changed_at", "change_id"]


def _compute_validity_periods(change_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each change's ``version_no`` and ``valid_to``, and each film's first change time.

    Changes can be heavily skewed towards one film, so they are ordered with a distributed sort
    instead of a window. Only the ordering columns take part in the sort.
    """
    numbered_df = add_row_numbers(
        change_feed.select(_CHANGE_VERSION_COLUMNS).distinct(),
        _CHANGE_VERSION_COLUMNS,
        "number",
    )
    row_number = F.col("number")
    first_changes_df = materialize(
        numbered_df.groupBy("id").agg(
            F.min(row_number).alias("first"),
            F.min("changed_at").alias("first_changed_at"),
            F.count("*").alias("changes"),
        )
    )
    next_changes_df = numbered_df.select("id", row_number - 1, "changed_at").toDF(
        "id", "number", "valid_to"
    )
    with_valid_to_df = numbered_df.join(next_changes_df, ["id", "number"], "left")
    periods_df = lookup(
        with_valid_to_df,
        first_changes_df,
        ["id"],
        spread_by=["number"],
        row_count="changes",
    ).select(
        "change_id", (row_number - F.col("first") + 1).alias("version_no"), "valid_to"
    )
    return periods_df, first_changes_df.select(
        "id", F.col("first_changed_at").alias("valid_to")
    )


def film_history(films: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return one row per id and version, with the main dataset's columns (null if withdrawn).

    Rows without an id are dropped and redelivered changes are deduplicated. When a film's changes
    share a timestamp, all but the last get an empty validity period.
    """
    change_feed = change_feed.filter(F.col("id").isNotNull())
    periods_df, first_changes_df = _compute_validity_periods(change_feed)
    catalog_df = main_dataset(deduplicate_films(films)).drop("line_no")
    initial_df = catalog_df.join(first_changes_df, "id", "left")
    initial_df = initial_df.withColumns(
        {"version_no": F.lit(0), "withdrawn": F.lit(False)}
    )
    changes_df = main_dataset(change_feed.dropDuplicates(["change_id"])).join(
        periods_df, "change_id"
    )
    changes_df = changes_df.withColumnRenamed("changed_at", "valid_from")
    value_cols = (
        F.when(~F.col("withdrawn"), column(name)).alias(name)
        for name in catalog_df.drop("id").columns
    )
    return changes_df.unionByName(initial_df, True).select(
        *VERSION_COLUMNS, *value_cols
    )


def films_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the main dataset as of a time in the feed's time zone, with ``id`` as ``line_no``."""
    as_of, valid_from, valid_to = F.lit(str(timestamp)).cast("timestamp_ntz"), *map(
        F.col, VERSION_COLUMNS[-2:]
    )
    is_active = (
        (valid_from.isNull() | (valid_from <= as_of))
        & (valid_to.isNull() | (as_of < valid_to))
        & ~F.col("withdrawn")
    )
    return (
        history.filter(is_active)
        .drop(*VERSION_COLUMNS[1:])
        .withColumn("line_no", F.col("id"))
    )
