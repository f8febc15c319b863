"""Read the catalog change feed as a stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.operators.cleaning import main_dataset
from filmloom.sources.scratch import new_scratch_path
from filmloom.sources.tables import SCHEMAS

REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession, feed_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream change events from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(SCHEMAS["film_feed"])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)


def replay_feed(feed_df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay an archived feed in a few micro-batches to backfill a streaming job's tables."""
    spark = feed_df.sparkSession
    files_per_batch = max(math.ceil(feed_df.rdd.getNumPartitions() / num_batches), 1)
    replay_dir = new_scratch_path(spark, "replay")
    feed_df.repartitionByRange(
        num_batches * files_per_batch, "published_at", "change_id"
    ).write.parquet(replay_dir)
    return read_feed(spark, replay_dir, files_per_batch)


def deduplicate_changes(feed_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered change events by ``change_id``.

    There is no watermark, because late changes must never be dropped. The state holds one ID per
    change, so use the RocksDB state store for large feeds.
    """
    return feed_df.dropDuplicates(["change_id"])


def get_upserted_films(feed_df: DataFrame) -> DataFrame:
    """Return deduplicated film inserts and updates, cleaned and enriched like the main dataset."""
    return main_dataset(
        deduplicate_changes(feed_df.filter(~F.col("withdrawn"))).drop("withdrawn")
    )
