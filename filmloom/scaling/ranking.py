"""Row numbering and top-k selection that never sort a whole table or skewed group in one task.

An ordering is a sequence of columns sorted ascending; negate a numeric column to sort descending.
It must be a total order, with no ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.functions.base import column
from filmloom.sources.scratch import materialize

Ordering = Sequence[Column | str]

# Up to this threshold, Spark applies a window's per-group limit map-side, before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def add_row_numbers(df: DataFrame, order_by: Ordering, output_col: str) -> DataFrame:
    """Add global 1-based row numbers in the given order, using a range-partitioned sort."""
    id_cols = {
        "_task": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted_df.groupBy("_task").agg(
        F.min("_serial").alias("first"), F.count("*").alias("size")
    )
    offset = (
        F.sum("size").over(Window.orderBy("_task")) - F.col("size") - F.col("first") + 1
    )
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets_df = F.broadcast(partition_stats.select("_task", offset.alias("_shift")))
    numbered_df = sorted_df.join(offsets_df, "_task").withColumn(
        output_col, F.col("_serial") + F.col("_shift")
    )
    return numbered_df.drop("_task", "_serial", "_shift")


def rank_dense_integers(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group's distinct, fairly dense integers from 1, without a global sort.

    Values are ranked within buckets of about a million consecutive integers, then offset by the
    row count of the preceding buckets.
    """
    df = df.withColumn("_bucket", F.shiftright(value_col, 20))
    bucket_cols = [*group_cols, "_bucket"]
    offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_bucket")
    ) - F.col("count")
    offsets_df = (
        df.groupBy(bucket_cols).count().select(*bucket_cols, offset.alias("_before"))
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(bucket_cols).orderBy(value_col)
    )
    return (
        df.join(offsets_df, bucket_cols)
        .withColumn(output_col, rank)
        .drop("_bucket", "_before")
    )


def top_n_rows(
    df: DataFrame, order_by: Ordering, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows, with their 1-based rank in ``rank_col``."""
    if limit > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        # Too many rows to collect in a single task, so use a distributed sort instead.
        top_df = add_row_numbers(df, order_by, rank_col).filter(
            F.col(rank_col) <= limit
        )
        return top_df.select(
            F.col(rank_col).cast("int"), *map(column, df.columns)
        ).orderBy(rank_col)
    limited_df = df.orderBy(*order_by).limit(max(limit, 0))
    entry = F.struct(F.struct(*order_by).alias("key"), F.struct("*").alias("row"))
    return (
        limited_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("place", "entry"))
        .select((F.col("place") + 1).alias(rank_col), "entry.row.*")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Ordering,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``."""
    if not group_cols:
        return top_n_rows(df, order_by, limit, rank_col)
    if limit <= int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)
    # Above the threshold a window shuffles each whole group to one task, so use a distributed sort.
    numbered_df = add_row_numbers(df, [*group_cols, *order_by], rank_col).withColumn(
        "_group", F.struct(*group_cols)
    )
    offsets_df = numbered_df.groupBy("_group").agg(
        (F.min(rank_col) - 1).alias("_before")
    )
    rank = F.col(rank_col) - F.col("_before")
    top_df = numbered_df.join(offsets_df, "_group").filter(rank <= limit)
    return top_df.withColumn(rank_col, rank.cast("int")).drop("_group", "_before")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row of each group. Here ``order_by`` may also use ``desc``."""
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def largest(df: DataFrame, value_col: Column | str) -> int:
    """Return the maximum of an integer column, or 0 if it is negative or there are no values."""
    return max(df.agg(F.max(value_col)).first()[0] or 0, 0)
