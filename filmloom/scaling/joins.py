"""Skew-aware, substring and range joins, all implemented as equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from filmloom.session import get_shuffle_partitions
from filmloom.sources.scratch import materialize, materialize_and_count

# Maximum estimated size of a broadcast lookup table, in bytes of executor memory.
BROADCAST_SETTING = "spark.filmloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
_HASH_ENTRY_BYTES = 48
# Salt only the most frequent keys; the rest hold too small a share of the rows to cause skew.
_MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 100_000
# Approximate number of rows from each side that one task joins for a single key.
TILE_ROWS = 2_000
# Up to this many patterns are inlined in the query plan as literals instead of being joined.
MAX_INLINE_PATTERNS = 256
# Length of the pattern prefix used as the join key.
_NGRAM_LENGTH = 3


def repartition_if_small(rows: DataFrame, key: Column | str = "line_no") -> DataFrame:
    """Repartition a small input across all cores; return a large input unchanged.

    Spark creates one split per core for a small input, but all its rows may be in one row group.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() > num_cores
        else rows.repartition(num_cores, key)
    )


def with_totals(
    rows: DataFrame, totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``totals``, which has one row per group, or a single row if ungrouped."""
    if group_cols:
        return rows.join(totals, list(group_cols))
    nested_df = rows.withColumn("_totals", totals.select(F.struct("*")).scalar())
    return nested_df.select("*", "_totals.*").drop("_totals")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's internal row format."""
    slot_bytes = F.lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return slot_bytes + F.coalesce(element_bytes, F.lit(0))
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return slot_bytes


def estimate_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated broadcast size in bytes of a materialized table."""
    row_bytes = _estimate_value_bytes(F.struct("*"), table.schema) + _HASH_ENTRY_BYTES
    return tuple(table.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or 0 if broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _hash_join_keys(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys consistently on both sides, even if their integer types differ."""
    if rows.select(*keys).dtypes == table.select(*keys).dtypes:
        return F.xxhash64(*keys)
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _filter_by_key_bitmap(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    bits: int,
    how: str = "left_semi",
) -> DataFrame:
    """Filter rows with a fixed-size bitmap of the table's keys (a single-hash Bloom filter).

    ``left_semi`` keeps the rows that may match; ``left_anti`` keeps those that cannot.
    """
    bit_index = F.pmod(_hash_join_keys(rows, table, keys), F.lit(bits))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, how)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[Column | str] = (),
    row_count: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a materialized lookup table (inner, left, semi or anti).

    The table is broadcast if its estimated size fits. Otherwise both sides are shuffled; pass
    ``spread_by`` to use :func:`salted_join` when ``rows`` may be skewed. For inner and semi joins,
    a bitmap of the table's keys, if it fits, drops most unmatched rows before the shuffle.
    """
    if max_bytes := get_broadcast_threshold(rows.sparkSession):
        num_rows, size_bytes = estimate_table_size(table)
        if size_bytes <= max_bytes:
            return rows.join(F.broadcast(table), list(keys), how)
        # Each bitmap row holds 64 bits and takes about 64 bytes, so budget one byte per bit.
        if how in ("inner", "left_semi") and 2 * num_rows <= max_bytes:
            rows = _filter_by_key_bitmap(rows, table, keys, bits=max_bytes)
    if spread_by:
        return salted_join(rows, table, keys, spread_by, how, row_count)
    return rows.join(table, list(keys), how)


def split_anti_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    table_size: tuple[int, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Anti join to a materialized table, returning the unshuffled and shuffled rows separately.

    Pass the result of :func:`estimate_table_size` as ``table_size`` to reuse it across joins.
    """
    if max_bytes := get_broadcast_threshold(rows.sparkSession):
        num_rows, size_bytes = table_size or estimate_table_size(table)
        if size_bytes <= max_bytes:
            return rows.join(F.broadcast(table), list(keys), "left_anti"), rows.limit(0)
        if 2 * num_rows <= max_bytes:
            false_positives = _filter_by_key_bitmap(rows, table, keys, max_bytes).join(
                table, list(keys), "left_anti"
            )
            return (
                _filter_by_key_bitmap(rows, table, keys, max_bytes, "left_anti"),
                false_positives,
            )
    return rows.limit(0), rows.join(table, list(keys), "left_anti")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    row_count: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys in ``rows``.

    Rows with a hot key are salted by a hash of ``spread_by``, and the matching table rows are
    replicated for each salt. Key frequencies are computed first, unless ``row_count`` names a
    table column that already holds them.
    """
    key_hash = _hash_join_keys(rows, table, keys)
    source_df, key_frequency = rows, F.count("*")
    if row_count:
        source_df = table.filter(F.col(row_count) > rows_per_salt)
        key_frequency = F.max(row_count)
    num_salts = F.ceil(key_frequency / rows_per_salt).alias("_salts")
    salt_counts = (
        source_df.groupBy(key_hash.alias("_hot"))
        .agg(num_salts)
        .filter(F.col("_salts") > 1)
    )
    hot_keys = F.broadcast(
        materialize(
            salt_counts.orderBy(F.desc("_salts"), "_hot").limit(_MAX_SALTED_KEYS)
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = (
            df.withColumn("_hot", key_hash)
            .join(hot_keys, "_hot", "left")
            .fillna({"_salts": 1})
        )
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    rows = add_salt(rows, F.pmod(F.xxhash64(*spread_by), "_salts"))
    table = add_salt(table, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    return rows.join(table, [*keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: Column | str,
    right_id: Column | str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run an inner join on keys that may be skewed on both sides.

    Adaptive query execution detects skew by input size, so it misses keys with a large output.
    The rows of each hot key are hashed into buckets by id, and each pair of buckets (a tile)
    gets its own join key, so every pair of rows is still produced exactly once.
    """
    keys = list(keys)
    all_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    bucket_counts = all_keys.groupBy(keys).agg(
        F.ceil(F.count_if("_left") / tile_rows).alias("_rows"),
        F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_columns"),
    )
    hot_keys, num_hot_keys = materialize_and_count(
        bucket_counts.filter(F.col("_rows") * F.col("_columns") > 1)
    )
    if num_hot_keys:
        left = _assign_tiles(
            left.join(hot_keys, keys, "left"), left_id, own="_rows", other="_columns"
        )
        right = _assign_tiles(
            right.join(hot_keys, keys, "left"), right_id, own="_columns", other="_rows"
        )
        keys += ["_rows", "_columns"]
    # Set the partition count explicitly because a small input can still be expensive to join.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(right.hint("merge"), keys).drop("_rows", "_columns")


def _assign_tiles(
    rows: DataFrame, row_id: Column | str, own: str, other: str
) -> DataFrame:
    """Replace bucket counts with bucket ids: hash into one ``own``, replicate to each ``other``."""
    one = F.lit(1)
    bucketed_df = rows.withColumn(
        own, F.pmod(F.xxhash64(row_id), F.coalesce(own, one)) + 1
    )
    return bucketed_df.withColumn(
        other, F.explode(F.sequence(one, F.coalesce(other, one)))
    )


def with_matching_substrings(
    rows: DataFrame,
    text_col: str,
    patterns: DataFrame,
    output_col: str,
    max_inline: int = MAX_INLINE_PATTERNS,
) -> DataFrame:
    """Add a sorted array of the patterns that occur as literal substrings of ``text_col``.

    ``patterns`` has one column of distinct, non-null strings. Up to ``max_inline`` are inlined to
    avoid a shuffle. Larger sets are joined by prefix to the distinct texts' n-grams, then verified.
    """
    patterns = patterns.toDF("_needle")
    empty_array = F.array().cast("array<string>")
    pattern_values = sorted(row[0] for row in patterns.take(max_inline + 1))
    if len(pattern_values) <= max_inline:
        pattern_array = F.lit(pattern_values) if pattern_values else empty_array
        return rows.withColumn(
            output_col,
            F.filter(pattern_array, lambda pattern: F.col(text_col).contains(pattern)),
        )

    def extract_ngrams(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text_col), F.lit(1)))
        return F.transform(starts, lambda start: F.substring(text_col, start, length))

    all_ngrams = F.array_distinct(
        F.concat(*map(extract_ngrams, range(_NGRAM_LENGTH + 1)))
    )
    matches = (
        rows.select(text_col)
        .distinct()
        .withColumn("_gram", F.explode(all_ngrams))
        .join(
            patterns.withColumn("_gram", F.substring("_needle", 1, _NGRAM_LENGTH)),
            "_gram",
        )
        .filter(F.col(text_col).contains(F.col("_needle")))
        .groupBy(text_col)
        .agg(F.sort_array(F.collect_list("_needle")).alias(output_col))
    )
    return rows.join(materialize(matches), text_col, "left").withColumn(
        output_col, F.coalesce(output_col, empty_array)
    )


def range_join(
    points: DataFrame, point_col: str, ranges: DataFrame, low_col: str, high_col: str
) -> DataFrame:
    """Join 32-bit integer points to the inclusive ranges that contain them.

    A range overlaps at most two aligned bins whose size is its width rounded up to a power of two.
    A point falls in one bin of each size, so this is an equi-join on bin size and bin index.
    """
    width = F.col(high_col).cast("bigint") - F.col(low_col) + 1

    def bin_index(col_name: str) -> Column:
        return F.call_function(
            "shiftright", F.col(col_name).cast("bigint"), F.col("_bits")
        )

    ranges = (
        ranges.filter(width > 0)
        .withColumn("_bits", F.ceil(F.log2(width)).cast("int"))
        .withColumn(
            "_block", F.explode(F.sequence(bin_index(low_col), bin_index(high_col)))
        )
    )
    log2_bin_sizes = ranges.agg(F.collect_set("_bits")).scalar()
    points = points.withColumn("_bits", F.explode(log2_bin_sizes)).withColumn(
        "_block", bin_index(point_col)
    )
    candidates = points.join(ranges, ["_bits", "_block"]).drop("_bits", "_block")
    return candidates.filter(F.col(point_col).between(F.col(low_col), F.col(high_col)))
