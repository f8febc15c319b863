"""Approximate aggregations using mergeable sketches, for catalogs too large for exact counts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.text import text_terms
from filmloom.scaling.joins import repartition_if_small

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size estimates the median with a rank error within 0.2%.
_KLL_SIZE = 2_048
# Per-partition sketches are pre-merged into this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("group")


def approx_dataset_summary(films: DataFrame) -> DataFrame:
    """Estimate the main dataset's distinct id, director and title counts and median duration.

    Returns one row per ``scope``: each decade, ``unknown`` for films without a year, and ``all``.
    """
    source_columns = {
        "distinct_ids": "id",
        "distinct_directors": "director",
        "distinct_titles": "clean_title",
    }

    def build_hll_sketch(col_name: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first.
        return F.hll_sketch_agg(
            F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _HLL_BITS
        )

    # This row is not counted as a film, but ensures an empty catalog still has an ``all`` scope.
    placeholder_row = films.sparkSession.range(1).select(F.lit(0).alias("group"))
    sketches = (
        films.select(
            "line_no",
            "decade",
            "duration_mins",
            *source_columns.values(),
            _merge_group(),
        )
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("decade", "group")
        .agg(
            F.count("line_no").alias("films"),
            F.count("duration_mins").alias("timed"),
            F.kll_sketch_agg_bigint("duration_mins", _KLL_SIZE).alias("durations"),
            *(
                build_hll_sketch(source).alias(name)
                for name, source in source_columns.items()
            ),
        )
    )
    decade_scope = F.coalesce(F.col("decade").cast("string"), F.lit("unknown"))
    duration_sketch = F.kll_merge_agg_bigint("durations", _KLL_SIZE)
    median = F.when(
        F.sum("timed") > 0,
        F.kll_sketch_get_quantile_bigint(duration_sketch, F.lit(0.5)),
    )
    return (
        sketches.withColumn("scope", F.explode(F.array(decade_scope, F.lit("all"))))
        .groupBy("scope")
        .agg(
            F.sum("films").alias("total_films"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in source_columns
            ),
            median.cast("int").alias("median_duration"),
        )
        .filter((F.col("total_films") > 0) | (F.col("scope") == "all"))
    )


def approx_frequent_terms(
    films: DataFrame, stop_words: Collection[str], one_in: int = 5_000
) -> DataFrame:
    """Return the unigrams and bigrams that make up at least ``1 / one_in`` of all synopsis terms.

    There are no false negatives, and no term below half the threshold is returned. Each task keeps
    a fixed-size frequent-items sketch, so the long tail of rare terms is never shuffled.
    """
    # A sketch tracking k items has an error below 3/k of the total: a quarter of the threshold.
    max_items_tracked = F.lit(12 * one_in)
    total_col = "total_occurrences"

    terms = repartition_if_small(films.select("line_no", "description")).select(
        _merge_group(),
        F.explode(text_terms(F.col("description"), stop_words)).alias("term"),
    )
    sketches = terms.groupBy("group").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("term"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias(total_col),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_terms = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
    )
    # Spark cannot merge zero sketches; grouping by a constant yields no rows for empty input.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum(total_col).alias(total_col))
        .select(F.inline(top_terms).alias("term", "occurrences"), total_col)
        .filter(F.col("occurrences") >= 0.75 * F.col(total_col) / one_in)
    )
