"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first four preserve the document schema; the last adds each sampled row's position in the mix. See
each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.llm.corpus import load
from filmloom.llm.decontamination import drop_contaminated
from filmloom.llm.host_rules import drop_rejected
from filmloom.llm.jaccard_join import drop_near_duplicates
from filmloom.llm.line_dedup import remove_repeated_lines
from filmloom.llm.mixing import mix_sources
from filmloom.sources.scratch import materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources where most documents fail."""
    return drop_rejected(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, drop emptied documents, and update ``n_chars``."""
    deduped_df = remove_repeated_lines(docs, keep_emptied=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same token count, flattening source proportions to the target entropy."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Each intermediate table is deleted as soon as the next stage's output is complete.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return load(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_result(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
