"""Predefined corpus queries, each called as ``query(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``,
``text``).
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.llm import decontamination, host_rules, mixing, pseudonyms
from filmloom.llm.compression_quality import CompressionClassifier
from filmloom.llm.corpus import load
from filmloom.llm.heavy_light import HeavyLightJoin
from filmloom.llm.jaccard_join import ShingleClasses
from filmloom.llm.line_dedup import remove_repeated_lines
from filmloom.llm.substring_dedup import remove_repeated_passages
from filmloom.llm.toxicity import ToxicityModel

logger = logging.getLogger(__name__)

SECRET_SETTING = "spark.filmloom.pseudonyms.secret"
# Anyone can reverse pseudonyms generated with this secret, so only use it for sample data.
SAMPLE_SECRET = "sample data only"
DECISION_THRESHOLD = 0.7
# Near-uniform source weights, subject to a limit of two epochs per source.
BALANCED_MIX = mixing.MixtureConfig(target_entropy=0.9999, max_epochs=2)


def _classify(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[ToxicityModel | CompressionClassifier],
    label_col: str,
    folds: int,
    held_out_fold: int,
) -> DataFrame:
    """Fit a classifier with one fold of the labels held out, then score every document.

    A null id belongs to no fold, so it is not ``held_out``. Duplicate rows get the same score.
    """
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    is_held_out = fold.eqNullSafe(held_out_fold)
    model = model_cls.fit(
        docs,
        labels.filter(~is_held_out).select("doc_id", F.col(label_col).alias("label")),
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of a balanced, corpus-sized mixture, with one row per document draw."""
    docs = load(spark, data_dir, "documents")
    return mixing.mix_sources(docs, BALANCED_MIX).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a third of the labels."""
    return _classify(spark, data_dir, ToxicityModel, "toxic", folds=3, held_out_fold=1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a quarter of the labels."""
    return _classify(
        spark, data_dir, CompressionClassifier, "quality", folds=4, held_out_fold=2
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and filter result, using its source as the host."""
    evaluated_df = host_rules.evaluate_documents(load(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    )
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
        "host_kept",
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and count the removals per document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, count_as="n_removed_lines")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining text."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return remove_repeated_passages(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree (3-word shingles, Jaccard >= 0.9)."""
    docs = load(spark, data_dir, "documents")
    return ShingleClasses.of(
        docs, shingle_words=3, join=HeavyLightJoin(0.9)
    ).components()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and count the replacements by kind."""
    secret = spark.conf.get(SECRET_SETTING, SAMPLE_SECRET)
    if secret == SAMPLE_SECRET:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    docs = pseudonyms.pseudonymise(load(spark, data_dir, "documents"), secret)
    total = F.size("replaced").cast("bigint")
    counts_by_kind = (
        (total - F.size(F.array_remove("replaced", kind))).alias(f"n_{kind}")
        for kind in pseudonyms.KINDS
    )
    return docs.select("doc_id", "text", total.alias("n_replaced"), *counts_by_kind)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and hash the matched item ids."""
    docs = load(spark, data_dir, "documents")
    items = load(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
