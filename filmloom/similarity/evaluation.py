"""Evaluate similarity scores against editor-labelled pairs to choose a measure and threshold."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.base import array_sum
from filmloom.functions.scores import SCORE_DECIMALS, round_score
from filmloom.operators.cleaning import deduplicate_films
from filmloom.scaling.joins import lookup
from filmloom.similarity import tfidf
from filmloom.similarity.weighted import score_pairs
from filmloom.sources.scratch import materialize
from filmloom.sources.tables import literal_table


def with_cosine(
    pairs: DataFrame, films: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Add the TF-IDF ``cosine`` of ``id_a`` and ``id_b``, as computed by the similarity index.

    Uses the first record for each film id. The cosine is 0 if either film has no terms.
    """
    docs = materialize(tfidf.build_documents(films, stop_words))
    vectors = tfidf.build_sparse_vectors(
        deduplicate_films(docs), F.broadcast(tfidf.fit_vocabulary(docs))
    )
    vector = F.map_from_arrays("terms", "weights").alias("vector")
    vectors = materialize(vectors.select("id", vector))
    for side, other_side in ("ab", "ba"):
        side_vectors = vectors.toDF(f"id_{side}", side)
        pairs = lookup(
            pairs, side_vectors, [f"id_{side}"], "left", spread_by=[f"id_{other_side}"]
        )
    products = F.map_zip_with(
        "a", "b", lambda _, weight_a, weight_b: F.zeroifnull(weight_a * weight_b)
    )
    cosine = round_score(F.zeroifnull(array_sum(F.map_values(products))))
    return pairs.withColumn("cosine", cosine).drop("a", "b")


def confusion_by_threshold(pairs: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, precision and recall per score column and threshold (0-100%).

    Pairs are pre-aggregated by the highest whole percentage they reach, so each is read only once.
    """
    scaled_score = F.rint(F.col("score") * 10**SCORE_DECIMALS)
    score_pct = F.floor(scaled_score / 10 ** (SCORE_DECIMALS - 2)).alias("reached")
    scores = pairs.unpivot("judged_similar", list(score_cols), "measure", "score")
    counts = scores.groupBy("measure", "judged_similar", score_pct).count()
    zero_count_rows = [(score_col, True, 0, 0) for score_col in score_cols]
    predicted = F.col("reached") >= F.col("threshold_pct")
    actual = F.col("judged_similar")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        counts.union(
            literal_table(pairs.sparkSession, zero_count_rows, counts.schema.toDDL())
        )
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy("measure", "threshold_pct")
        .agg(
            count_where(predicted & actual).alias("true_positives"),
            count_where(predicted & ~actual).alias("false_positives"),
            count_where(~predicted & actual).alias("false_negatives"),
            count_where(~predicted & ~actual).alias("true_negatives"),
            F.try_divide(count_where(predicted & actual), count_where(predicted)).alias(
                "pair_precision"
            ),
            F.try_divide(count_where(predicted & actual), count_where(actual)).alias(
                "pair_recall"
            ),
        )
    )


def evaluate_thresholds(
    pairs: DataFrame, films: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Evaluate the ``weighted`` and ``cosine`` scores on labelled pairs of distinct known films."""
    labelled_pairs = pairs.filter("judged_similar IS NOT NULL AND id_a != id_b")
    scored_pairs = score_pairs(labelled_pairs, films, stop_words)
    weighted_score = F.col("similarity_score").alias("weighted")
    scored_pairs = materialize(
        scored_pairs.select("id_a", "id_b", "judged_similar", weighted_score)
    )
    pairs_with_cosine = with_cosine(
        scored_pairs.dropna(subset="weighted"), films, stop_words
    )
    return confusion_by_threshold(pairs_with_cosine, ["weighted", "cosine"])
