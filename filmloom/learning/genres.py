"""Naive Bayes classifier that predicts a film's main genre from its synopsis.

The model is a table of log-likelihood ratios (``evidence``) per word and genre. It is trained by
aggregation and applied by a join, so neither the vocabulary nor the genres need to fit in one
machine's memory. Weights for the most frequent words are broadcast and summed within each
partition; only weights for the remaining words are shuffled.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.genres import main_genre
from filmloom.functions.text import tokenize
from filmloom.learning.splits import TRAIN, assign_split
from filmloom.scaling.joins import (
    get_broadcast_threshold,
    lookup,
    repartition_if_small,
    with_totals,
)
from filmloom.session import estimate_num_partitions
from filmloom.sources.scratch import materialize, materialize_and_count

# Smoothing pseudocount per word, split across genres in proportion to their size. It prevents
# rare words, such as names, from outweighing common ones.
PRIOR_PSEUDOCOUNT = 20
# Log scores are stored as fixed-point integers so that sums do not depend on summation order.
_UNITS_PER_NAT = 1_000_000
# Approximate broadcast memory per word (excluding its text) and per genre entry of that word.
_BYTES_PER_WORD, _BYTES_PER_GENRE = 112, 16
# Bounds task memory: each task holds one running sum per (film, genre) pair.
_FILMS_PER_TASK = 25_000


def _to_fixed_point(nats: Column) -> Column:
    return (nats * _UNITS_PER_NAT).cast("bigint")


def fit_genre_model(train_df: DataFrame) -> DataFrame:
    """Compute ``count`` and ``evidence`` per (word, genre) from ``words`` and ``main_genre``."""
    counts = materialize(
        train_df.select(
            F.explode("words").alias("word"), F.col("main_genre").alias("genre")
        )
        .groupBy("word", "genre")
        .count()
    )
    genre_totals = counts.groupBy("genre").agg(F.sum("count").alias("genre_words"))
    genre_totals = materialize(
        with_totals(genre_totals, counts.agg(F.sum("count").alias("all_words")))
    )
    pseudocount = PRIOR_PSEUDOCOUNT * F.col("genre_words") / F.col("all_words")
    evidence = _to_fixed_point(F.log1p(F.col("count") / pseudocount)).alias("evidence")
    counts_with_totals = lookup(counts, genre_totals, ["genre"], spread_by=["word"])
    return counts_with_totals.select("word", "genre", evidence, "count")


def _group_model_by_word(model: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Collect each word's per-genre weights into a ``votes`` map and split by word frequency.

    Returns the most frequent words that fit the broadcast threshold, and the rest (None if all fit).
    """
    word_weights = materialize(
        model.groupBy("word").agg(
            F.map_from_entries(F.collect_list(F.struct("genre_no", "evidence"))).alias(
                "votes"
            ),
            F.floor(8 * F.log2(F.sum("count"))).alias("level"),
        )
    )
    row_bytes = (
        F.octet_length("word") + _BYTES_PER_WORD + _BYTES_PER_GENRE * F.size("votes")
    )
    remaining_bytes = get_broadcast_threshold(model.sparkSession)
    columns = ["word", "votes"]
    # Safe to collect: eight levels per doubling of word count gives a few hundred rows at most.
    for level, level_bytes in sorted(
        word_weights.groupBy("level").agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - level_bytes) < 0:
            fits_broadcast = F.col("level") > level
            return (
                word_weights.filter(fits_broadcast)[columns],
                word_weights.filter(~fits_broadcast)[columns],
            )
    return word_weights[columns], None


def _sum_evidence(docs: DataFrame, model: DataFrame, num_partitions: int) -> DataFrame:
    """Sum ``evidence`` per film and ``genre_no``, omitting genres with no matching words."""
    common_words, rare_words = _group_model_by_word(model)
    scoring_df = docs.select("line_no", "words", F.lit(None).alias("rare_votes"))
    if rare_words is not None:
        occurrences = docs.select("line_no", F.explode("words").alias("word"))
        occurrences = occurrences.join(
            F.broadcast(common_words.select("word")), "word", "left_anti"
        )
        rare_weights = lookup(occurrences, rare_words, ["word"], spread_by=["line_no"])
        scoring_df = scoring_df.union(
            rare_weights.select("line_no", F.lit(None), "votes")
        )
    genre_weights = F.explode(F.coalesce("votes", "rare_votes")).alias(
        "genre_no", "evidence"
    )
    return (
        scoring_df.repartition(num_partitions, "line_no")
        .withColumn("word", F.explode_outer("words"))
        .join(F.broadcast(common_words), "word", "left")
        .select("line_no", genre_weights)
        .groupBy("line_no", "genre_no")
        .agg(F.sum("evidence").alias("evidence"))
    )


def predict_genres(films: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return ``split``, ``main_genre`` and ``predicted_genre`` per raw film with a synopsis."""
    genre = main_genre(F.col("genres"))
    words = F.array_distinct(tokenize(F.col("description"), stop_words))
    films_with_synopsis = films.select("line_no", "id", "genres", "description").filter(
        "description != ''"
    )
    docs, num_docs = materialize_and_count(
        repartition_if_small(films_with_synopsis).select(
            "line_no",
            "id",
            assign_split(F.col("line_no"), genre, unlabelled="missing").alias("split"),
            genre.alias("main_genre"),
            words.alias("words"),
        )
    )
    train_df = docs.filter(F.col("split") == TRAIN)
    films_by_genre = train_df.groupBy(F.col("main_genre").alias("genre"))
    priors = films_by_genre.agg(_to_fixed_point(F.log(F.count("*"))).alias("prior"))
    priors = materialize(priors.withColumn("genre_no", F.monotonically_increasing_id()))
    model = lookup(fit_genre_model(train_df), priors, ["genre"], spread_by=["word"])
    genre_scores = _sum_evidence(
        docs,
        model,
        estimate_num_partitions(films.sparkSession, num_docs, _FILMS_PER_TASK),
    )

    def argmax_genre(score: Column) -> Column:
        return F.max(F.struct(score.alias("evidence"), "genre"))

    top_genres = (
        lookup(genre_scores, priors, ["genre_no"], spread_by=["line_no"])
        .groupBy("line_no")
        .agg(argmax_genre(F.col("evidence") + F.col("prior")).alias("best"))
    )
    # The majority class can score highest on its prior alone, even with no matching words.
    prediction = F.greatest("best", priors.agg(argmax_genre(F.col("prior"))).scalar())
    scored_docs = docs.drop("words").join(top_genres, "line_no", "left")
    return scored_docs.withColumn("predicted_genre", prediction["genre"]).drop("best")
