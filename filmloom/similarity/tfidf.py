"""TF-IDF weights, with the smoothed IDF ``ln((1 + N) / (1 + D)) + 1`` and L2 normalization.

A *documents* DataFrame has identifier columns and ``term_counts``. With ``group_cols``, a separate
vocabulary is fitted for each group, all in the same job.
"""

from collections.abc import Collection, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.functions.base import bind_once, sum_of_squares
from filmloom.functions.films import feature_text
from filmloom.functions.text import term_counts, text_terms
from filmloom.scaling.joins import lookup, repartition_if_small, with_totals
from filmloom.scaling.ranking import top_n_per_group

MAX_TERMS = 1_000
# Text columns used by the similarity index, similarity groups and synopsis search, respectively.
INDEX_COLUMNS = ("title", "director", "genres")
GROUP_COLUMNS = ("title", "genres", "director", "country")
SYNOPSIS_COLUMNS = ("title", "description")


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words, for catalogs that do not provide their own."""
    return StopWordsRemover.loadDefaultStopWords("english")


def build_documents(
    films: DataFrame,
    stop_words: Collection[str],
    columns: Sequence[str] = INDEX_COLUMNS,
    bigrams: bool = True,
    keep: Sequence[str] = ("line_no", "id"),
) -> DataFrame:
    """Build one document per film from its text ``columns``. ``keep`` must be a unique key."""
    text_df = repartition_if_small(
        films.select(*keep, feature_text(columns).alias("_text")), keep[0]
    )
    counts = term_counts(text_terms(F.col("_text"), stop_words, bigrams))
    return text_df.select(*keep, counts.alias("term_counts"))


def _identity_columns(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name != "term_counts"]


def postings(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per document and term, with its ``term_count``."""
    # With a plain inline, Spark would tokenize a second time just to skip empty documents.
    return docs.select(*_identity_columns(docs), F.inline_outer("term_counts")).dropna(
        subset="term"
    )


def _idf() -> Column:
    return F.log((1 + F.col("_documents")) / (1 + F.col("film_count"))) + 1


def fit_vocabulary(
    docs: DataFrame, max_terms: int | None = MAX_TERMS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``occurrences``, ``film_count`` and ``idf`` for each term.

    Unless ``max_terms`` is None, only the most frequent terms are kept, with a ``term_rank``. Ties
    are broken by term in ascending order.
    """
    terms = (
        postings(docs)
        .groupBy(*group_cols, "term")
        .agg(F.sum("term_count").alias("occurrences"), F.count("*").alias("film_count"))
    )
    if max_terms is not None:
        terms = top_n_per_group(
            terms, group_cols, [-F.col("occurrences"), "term"], max_terms, "term_rank"
        )
    doc_counts = docs.groupBy(*group_cols).agg(F.count("*").alias("_documents"))
    return (
        with_totals(terms, doc_counts, group_cols)
        .withColumn("idf", _idf())
        .drop("_documents")
    )


def compute_raw_weights(
    docs: DataFrame, vocabulary: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner join the postings to the vocabulary and add an unnormalized TF-IDF ``weight``."""
    if group_cols or "term_rank" not in vocabulary.columns:
        # This vocabulary is unbounded and must be materialized; frequent terms are hot join keys.
        joined = lookup(
            postings(docs),
            vocabulary,
            [*group_cols, "term"],
            spread_by=_identity_columns(docs),
        )
    else:
        joined = postings(docs).join(vocabulary, "term")
    return joined.withColumn("weight", F.col("term_count") * F.col("idf"))


def l2_normalize(weights: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Scale each document's ``weight`` rows to unit L2 norm, leaving zero vectors unchanged."""
    weight = F.col("weight")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*id_cols)))
    return weights.withColumn(
        "weight", F.when(weight > 0, weight / norm).otherwise(weight)
    )


def compute_term_weights(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each document's unit vector as rows of ``term``, ``term_count`` and ``weight``."""
    weights = l2_normalize(
        compute_raw_weights(docs, vocabulary), _identity_columns(docs)
    )
    return weights.select(*_identity_columns(docs), "term", "term_count", "weight")


def build_sparse_vectors(
    docs: DataFrame, vocabulary: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build unit vectors as the arrays ``terms`` (ranks, rarest first) and ``weights``.

    Documents with no vocabulary terms are dropped.
    """
    return _collect_vector_arrays(
        compute_raw_weights(docs, vocabulary, group_cols), _identity_columns(docs)
    )


def vectorize_small_groups(
    docs: DataFrame, group_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Like :func:`build_sparse_vectors`, but fit a separate vocabulary for each group.

    Every group must fit in one task. The documents are shuffled once, and a group's vectors all
    end up in one partition.
    """
    group_window = Window.partitionBy(*group_cols)
    term_window = Window.partitionBy(*group_cols, "term")
    counted_docs = docs.repartition(num_partitions, *group_cols).withColumn(
        "_documents", F.count("*").over(group_window)
    )
    term_aggs = {"occurrences": F.sum("term_count"), "film_count": F.count("*")}
    rank = F.dense_rank().over(group_window.orderBy(F.desc("occurrences"), "term"))
    weighted = (
        postings(counted_docs)
        .withColumns({name: agg.over(term_window) for name, agg in term_aggs.items()})
        .withColumns({"term_rank": rank, "weight": F.col("term_count") * _idf()})
    )
    return _collect_vector_arrays(
        weighted.filter(F.col("term_rank") <= MAX_TERMS), _identity_columns(docs)
    )


def _collect_vector_arrays(weighted: DataFrame, id_cols: list[str]) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("term_rank", "weight")), asc=False)
    weights = bind_once(
        F.sqrt(sum_of_squares(F.col("entries.weight"))),
        lambda norm: F.transform("entries.weight", lambda weight: weight / norm),
    )
    return (
        weighted.groupBy(id_cols)
        .agg(entries.alias("entries"))
        .withColumns({"terms": F.col("entries.term_rank"), "weights": weights})
        .drop("entries")
    )
