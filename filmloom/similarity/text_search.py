"""TF-IDF cosine similarity between target films and the catalog, and between decades."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from filmloom.functions.films import decade
from filmloom.functions.scores import round_score
from filmloom.scaling.joins import lookup
from filmloom.session import estimate_num_partitions
from filmloom.similarity import requests as searches
from filmloom.similarity import tfidf
from filmloom.sources.scratch import materialize

# Wildcard term (real terms are never empty). Added at weight 0, it joins rows with no shared term.
_ANY_TERM = ""
# Approximate number of postings and per-target sums in one task, regardless of catalog size.
_ROWS_PER_TASK = 1_000_000
_FILM = ["line_no", "id"]


def _wildcard_term_columns() -> list[Column]:
    return [F.lit(_ANY_TERM).alias("term"), F.lit(0.0).alias("weight")]


def _materialize_documents(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the documents and return them with the document and posting counts."""
    observation = Observation()
    posting_count = F.zeroifnull(F.sum(F.size("term_counts")))
    return (
        materialize(docs.observe(observation, F.count("*"), posting_count)),
        *observation.get.values(),
    )


def _cosines(
    target_weights: DataFrame, film_weights: DataFrame, films: int, postings: int
) -> DataFrame:
    """Compute the cosine similarity of each target to every candidate that shares a term with it.

    Both inputs have unnormalized weights. Target terms also carry ``film_count``, which bounds the
    number of target-candidate pairs to aggregate and is used to choose the partition count.
    """
    normalized_targets = tfidf.l2_normalize(target_weights, ["film_id"])
    target_terms = materialize(normalized_targets.withColumnRenamed("weight", "target"))
    pair_bounds = target_terms.groupBy("film_id").agg(
        F.least(F.sum("film_count"), F.lit(films)).alias("sums")
    )
    max_pairs = pair_bounds.agg(F.zeroifnull(F.sum("sums"))).first()[0]
    num_partitions = estimate_num_partitions(
        target_terms.sparkSession, postings + max_pairs, _ROWS_PER_TASK
    )
    weights = tfidf.l2_normalize(
        film_weights.repartition(num_partitions, *_FILM), _FILM
    )
    return (
        lookup(
            weights,
            target_terms.select("film_id", "term", "target"),
            ["term"],
            spread_by=["line_no"],
        )
        .filter(searches.is_candidate())
        .groupBy("film_id", "line_no", "id")
        .agg(round_score(F.sum(F.col("weight") * F.col("target"))).alias("similarity"))
    )


def cosine_search(
    requests: DataFrame, films: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return the cleaned films whose cosine to each request's target meets its threshold."""
    requests = searches.with_defaults(requests)
    films = films.select("line_no", "id", *tfidf.INDEX_COLUMNS)
    targets = materialize(searches.get_target_films(requests, films))
    docs, doc_count, posting_count = _materialize_documents(
        tfidf.build_documents(films, stop_words)
    )
    vocabulary = materialize(tfidf.fit_vocabulary(docs))
    target_weights = tfidf.compute_raw_weights(
        tfidf.build_documents(targets, stop_words, keep=["film_id"]), vocabulary
    )
    target_wildcards = targets.filter(F.col("floor") <= 0).select(
        "film_id", *_wildcard_term_columns(), F.lit(doc_count)
    )
    film_wildcards = docs.select(*_FILM, *_wildcard_term_columns())
    scored = _cosines(
        target_weights.select("film_id", "term", "weight", "film_count").union(
            target_wildcards
        ),
        tfidf.compute_raw_weights(docs, vocabulary)
        .select(film_wildcards.columns)
        .union(film_wildcards),
        doc_count,
        posting_count + doc_count,
    )
    matches = searches.filter_by_threshold(
        scored.join(requests, "film_id"), "similarity"
    )
    return matches.select("request_id", "line_no", "id", "similarity")


def synopsis_search(
    requests: DataFrame, films: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return each request's ``top_n`` films by title and description, with no vocabulary limit."""
    requests = searches.with_defaults(requests)
    docs = tfidf.build_documents(
        films, stop_words, tfidf.SYNOPSIS_COLUMNS, bigrams=False
    )
    docs, doc_count, posting_count = _materialize_documents(docs)
    vocabulary = materialize(
        tfidf.fit_vocabulary(docs, max_terms=None).drop("occurrences")
    )
    targets = searches.get_target_films(requests, docs).select("film_id", "term_counts")
    film_weights = tfidf.compute_raw_weights(docs, vocabulary.drop("film_count"))
    scored = _cosines(
        tfidf.compute_raw_weights(targets, vocabulary),
        film_weights,
        doc_count,
        posting_count,
    )
    matches = searches.rank_matches(requests, scored, "similarity")
    return matches.select("request_id", "match_rank", "line_no", "id", "similarity")


def decade_similarity_trend(films: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute the mean index cosine over all pairs of cleaned films within and between decades.

    The sum of all cosines between two sets of unit vectors is the dot product of their sums, so
    no pairwise join of films is needed.
    """
    films_with_decade = films.withColumn("decade", decade(F.col("release_year")))
    docs = materialize(
        tfidf.build_documents(films_with_decade, stop_words, keep=["line_no", "decade"])
    )
    weights = tfidf.compute_term_weights(
        docs, F.broadcast(tfidf.fit_vocabulary(docs, tfidf.MAX_TERMS))
    )
    weight = F.col("weight")
    term_totals = materialize(
        weights.select("decade", "term", "weight")
        .union(docs.select("decade", *_wildcard_term_columns()))
        .dropna(subset="decade")
        .groupBy("decade", "term")
        .agg(
            F.sum(weight).alias("total"),
            F.sum(weight * weight).alias("squares"),
            F.count_if(F.col("term") == _ANY_TERM).alias("films"),
        )
    )
    a, b = F.col("a"), F.col("b")
    is_same_decade = a["decade"] == b["decade"]
    # Within a decade, exclude self-pairs and count each unordered pair once.
    products = a["total"] * b["total"]
    cosines = F.when(is_same_decade, (products - a["squares"]) / 2).otherwise(products)
    pair_count = F.when(
        is_same_decade, F.shiftright(a["films"] * (a["films"] - 1), 1)
    ).otherwise(a["films"] * b["films"])
    return (
        term_totals.select("term", F.struct("*").alias("a"))
        .join(term_totals.select("term", F.struct("*").alias("b")), "term")
        .filter(a["decade"] <= b["decade"])
        .groupBy(a["decade"].alias("decade_a"), b["decade"].alias("decade_b"))
        .agg(
            F.sum(pair_count).alias("pair_count"),
            F.round(F.try_divide(F.sum(cosines), F.sum(pair_count)), 12).alias(
                "mean_similarity"
            ),
        )
        .filter(F.col("pair_count") > 0)
    )
