"""Low-dimensional film embeddings using latent semantic analysis (LSA).

Words that co-occur in films get similar embeddings, so two films can be similar without sharing a
word. The basis consists of the leading singular vectors of the TF-IDF matrix, computed by subspace
iteration (Halko, Martinsson and Tropp, SIAM Review 2011). Each iteration is one pass over the films
and produces a fixed-size result, because feature hashing maps words to a fixed number of features.
"""

import sys
from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.functions.base import array_sum
from filmloom.functions.films import feature_text
from filmloom.functions.text import term_counts, tokenize
from filmloom.operators.filters import film_by_id
from filmloom.scaling.joins import repartition_if_small
from filmloom.scaling.ranking import top_n_rows
from filmloom.similarity import tfidf
from filmloom.similarity.requests import DEFAULT_FILM_ID, DEFAULT_TOP_N
from filmloom.sources.scratch import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXT_COLUMNS = ("title", "description", "genres")
DEFAULT_DIMENSIONS = 32
DEFAULT_NUM_FEATURES = 16_384
_POWER_ITERATIONS = 4
# Oversampling by a few dimensions makes the retained components converge faster.
_OVERSAMPLING_DIMENSIONS = 8
_SEED = 1895
DECIMALS = 6


def learn_film_vectors(
    films: DataFrame,
    stop_words: Collection[str],
    dimensions: int = DEFAULT_DIMENSIONS,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Compute a unit-norm ``vector`` for each row from all its tokens, or null if it has none."""
    tokens = tokenize(feature_text(TEXT_COLUMNS), stop_words)
    hashed_tokens = F.transform(
        tokens, lambda token: F.pmod(F.xxhash64(token), F.lit(num_features))
    )
    texts = repartition_if_small(films.select("line_no", "id", *TEXT_COLUMNS))
    docs = materialize(
        texts.select("line_no", "id", term_counts(hashed_tokens).alias("term_counts"))
    )
    vocabulary = tfidf.fit_vocabulary(docs, max_terms=None).withColumn(
        "term_rank", F.col("term")
    )
    # Safe to broadcast: at most one row per hashed feature, regardless of the number of words.
    sparse_df = materialize(tfidf.build_sparse_vectors(docs, F.broadcast(vocabulary)))

    shape = (num_features, dimensions + _OVERSAMPLING_DIMENSIONS)
    basis = np.random.default_rng(_SEED).normal(size=shape)
    axes_ddl = ", ".join(f"axis_{n} double" for n in range(shape[1]))
    for _ in range(_POWER_ITERATIONS):
        partials = sparse_df.mapInArrow(
            partial(_multiply_by_gram_matrix, basis), f"feature bigint, {axes_ddl}"
        )
        feature_ids, *sums = (
            partials.groupBy("feature").sum(*partials.columns[1:]).toArrow().columns
        )
        product = np.zeros(shape)
        product[feature_ids.to_numpy()] = np.column_stack(sums)
        basis = np.linalg.svd(product, full_matrices=False).U

    project = partial(_project_batches, basis[:, :dimensions])
    dense_df = sparse_df.mapInArrow(project, "line_no bigint, vector array<double>")
    return docs.select("line_no", "id").join(dense_df, "line_no", "left")


def _unpack_sparse_batch(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = batch["terms"], batch["weights"]
    return tuple(
        x.to_numpy()
        for x in (terms.flatten(), weights.flatten(), terms.value_lengths())
    )


def _compute_coordinates(basis: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    terms, weights, lengths = _unpack_sparse_batch(batch)
    return np.add.reduceat(
        basis[terms] * weights[:, None], np.cumsum(lengths) - lengths
    )


def _multiply_by_gram_matrix(
    basis: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sum of ``X.T @ X @ basis``, where X has one row per film."""
    product = np.zeros(basis.shape)
    for batch in batches:
        terms, weights, lengths = _unpack_sparse_batch(batch)
        for axis, values in enumerate(_compute_coordinates(basis, batch).T):
            product[:, axis] += np.bincount(
                terms, values.repeat(lengths) * weights, len(basis)
            )
    feature_ids = np.flatnonzero(product.any(axis=1))
    axis_columns = {
        f"axis_{n}": values for n, values in enumerate(product[feature_ids].T)
    }
    yield pa.record_batch({"feature": feature_ids, **axis_columns})


def _project_batches(
    basis: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dense = _compute_coordinates(basis, batch)
        dense /= np.linalg.norm(dense, axis=1, keepdims=True).clip(
            min=np.finfo(float).tiny
        )
        offsets = np.arange(len(dense) + 1) * dense.shape[1]
        vectors = pa.ListArray.from_arrays(offsets, dense.round(DECIMALS).ravel())
        yield pa.record_batch({"line_no": batch["line_no"], "vector": vectors})


def find_related_films(
    vectors: DataFrame, film_id: int = DEFAULT_FILM_ID, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return a film's nearest neighbours by cosine similarity, breaking ties by ``line_no``."""
    target_vector = film_by_id(vectors, film_id).select("vector").scalar()
    cosine = array_sum(F.zip_with("vector", "target", lambda a, b: a * b))
    scored = (
        vectors.filter(~F.col("id").eqNullSafe(film_id))
        .withColumn("target", target_vector)
        .select("line_no", "id", F.round(cosine, DECIMALS).alias("similarity"))
        .dropna(subset="similarity")
    )
    return top_n_rows(scored, [-F.col("similarity"), "line_no"], top_n, "match_rank")
