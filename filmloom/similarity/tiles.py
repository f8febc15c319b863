"""Cosine scoring within tiles: bounded blocks of sparse vectors co-located in one Spark task."""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.functions.scores import SCORE_DECIMALS
from filmloom.scaling.batches import concat_ranges, rebatch_by_key
from filmloom.session import get_shuffle_partitions

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cosine bounds are relaxed by this tolerance, which exceeds any rounding error.
BOUND_TOLERANCE = 1e-6
PAIRS_PER_BATCH = 20_000
# Small tiles are scored together, about this many vectors at a time.
_ROWS_PER_CHUNK = 1_000

# Batches of (left vector indices, right vector indices, cosine similarities).
ScoredPairs = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


class SparseVectors:
    """A batch of non-empty sparse vectors in a CSR-style layout of flat arrays and offsets."""

    def __init__(self, table: pa.Table):
        terms = table["terms"].combine_chunks()
        self.terms = terms.flatten().to_numpy()
        self.lengths = terms.value_lengths().to_numpy()
        self.weights = table["weights"].combine_chunks().flatten().to_numpy()
        self.ends = self.lengths.cumsum()
        self.starts = self.ends - self.lengths
        self.owners = np.arange(len(table)).repeat(self.lengths)

    def entries(self, vector_indices: np.ndarray) -> np.ndarray:
        """Return the concatenated entry indices of the given vectors."""
        return concat_ranges(self.starts[vector_indices], self.lengths[vector_indices])

    def sums_onward(self, values: np.ndarray) -> np.ndarray:
        """Return the inclusive suffix sums of ``values`` within each vector."""
        prefix_sums = np.append(0, values.cumsum())
        return prefix_sums[self.ends[self.owners]] - prefix_sums[:-1]

    @cached_property
    def places(self) -> np.ndarray:
        """Lookup table of each term's 1-based position in each vector, or 0 if absent.

        The last row is an all-zero sentinel for out-of-range terms.
        """
        shape = self.terms.max() + 2, len(self.lengths)
        positions = np.zeros(shape, np.min_scalar_type(self.lengths.max()))
        positions[self.terms, self.owners] = concat_ranges(1, self.lengths)
        return positions

    def compare(
        self, a: np.ndarray, other: "SparseVectors", b: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's cosine and its shared term count before entry ``stops`` of ``a``."""
        lengths = self.lengths[a]
        entries = self.entries(a)
        offsets = lengths.cumsum() - lengths
        terms = np.minimum(self.terms[entries], len(other.places) - 1)
        b = b.repeat(lengths)
        positions = other.places[terms, b]
        other_weights = other.weights[other.starts[b] - 1 + positions] * (positions > 0)
        products = self.weights[entries] * other_weights
        shared_counts = np.append(0, np.cumsum(products > 0))
        cosines = np.add.reduceat(products, offsets).round(SCORE_DECIMALS)
        return (
            cosines,
            shared_counts[offsets + stops - self.starts[a]] - shared_counts[offsets],
        )


def select_top_pairs(
    scored_pairs: ScoredPairs, ids: np.ndarray, best: int | None
) -> ScoredPairs:
    """Yield the ``best`` most similar pairs per left vector, breaking ties by lowest id.

    If ``best`` is None or 0, yield all pairs.
    """
    if not best:
        yield from scored_pairs
        return

    def merge_top_pairs(
        batches: list[tuple],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b, cosines = map(np.concatenate, zip(*batches))
        indices = np.lexsort((ids[b], -cosines, a))
        indices = indices[
            np.arange(len(indices)) - np.searchsorted(a[indices], a[indices]) < best
        ]
        return a[indices], b[indices], cosines[indices]

    buffer, pair_count = [], 0
    for pairs in scored_pairs:
        buffer.append(pairs)
        pair_count += len(pairs[0])
        if pair_count > 2 * len(buffer[0][0]) + PAIRS_PER_BATCH:
            buffer = [merge_top_pairs(buffer)]
            pair_count = len(buffer[0][0])
    if pair_count:
        yield merge_top_pairs(buffer)


def _score_tile_batches(
    find: Callable[..., ScoredPairs],
    threshold: float,
    best: int | None,
    scope: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def find_matches(tiles: pa.Table) -> ScoredPairs:
        for a, b, cosines in find(tiles, SparseVectors(tiles), threshold):
            is_match = cosines >= threshold
            yield a[is_match], b[is_match], cosines[is_match]

    for tiles in rebatch_by_key(batches, "tile", _ROWS_PER_CHUNK):
        ids = tiles["vector_id"].to_numpy()
        for a, b, cosines in select_top_pairs(find_matches(tiles), ids, best):
            pair_columns = {
                "vector_a": ids[a],
                "vector_b": ids[b],
                "similarity": cosines,
            }
            scope_columns = {name: tiles[name].take(a) for name in scope}
            yield from pa.table(scope_columns | pair_columns).to_batches()


def score_tiles(
    vectors: DataFrame,
    tile_cols: Sequence[str],
    threshold: float,
    best: int | None,
    scope: Sequence[str],
    find: Callable[..., ScoredPairs],
) -> DataFrame:
    """Return the left-right vector pairs in each tile whose similarity meets the threshold.

    ``vectors`` must have the ``tile_cols``, ``is_left``, ``is_right`` and any other columns ``find``
    reads. With ``best``, a tile returns at most that many pairs per left vector, choosing the most
    similar and breaking ties by lowest id.
    """
    schema = (
        vectors.select(*scope).schema.add("vector_a", "long").add("vector_b", "long")
    )
    schema = schema.add("similarity", "double")
    return (
        vectors.repartition(get_shuffle_partitions(vectors.sparkSession), *tile_cols)
        .sortWithinPartitions(*tile_cols, F.desc("is_right"))
        .withColumn("tile", F.xxhash64(*tile_cols))
        .drop(*tile_cols)
        .mapInArrow(
            partial(_score_tile_batches, find, threshold, best, list(scope)), schema
        )
    )
