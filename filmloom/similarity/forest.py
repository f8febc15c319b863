"""Executor-side LSH forest routines: assigning vectors to blocks and scoring pairs within a block.

A vector's *path* in a tree is its first few terms under a weighted random permutation that favours
high weights. A *block* is a range of paths. Split points are fixed up front, so any task can tell
from two vectors alone in which trees they collide. To avoid duplicates, a pair is emitted only by
the first of those trees.

Input tables have ``vector_id``, ``terms`` and ``weights`` columns.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from filmloom.scaling.batches import rebatch_by_key
from filmloom.similarity.tiles import (
    PAIRS_PER_BATCH,
    ScoredPairs,
    SparseVectors,
    select_top_pairs,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A path is packed into 64 bits. The low bits hash the id, so a skewed path can still be split.
_PATH_TERMS, _TERM_BITS, _ID_BITS = 4, 12, 16
# An odd multiplier with well-spread bits: 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Small blocks are scored together, in chunks of about this many vectors.
_ROWS_PER_CHUNK = 256
_PROBE_CHUNK_ROWS = 4_096
# A small row batch has few distinct terms, which keeps the matrix product nearly sparse.
_MATMUL_ROWS = 32
_SETS_PER_MATCH = 12
# Exceeds the float32 rounding error of two sums over the whole vocabulary.
_PREFILTER_TOLERANCE = 2e-4

# For each tree, the paths that mark the upper boundaries of its blocks.
SplitPoints = Sequence[np.ndarray]


def _hash_values(values: np.ndarray, tree: int, bits: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(tree + 1 << 32)) * _GOLDEN_RATIO_64
    for _ in range(2):
        mixed = (mixed ^ mixed >> 32) * _GOLDEN_RATIO_64
    return mixed >> 64 - bits


def _compute_tree_paths(table: pa.Table, num_trees: int) -> Iterator[np.ndarray]:
    """Yield an array of the vectors' paths for each tree."""
    vectors = SparseVectors(table)
    ids = table["vector_id"].to_numpy()
    term_mask = np.uint64(2**_TERM_BITS - 1)
    squared_weights = vectors.weights**2
    term_bits = vectors.terms.astype(np.uint64) & term_mask
    for tree in range(num_trees):
        exp_samples = -np.log(
            (_hash_values(np.arange(vectors.terms.max() + 1), tree, 52) + 0.5) / 2**52
        )
        # Positive floats sort like their bit patterns, so a key's low bits can store its term.
        sort_keys = (exp_samples[vectors.terms] / squared_weights).view(
            np.uint64
        ) & ~term_mask | term_bits
        paths = np.zeros(len(table), np.uint64)
        for _ in range(_PATH_TERMS):
            min_keys = np.minimum.reduceat(sort_keys, vectors.starts)
            paths = paths << _TERM_BITS | min_keys & term_mask
            sort_keys[sort_keys == min_keys[vectors.owners]] = 2**64 - 1
        yield paths << _ID_BITS | _hash_values(ids, tree, _ID_BITS)


def fit_split_points(sample: pa.Table, num_blocks: int, num_trees: int) -> SplitPoints:
    """Compute each tree's quantile split points from a sample. One block needs only one tree."""
    if (num_blocks := min(num_blocks, len(sample))) <= 1:
        return [np.zeros(0, np.uint64)]
    split_indices = np.arange(1, num_blocks) * len(sample) // num_blocks - 1
    return [
        np.sort(paths)[split_indices]
        for paths in _compute_tree_paths(sample, num_trees)
    ]


def _assign_blocks(cuts: SplitPoints, table: pa.Table) -> Iterator[np.ndarray]:
    return map(np.searchsorted, cuts, _compute_tree_paths(table, len(cuts)))


def _first_collision_tree(
    left_blocks: Iterable[np.ndarray],
    a: np.ndarray,
    right_blocks: Iterable[np.ndarray],
    b: np.ndarray,
) -> np.ndarray:
    """Return the first tree in which each pair shares a block, or the tree count if none does."""
    first_tree = np.zeros(len(a), np.int32)
    pending = np.arange(len(a))
    for blocks_a, blocks_b in zip(left_blocks, right_blocks):
        if not len(pending := pending[blocks_a[a[pending]] != blocks_b[b[pending]]]):
            break
        first_tree[pending] += 1
    return first_tree


def _find_dense_matches(
    left: SparseVectors,
    right: SparseVectors,
    bars: np.ndarray,
    best: int | None,
    tiles: np.ndarray | None = None,
) -> ScoredPairs:
    """Yield pairs that meet the left vector's threshold in ``bars`` and may be in its top ``best``.

    With ``tiles``, this is a self-join of sorted vectors, restricted to pairs in the same tile.
    If ``best`` is also unset, each unordered pair is emitted once.
    """
    right_matrix = np.zeros(
        (max(left.terms.max(), right.terms.max()) + 1, len(right.lengths)), "f4"
    )
    right_matrix[right.terms, right.owners] = right.weights
    candidates = []
    count = 0
    unique_pairs = tiles is not None and not best
    for start in range(0, len(bars), _MATMUL_ROWS):
        stop = min(start + _MATMUL_ROWS, len(bars))
        entries = slice(left.starts[start], left.ends[stop - 1])
        used_terms, columns = np.unique(left.terms[entries], return_inverse=True)
        left_matrix = np.zeros((stop - start, len(used_terms)), "f4")
        left_matrix[left.owners[entries] - start, columns] = left.weights[entries]
        approx_scores = (
            left_matrix @ right_matrix[used_terms, : stop if unique_pairs else None]
        )
        cutoffs = bars[start:stop]
        width = approx_scores.shape[1]
        if tiles is not None and tiles[0] != tiles[-1]:
            approx_scores *= tiles[start:stop, None] == tiles[:width]
        if best and best < width:
            # Maxima over sets of columns approximate the top-k cutoff without a full sort.
            num_sets = min(_SETS_PER_MATCH * best, width)
            set_maxima = (
                approx_scores[:, : width - width % num_sets]
                .reshape(len(approx_scores), -1, num_sets)
                .max(axis=1)
            )
            cutoffs = np.maximum(cutoffs, np.sort(set_maxima)[:, -best])
        cutoffs = (cutoffs - _PREFILTER_TOLERANCE).clip(1e-12).astype("f4")
        a, b = np.divmod(np.flatnonzero(approx_scores >= cutoffs[:, None]), width)
        pairs = np.stack([a + start, b])
        candidates.append(pairs[:, b < a + start] if unique_pairs else pairs)
        count += len(a)
        if count > PAIRS_PER_BATCH or stop == len(bars):
            a, b = np.hstack(candidates)
            cosines = left.compare(a, right, b, left.starts[a])[0]
            is_match = cosines >= bars[a]
            yield a[is_match], b[is_match], cosines[is_match]
            candidates, count = [], 0


def _build_pairs_table(
    left: pa.Table, a: np.ndarray, right: pa.Table, b: np.ndarray, cosines: np.ndarray
) -> pa.Table:
    id_columns = {
        "vector_a": left["vector_id"].take(a),
        "vector_b": right["vector_id"].take(b),
    }
    return pa.table(id_columns | {"similarity": cosines})


def place(
    cuts: SplitPoints, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append a ``tiles`` column with one key per tree, packed as ``tree << 32 | block``."""
    for batch in filter(len, batches):
        tiles = (
            np.column_stack(list(_assign_blocks(cuts, pa.table(batch))))
            | np.arange(len(cuts)) << 32
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(cuts)
        yield batch.append_column(
            "tiles", pa.ListArray.from_arrays(offsets, tiles.ravel())
        )


def match_blocks(
    cuts: SplitPoints,
    threshold: float,
    best: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield matches per ``tile``, or each vector's top ``best``, skipping earlier trees' pairs."""
    for table in rebatch_by_key(batches, "tile", _ROWS_PER_CHUNK):
        vectors = SparseVectors(table)
        tiles = table["tile"].to_numpy()
        earlier_blocks = list(_assign_blocks(cuts[: tiles.max() >> 32], table))
        matches = _find_dense_matches(
            vectors, vectors, np.full(len(table), threshold), best, tiles
        )
        for a, b, cosines in select_top_pairs(
            matches, table["vector_id"].to_numpy(), best
        ):
            is_new = (
                _first_collision_tree(earlier_blocks, a, earlier_blocks, b)
                == tiles[a] >> 32
            )
            yield from _build_pairs_table(
                table, a[is_new], table, b[is_new], cosines[is_new]
            ).to_batches()


def match_probes(
    cuts: SplitPoints,
    probes: pa.Table,
    bars: np.ndarray,
    best: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the probes' exact matches, with their ``copies`` and first colliding ``tree``."""
    for table in (
        rebatch_by_key(batches, "vector_id", _PROBE_CHUNK_ROWS) if len(probes) else ()
    ):
        matches = _find_dense_matches(
            SparseVectors(probes), SparseVectors(table), bars, best
        )
        for a, b, cosines in select_top_pairs(
            matches, table["vector_id"].to_numpy(), best
        ):
            if not len(a):
                continue
            matched_rows, inverse = np.unique(b, return_inverse=True)
            first_tree = _first_collision_tree(
                _assign_blocks(cuts, probes),
                a,
                _assign_blocks(cuts, table.take(matched_rows)),
                inverse,
            )
            pairs = _build_pairs_table(probes, a, table, b, cosines).append_column(
                "tree", [first_tree]
            )
            yield from pairs.append_column(
                "copies", table["copies"].take(b)
            ).to_batches()
