"""Check whether sequences are within a given Levenshtein distance of each other."""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from operator import ne

import numpy as np

from filmloom.scaling.batches import concat_ranges, run_starts

BLOCK_ROWS = 4096


def is_within_edit_distance(
    a: Sequence[Hashable],
    b: Sequence[Hashable],
    max_edits: int,
    block_rows: int = BLOCK_ROWS,
) -> bool:
    """Return whether at most ``max_edits`` insertions, deletions and substitutions turn a into b.

    Uses Myers' bit-vector algorithm (JACM 1999) on one block of distance matrix rows at a time,
    restricted to a band around the diagonal, so memory use stays low for very long sequences.
    """
    length_diff = abs(len(a) - len(b))
    if length_diff > max_edits or length_diff + sum(map(ne, a, b)) <= max_edits:
        return length_diff <= max_edits

    # Horizontal deltas of the last completed row: each cell minus the cell to its left.
    deltas = [1] * len(b)
    for start in range(0, len(a), block_rows):
        block = a[start : start + block_rows]
        match_masks = defaultdict(int)
        for row, token in enumerate(block):
            match_masks[token] |= 1 << row
        last_row = len(block) - 1
        block_mask = (1 << len(block)) - 1
        v_pos, v_neg = block_mask, 0
        for column in range(
            max(start - max_edits, 0), min(start + len(block) + max_edits, len(b))
        ):
            delta = deltas[column]
            matches = match_masks.get(b[column], 0)
            eq_mask = matches | (delta < 0)
            diag_zero = ((eq_mask & v_pos) + v_pos ^ v_pos) | eq_mask | v_neg
            h_pos = v_neg | ~(diag_zero | v_pos)
            h_neg = v_pos & diag_zero
            deltas[column] = (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
            h_pos = h_pos << 1 | (delta > 0)
            h_neg = h_neg << 1 | (delta < 0)
            v_pos = (h_neg | ~(diag_zero | h_pos)) & block_mask
            v_neg = h_pos & diag_zero & block_mask
    return len(a) + sum(deltas) <= max_edits


def pairs_within_edit_distance(
    tokens: np.ndarray, sizes: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Vectorize :func:`is_within_edit_distance` over pairs of non-empty small-integer sequences.

    ``tokens`` concatenates all first sequences followed by all second sequences, and ``sizes`` has
    one row of lengths per side. Nearly all pairs are resolved in bulk, by an upper bound from
    position-wise matches or a lower bound from multiset overlap.
    """
    pair_ids = np.arange(len(max_edits))
    min_len = sizes.min(axis=0)
    max_len = sizes.max(axis=0)
    starts = sizes.cumsum().reshape(sizes.shape) - sizes
    is_match = (
        tokens[concat_ranges(starts[0], min_len)]
        == tokens[concat_ranges(starts[1], min_len)]
    )
    is_within = max_len - np.bincount(pair_ids.repeat(min_len), is_match) <= max_edits

    sort_keys = np.sort(
        np.append(pair_ids << 33, pair_ids << 33 | 1).repeat(sizes.ravel())
        | tokens << 1
    )
    group_starts = run_starts(sort_keys >> 1)
    b_counts = np.add.reduceat(sort_keys & 1, group_starts)
    shared_counts = np.minimum(
        b_counts, np.diff(group_starts, append=len(sort_keys)) - b_counts
    )
    is_candidate = (
        max_len - np.bincount(sort_keys[group_starts] >> 33, shared_counts) <= max_edits
    )
    for pair in np.flatnonzero(is_candidate & ~is_within):
        a, b = (
            tokens[start:][:size].tolist()
            for start, size in zip(starts.T[pair], sizes.T[pair])
        )
        is_within[pair] = is_within_edit_distance(a, b, int(max_edits[pair]))
    return is_within
