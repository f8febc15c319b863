"""Minimum-cost paths of a small automaton over many sequences, computed on a shared grammar.

Re-Pair (Larsson and Moffat, DCC 1999) replaces the most frequent pairs of adjacent symbols with new
symbols until each sequence is a single symbol. Every symbol has a *transfer matrix*: the minimum
cost of reading it between each pair of states, and the rank of each such path among those from the
same start state, which breaks ties. A rule's transfer matrix is the min-plus product of those of
its children, so a substring shared by many sequences is solved once. Each rule also stores the
state between its children. These backpointers form a rope, so no path is expanded until the optimal
one is known.

An array of transfer matrices has the axes: symbol, (cost, rank), start state and end state.
"""

import numpy as np

from filmloom.scaling.batches import concat_ranges, run_starts

# Sentinel cost for an infeasible path. The sum of two still fits in 64 bits.
NO_PATH = 2**61


def _find_frequent_pairs(symbols: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
    """Return the start positions of non-overlapping pairs with over half the maximum pair count.

    When two pairs overlap the more frequent one is chosen, as in sequential replacement.
    """
    positions = np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])
    pair_codes = symbols[positions] << 32 | symbols[positions + 1]
    _, pair_ids, counts = np.unique(pair_codes, return_inverse=True, return_counts=True)
    scores = counts * len(counts) + np.random.default_rng(0).permutation(len(counts))
    priority = np.zeros(len(symbols) + 1, np.int64)
    priority[positions + 1] = np.where(2 * counts > counts.max(), scores, 0)[pair_ids]
    current = priority[1:-1]
    local_maxima = np.flatnonzero(
        (current > 0) & (current >= priority[:-2]) & (current >= priority[2:])
    )
    # Adjacent pairs can tie only within a run of one symbol, so select every other pair there.
    run_lengths = np.diff(
        run_starts(local_maxima - np.arange(len(local_maxima))),
        append=len(local_maxima),
    )
    return local_maxima[concat_ranges(0, run_lengths) % 2 == 0]


def _min_plus_product(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transfer matrices for left followed by right, and each path's middle state.

    Paths through different middle states differ in their left half, so its rank breaks ties.
    """
    num_states = left.shape[-1]
    path_costs = left[:, 0, :, :, None] + right[:, 0, None, :, :]
    cost = path_costs.min(axis=2)
    middle = np.where(
        path_costs == cost[:, :, None], left[:, 1, :, :, None], num_states
    ).argmin(axis=2)
    left_rank = np.take_along_axis(left[:, 1], middle, axis=2)
    right_rank = np.take_along_axis(right[:, 1], middle, axis=1)
    rank = (left_rank * num_states + right_rank).argsort().argsort()
    return np.stack([np.minimum(cost, NO_PATH), rank], axis=1), middle


class SolvedGrammar:
    """A Re-Pair grammar of concatenated, non-empty sequences whose symbols index ``terminals``."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, terminals: np.ndarray):
        symbols = symbols.astype(np.int64)
        sequence_ids = np.arange(len(lengths)).repeat(lengths)
        self.transfers, self._levels = terminals, []
        while len(symbols) > len(lengths):
            positions = _find_frequent_pairs(symbols, sequence_ids)
            vocab_size = len(self.transfers)
            pair_codes = symbols[positions] * vocab_size + symbols[positions + 1]
            rules, rule_ids = np.unique(pair_codes, return_inverse=True)
            left, right = np.divmod(rules, vocab_size)
            transfers, backpointers = _min_plus_product(
                self.transfers[left], self.transfers[right]
            )
            self.transfers = np.concatenate([self.transfers, transfers])
            self._levels.append((vocab_size, left, right, backpointers))
            symbols[positions] = vocab_size + rule_ids
            symbols = np.delete(symbols, positions + 1)
            sequence_ids = np.delete(sequence_ids, positions + 1)
        self.roots = symbols

    def unfold(
        self, start_states: np.ndarray, end_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack the states before and after each symbol from each sequence's start and end."""
        symbols, before, after = self.roots, start_states, end_states
        for vocab_size, left, right, backpointers in reversed(self._levels):
            is_rule = symbols >= vocab_size
            rule_ids = symbols[is_rule] - vocab_size
            middle = backpointers[rule_ids, before[is_rule], after[is_rule]]
            left_positions = np.flatnonzero(is_rule) + np.arange(len(rule_ids))
            symbols, before, after = (
                array.repeat(1 + is_rule) for array in (symbols, before, after)
            )
            symbols[left_positions], symbols[left_positions + 1] = (
                left[rule_ids],
                right[rule_ids],
            )
            after[left_positions] = before[left_positions + 1] = middle
        return before, after
