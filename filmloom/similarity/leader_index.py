"""An inverted index of group leaders, which avoids comparing each film with every leader.

A leader is indexed only under terms whose suffix mass (the sum of squared weights from that term
on) is enough to exceed the threshold. Each posting list is sorted by descending suffix mass. Each
term also has an upper bound: its maximum weight in any leader. A film scans a posting list only if
its weights from that term on, times their upper bounds, reach the threshold (MaxScore; Turtle and
Flood, 1995), and stops once the suffix masses rule out a match.

Input tables have ``terms``, ``weights`` and ``scope_key``; films match only leaders in their scope.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from filmloom.scaling.batches import (
    bounded_slices,
    concat_ranges,
    run_starts,
    rebatch_by_key,
)
from filmloom.similarity.tiles import (
    BOUND_TOLERANCE,
    PAIRS_PER_BATCH,
    ScoredPairs,
    SparseVectors,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROBE_BATCH_SIZE = 1_024
# Leaders are selected from blocks of films that double in size, within these limits.
_FIRST_BLOCK, _LARGEST_BLOCK = 128, 1_024


def _posting_list_keys(table: pa.Table, vectors: SparseVectors) -> np.ndarray:
    return table["scope_key"].to_numpy()[vectors.owners] ^ vectors.terms


class LeaderIndex:
    """Inverted index over a non-empty table of leaders. ``scored`` counts the cosines computed."""

    def __init__(self, leaders: pa.Table, threshold: float):
        self.threshold, self.scored = threshold, 0
        self.vectors = SparseVectors(leaders)
        self.needed = threshold**2 - BOUND_TOLERANCE
        self.keys, list_ids = np.unique(
            _posting_list_keys(leaders, self.vectors), return_inverse=True
        )
        self.ceilings = np.zeros(len(self.keys))
        np.maximum.at(self.ceilings, list_ids, self.vectors.weights)
        suffix_masses = self.vectors.sums_onward(self.vectors.weights**2)
        self.rests = np.sqrt((suffix_masses - self.vectors.weights**2).clip(0))
        # A single sort key orders postings by list, then by descending suffix mass.
        sort_keys = 2 * list_ids - suffix_masses
        indexed_entries = np.flatnonzero(suffix_masses >= self.needed)
        self.postings = indexed_entries[np.argsort(sort_keys[indexed_entries])]
        self.places = sort_keys[self.postings]

    def probe(self, films: pa.Table) -> ScoredPairs:
        """Yield leader row indices, film row indices and cosines for pairs above the threshold."""
        for offset in range(0, len(films), _PROBE_BATCH_SIZE):
            for leader_rows, film_rows, cosines in self._probe(
                films.slice(offset, _PROBE_BATCH_SIZE)
            ):
                yield leader_rows, film_rows + offset, cosines

    def _probe(self, films: pa.Table) -> ScoredPairs:
        vectors = SparseVectors(films)
        cutoff = self.threshold - BOUND_TOLERANCE
        keys = _posting_list_keys(films, vectors)
        list_ids = np.searchsorted(self.keys, keys).clip(0, len(self.keys) - 1)
        weights = vectors.weights * (self.keys[list_ids] == keys)
        suffix_masses, upper_bounds = map(
            vectors.sums_onward, (weights**2, weights * self.ceilings[list_ids])
        )
        residual_norms = np.sqrt((suffix_masses - weights**2).clip(0))
        query_entries = np.flatnonzero(
            (weights > 0) & (suffix_masses >= self.needed) & (upper_bounds >= cutoff)
        )
        min_masses = (self.needed / suffix_masses[query_entries]).clip(0)
        starts = np.searchsorted(self.places, 2 * list_ids[query_entries] - 1.5)
        lengths = (
            np.searchsorted(
                self.places, 2 * list_ids[query_entries] - min_masses, "right"
            )
            - starts
        )
        for chunk in bounded_slices(lengths, 4 * PAIRS_PER_BATCH):
            film_entries = query_entries[chunk].repeat(lengths[chunk])
            leader_entries = self.postings[concat_ranges(starts[chunk], lengths[chunk])]
            upper_bounds = (
                weights[film_entries] * self.vectors.weights[leader_entries]
                + residual_norms[film_entries] * self.rests[leader_entries]
            )
            film_entries = film_entries[upper_bounds >= cutoff]
            leader_entries = leader_entries[upper_bounds >= cutoff]
            leader_rows = self.vectors.owners[leader_entries]
            film_rows = vectors.owners[film_entries]
            cosines, prefix_overlap = self.vectors.compare(
                leader_rows, vectors, film_rows, leader_entries
            )
            self.scored += len(cosines)
            # Deduplicate: emit a pair only from the posting list of its rarest shared term.
            is_match = (cosines > self.threshold) & (prefix_overlap == 0)
            yield leader_rows[is_match], film_rows[is_match], cosines[is_match]


def _find_uncovered_films(block: pa.Table, threshold: float) -> pa.Table:
    """Return the films in a small, ordered table that match no earlier leader."""
    adjacency = np.zeros((len(block), len(block)), bool)
    covered = np.zeros(len(block), bool)
    for leader_rows, film_rows, _ in LeaderIndex(block, threshold).probe(block):
        adjacency[leader_rows, film_rows] = leader_rows < film_rows
    for row in np.flatnonzero(adjacency.any(axis=1)):
        if not covered[row]:
            covered |= adjacency[row]
    return block.filter(~covered)


def pick_leaders(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select leaders from films sorted by scope and line. Each scope's size must be bounded."""
    for films in rebatch_by_key(batches, "scope_key", _LARGEST_BLOCK):
        block_size = _FIRST_BLOCK
        while len(films):
            leaders = _find_uncovered_films(films[:block_size], threshold)
            films = films[block_size:]
            yield from leaders.to_batches()
            # Only the first remaining scope can have leaders in this block, so probe just that one.
            scope_ends = np.append(
                run_starts(films["scope_key"].to_numpy())[1:], len(films)
            )
            covered = np.zeros(len(films), bool)
            for _, film_rows, _ in LeaderIndex(leaders, threshold).probe(
                films[: scope_ends[0]]
            ):
                covered[film_rows] = True
            films = films.filter(~covered)
            block_size = min(2 * block_size, _LARGEST_BLOCK)


def find_members(
    leaders: pa.Table, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a row per group membership: the film's non-vector columns, ``leader_line`` and score."""
    index = LeaderIndex(leaders, threshold)
    for films in map(pa.table, batches):
        metadata = films.drop_columns(["terms", "weights"])
        for leader_rows, film_rows, cosines in index.probe(films):
            members = metadata.take(film_rows).append_column(
                "leader_line", leaders["line_no"].take(leader_rows)
            )
            yield from members.append_column("similarity_score", [cosines]).to_batches()


def group_whole_scopes(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select leaders and assign members in one pass. Each scope must be in a single partition."""
    for films in rebatch_by_key(batches, "scope_key", _LARGEST_BLOCK):
        leaders = pa.Table.from_batches(pick_leaders(threshold, films.to_batches()))
        yield from find_members(leaders.combine_chunks(), threshold, films.to_batches())
