"""The lower levels of the cosine join's prefix tree, built by each task for its own tiles.

A *node* represents the first few terms that two vectors share. An *entry* is a vector at a node:
``held`` is its mass (sum of squared weights) on those terms and ``place`` is the offset of its next
term. ``held`` plus the suffix mass from that offset is an upper bound on the mass it can share with
any vector that it is first paired with at this node.

A node with many candidate pairs is split on the next shared term, unless that would increase the
candidate count. A small increase is allowed near the root, since deeper levels may prune more; this
margin halves at each level.

Two vectors that both skipped the same term on the path to a node have already been paired under
that term, so they are not paired again. This matters because terms often co-occur, as the parts of
a name do.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from filmloom.scaling.batches import bounded_slices, concat_ranges, run_starts
from filmloom.similarity.tiles import (
    BOUND_TOLERANCE,
    PAIRS_PER_BATCH,
    ScoredPairs,
    SparseVectors,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node with at most this many candidate pairs per entry is not worth splitting.
_LEAF_PAIRS = 2
_PRUNING_MARGIN = 1.0
_ENTRIES_PER_CHUNK = 500_000
# To bound memory, a node is not split if that would produce more entries than this.
_MAX_ENTRIES = 2_000_000
# Masses are quantized to this many bits for sorting, rounded so that no match is lost.
_MASS_BITS = 20


class Entries(NamedTuple):
    """Parallel arrays with one element per entry. ``depth`` is the number of terms in its node.

    ``skipped`` is one of the vector's earlier terms that is not in the node, or 0 if there is none.
    """

    node: np.ndarray
    vector: np.ndarray
    place: np.ndarray
    held: np.ndarray
    depth: np.ndarray
    skipped: np.ndarray
    is_left: np.ndarray
    is_right: np.ndarray

    def at(self, index: np.ndarray) -> "Entries":
        return Entries(*(column[index] for column in self))


class _TreeLevel(NamedTuple):
    """Entries sorted by node, with each node's right-side entries first, by descending mass.

    A left entry's candidates are therefore the first ``reach`` entries of its node. ``rival`` is
    the maximum mass among the entries that an entry could be paired with.
    """

    entries: Entries
    reach: np.ndarray
    rival: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def per_node(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.sizes[nodes])


class PrefixTree:
    """Prefix tree rooted at tiles whose rows have the ``Entries`` fields from ``place`` onward."""

    def __init__(self, tiles: pa.Table, vectors: SparseVectors, threshold: float):
        self.vectors = vectors
        self.needed = threshold**2 - BOUND_TOLERANCE
        # Append a sentinel so that the offset just past the last vector is a valid index.
        self.terms = np.append(vectors.terms, 0)
        self.squares = np.append(vectors.weights**2, 0)
        self.tails = np.append(vectors.sums_onward(self.squares[:-1]), 0)
        self.branches = int(self.terms.max()) + 1
        offsets, *other_fields = (
            tiles[name].to_numpy() for name in Entries._fields[2:]
        )
        nodes = np.unique(tiles["tile"], return_inverse=True)[1]
        self.roots = Entries(
            nodes, np.arange(len(tiles)), vectors.starts + offsets, *other_fields
        )

    def rest(self, entries: Entries) -> np.ndarray:
        """Return each entry's suffix mass, from ``place`` onward."""
        return self.tails[entries.place] * (
            entries.place < self.vectors.ends[entries.vector]
        )

    def _parted(self, entries: Entries) -> Entries:
        """Split each node in two so entries sharing its most common skipped term are not paired."""
        keys = entries.node * self.branches + entries.skipped
        keys, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        priority = (counts - 1) * (keys % self.branches > 0) * len(keys) + np.arange(
            len(keys)
        )
        max_priority = np.maximum.reduceat(priority, run_starts(keys // self.branches))
        is_most_common = np.zeros(len(keys), bool)
        is_most_common[max_priority[max_priority >= len(keys)] % max(len(keys), 1)] = (
            True
        )
        has_common_skip = is_most_common[inverse]
        is_left = entries.is_left
        is_right = entries.is_right
        side_masks = (is_left, is_right & ~has_common_skip), (
            is_left & ~is_right & ~has_common_skip,
            is_right & has_common_skip,
        )
        left_mask, right_mask = np.hstack(side_masks)
        subnode, entry_indices = np.divmod(
            selected := np.flatnonzero(left_mask | right_mask), max(len(inverse), 1)
        )
        split_entries = entries._replace(skipped=entries.skipped * ~has_common_skip).at(
            entry_indices
        )
        side_masks = {"is_left": left_mask[selected], "is_right": right_mask[selected]}
        return split_entries._replace(
            node=2 * split_entries.node + subnode, **side_masks
        )

    def _level(self, entries: Entries) -> _TreeLevel:
        def quantize_descending(mass: np.ndarray) -> np.ndarray:
            return ((1 - mass.clip(0, 1)) * 2**_MASS_BITS).astype(np.int64)

        entries = self._parted(entries)
        mass, is_right = entries.held + self.rest(entries), entries.is_right
        keys = entries.node << _MASS_BITS + 2 | np.where(
            is_right, quantize_descending(mass), 2 << _MASS_BITS
        )
        order = np.argsort(keys)
        entries, mass, keys = entries.at(order), mass[order], keys[order]
        is_left, is_right = entries.is_left, entries.is_right
        starts = run_starts(entries.node)
        sizes = np.diff(starts, append=len(keys))
        cutoff_keys = entries.node << _MASS_BITS + 2 | quantize_descending(
            self.needed / mass
        )
        stops = np.minimum(
            np.searchsorted(keys, cutoff_keys, "right"), np.arange(len(keys))
        )
        max_masses = (
            np.maximum.reduceat(mass * side_mask, starts)
            for side_mask in (is_right, is_left)
        )
        max_right, max_left = (node_max.repeat(sizes) for node_max in max_masses)
        max_partner_mass = np.maximum(max_right * is_left, max_left * is_right)
        return _TreeLevel(
            entries,
            (stops - starts.repeat(sizes)) * is_left,
            max_partner_mass,
            starts,
            sizes,
        )

    def _children(self, level: _TreeLevel, nodes: np.ndarray) -> _TreeLevel:
        """Expand the nodes' entries by each next term, or none, pruning those with too little mass."""
        members = level.members(nodes)
        parents = level.entries.at(members)
        parents = parents._replace(
            node=np.arange(len(nodes)).repeat(level.sizes[nodes])
        )
        fanout = self.vectors.ends[parents.vector] - parents.place + 1
        parent_indices = np.arange(len(members)).repeat(fanout)
        offsets = concat_ranges(parents.place, fanout)
        has_term = offsets < self.vectors.ends[parents.vector[parent_indices]]
        mass = parents.held[parent_indices] + self.tails[offsets] * has_term
        viable = np.flatnonzero(
            mass * level.rival[members[parent_indices]] >= max(self.needed, 1e-30)
        )
        expanded = parents.at(parent_indices[viable])
        offsets = offsets[viable]
        has_term = has_term[viable]
        children = expanded._replace(
            node=expanded.node * self.branches + self.terms[offsets] * has_term,
            place=offsets + has_term,
            held=expanded.held + self.squares[offsets] * has_term,
            depth=expanded.depth + has_term,
            skipped=np.where(
                offsets > expanded.place, self.terms[expanded.place], expanded.skipped
            ),
        )
        return self._level(children)

    def candidates(self) -> Iterator[tuple[Entries, Entries]]:
        """Yield the left and right entries of leaf-level pairs that pass the mass bound."""
        root_level = self._level(self.roots)
        stack = [(root_level, np.ones(len(root_level.starts), bool), _PRUNING_MARGIN)]
        while stack:
            level, is_leaf, margin = stack.pop()
            entries = level.entries
            pair_counts = level.per_node(level.reach)
            fanout = level.per_node(
                self.vectors.ends[entries.vector] - entries.place + 1
            )
            splittable = (
                is_leaf
                & (pair_counts > _LEAF_PAIRS * level.sizes)
                & (fanout <= _MAX_ENTRIES)
            )
            splittable = np.flatnonzero(splittable & (fanout > level.sizes))
            for chunk in bounded_slices(fanout[splittable], _ENTRIES_PER_CHUNK):
                nodes = splittable[chunk]
                child_level = self._children(level, nodes)
                parents = child_level.entries.node // (2 * self.branches)
                child_pair_counts = np.bincount(parents, child_level.reach, len(nodes))
                should_split = child_pair_counts <= (1 + margin) * pair_counts[nodes]
                is_leaf[nodes[should_split]] = False
                if should_split.any() and len(parents):
                    stack.append(
                        (
                            child_level,
                            should_split[parents[child_level.starts]],
                            margin / 2,
                        )
                    )
            members = level.members(is_leaf)
            node_starts = level.starts.repeat(level.sizes)[members]
            candidate_counts = level.reach[members]
            for chunk in bounded_slices(candidate_counts, PAIRS_PER_BATCH):
                left = members[chunk].repeat(candidate_counts[chunk])
                right = concat_ranges(node_starts[chunk], candidate_counts[chunk])
                yield entries.at(left), entries.at(right)


def tree_matches(
    tiles: pa.Table, vectors: SparseVectors, threshold: float
) -> ScoredPairs:
    """Score the tree's candidates, emitting each pair only at the node of its first shared terms."""
    tree = PrefixTree(tiles, vectors, threshold)
    for left, right in tree.candidates():
        upper_bounds = np.sqrt(left.held * right.held) + np.sqrt(
            tree.rest(left) * tree.rest(right)
        )
        viable = np.flatnonzero(upper_bounds >= threshold - BOUND_TOLERANCE)
        left, b = left.at(viable), right.vector[viable]
        cosines, prefix_overlap = vectors.compare(left.vector, vectors, b, left.place)
        is_canonical = prefix_overlap == left.depth
        yield left.vector[is_canonical], b[is_canonical], cosines[is_canonical]


def mutual_matches(
    tiles: pa.Table, vectors: SparseVectors, threshold: float
) -> ScoredPairs:
    """Yield each pair from :func:`tree_matches` in both directions."""
    for a, b, cosines in tree_matches(tiles, vectors, threshold):
        yield a, b, cosines
        yield b, a, cosines
