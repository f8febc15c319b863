"""Exact cosine similarity join of sparse unit vectors, using recursive prefix filtering.

The *mass* of a vector on a set of terms is the sum of its squared weights on them. Two vectors can
reach a cosine of ``t`` only if the product of their masses on the shared terms is at least
``t**2``. With terms ordered from rare to common, few choices of first shared term leave enough
mass, and a vector is indexed under only those (Bayardo, Ma and Srikant, WWW 2007). An oversized key
is extended by the next shared term, again only where enough mass remains. Keys therefore grow with
the catalog while their posting lists stay short. Spark extends the keys that are too large for one
task, and :mod:`prefix_tree` continues within each task.

Near-duplicates share all their keys, so extending a key does not separate them. Such a key is split
into buckets (strips) by descending mass, and a vector is replicated only to the strips it could
match. Tasks emit only matches, so candidate pairs are never shuffled.

Vector DataFrames have ``vector_id``, ``terms`` and ``weights``, where terms are ranks in a capped
vocabulary. Pair DataFrames have ``vector_a``, ``vector_b`` and ``similarity``.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.base import sum_of_squares
from filmloom.functions.scores import SCORE_TOLERANCE
from filmloom.scaling.joins import lookup
from filmloom.similarity.prefix_tree import Entries, mutual_matches, tree_matches
from filmloom.similarity.tiles import score_tiles
from filmloom.sources.scratch import materialize, materialize_and_count

_NUM_BANDS = 8
# Extending a key also replicates its vectors, so it can only pay off above this replication factor.
_OVERSIZED_REPLICATION_FACTOR = 3
# The counts for this many keys take under 10 MB, small enough to broadcast.
_SMALL_KEY_COUNT = 30_000
_ENTRY_COLUMNS = ["vector_id", "terms", "weights", "key", *Entries._fields[2:]]


def validate_threshold(threshold: float) -> None:
    """Reject a non-positive threshold, which would match films with no terms in common."""
    if not threshold > 0:
        raise ValueError(
            "The threshold must be above 0; at 0 every pair of films would match"
        )


@dataclass(frozen=True)
class CosineJoin:
    """Cosine similarity join at a fixed threshold, between vectors with equal ``scope`` columns.

    ``strip`` is the number of vectors on each side of a tile; it does not affect the result.
    """

    threshold: float
    scope: Sequence[str] = ()
    strip: int = 16_000

    def __post_init__(self):
        validate_threshold(self.threshold)

    def within(self, vectors: DataFrame) -> DataFrame:
        """Return each pair of distinct vectors that meets the threshold, once, in either order."""
        return self.match(self.tiles_within(vectors))

    def nearest(self, vectors: DataFrame, best: int) -> DataFrame:
        """Return a superset of each ``vector_a``'s top ``best`` matches, excluding self-pairs.

        Each pair is scored once for both directions, so this shuffles half as much data as a
        self-join with :meth:`between`.
        """
        return self.match(self.tiles_within(vectors), best, mutual_matches)

    def tiles_within(self, vectors: DataFrame) -> DataFrame:
        """Return the rows that :meth:`within` shuffles: one per vector and tile it belongs to."""
        own_strip = F.col("own")
        other_strip = F.col("other")
        return self._to_strips(
            self._leaves(self._root(vectors, True, True))
        ).withColumns(
            {
                "row": F.least(own_strip, other_strip),
                "column": F.greatest(own_strip, other_strip),
                "is_left": own_strip >= other_strip,
                "is_right": own_strip <= other_strip,
            }
        )

    def between(
        self, left: DataFrame, right: DataFrame, best: int | None = None
    ) -> DataFrame:
        """Return the pairs of left ``vector_a`` and right ``vector_b`` that meet the threshold.

        With ``best``, each tile may emit only that many pairs per left vector, ranked by highest
        similarity and then lowest id. The vector's global top matches are always included.
        """
        entries = self._root(left, True, False).union(self._root(right, False, True))
        tile_coords = {
            "row": _select_by_side("own", "other"),
            "column": _select_by_side("other", "own"),
        }
        return self.match(
            self._to_strips(self._leaves(entries)).withColumns(tile_coords), best
        )

    def match(
        self,
        tiles: DataFrame,
        best: int | None = None,
        match_fn: Callable = tree_matches,
    ) -> DataFrame:
        """Score tiled rows, such as those from :meth:`tiles_within`, and return the matches."""
        entries = tiles.select(*self.scope, *_ENTRY_COLUMNS, "row", "column")
        tile_cols = ["key", "row", "column"]
        return score_tiles(
            entries, tile_cols, self.threshold, best, self.scope, match_fn
        )

    def _root(self, vectors: DataFrame, is_left: bool, is_right: bool) -> DataFrame:
        """Key each vector by its scope's empty prefix. ``tails[k]`` is its mass from index k on."""
        num_terms = F.size("terms")
        suffix_masses = F.transform(
            F.sequence(F.lit(1), num_terms + 2),
            lambda k: sum_of_squares(F.slice("weights", k, num_terms)),
        )
        initial_values = {"place": 0, "held": 0.0, "depth": 0, "skipped": 0}
        initial_values |= {"is_left": is_left, "is_right": is_right}
        return vectors.select(
            *self.scope,
            *_ENTRY_COLUMNS[:3],
            suffix_masses.alias("tails"),
            F.xxhash64(F.lit(0), *self.scope).alias("key"),
            *(F.lit(value).alias(name) for name, value in initial_values.items()),
        )

    def _lengthened(self, entries: DataFrame) -> DataFrame:
        """Extend each entry's key by every next term that leaves enough mass.

        ``band`` is that mass, bucketed on a log scale. The position past the last term means
        that no further term is shared.
        """
        min_mass = (
            max(min(self.threshold, 1) - SCORE_TOLERANCE, SCORE_TOLERANCE**2) ** 2
        )
        position = F.col("at")
        suffix_masses = F.col("tails")
        num_terms = F.size("terms")
        mass = F.col("held") + suffix_masses[position]
        has_term = (position < num_terms).cast("int")
        band = (F.log(mass) * (_NUM_BANDS / math.log(min_mass))).cast("int")
        skipped_term = F.when(
            position > F.col("place"), F.get("terms", "place")
        ).otherwise(F.col("skipped"))
        return (
            entries.drop("lefts", "rights", "copies", "overfull")
            .withColumn("at", F.explode(F.sequence("place", num_terms)))
            .filter(mass >= min_mass)
            .withColumn("parent", F.col("key"))
            .withColumn("band", F.least(band, F.lit(_NUM_BANDS - 1)))
            .withColumns(
                {
                    "key": F.xxhash64("key", F.zeroifnull(F.get("terms", position))),
                    "depth": F.col("depth") + has_term,
                    "place": position + has_term,
                    "held": mass - suffix_masses[position + 1],
                    "skipped": skipped_term,
                }
            )
        )

    def _sizes(self, entries: DataFrame) -> DataFrame:
        """Compute band counts and replicated row count (``copies``) for each key that may match."""
        left_counts = F.col("lefts")
        right_counts = F.col("rights")
        num_pairs = sum(
            (left_counts[n + 1] - left_counts[n]) * 1.0 * right_counts[_NUM_BANDS - n]
            for n in range(_NUM_BANDS)
        )
        key_counts = entries.groupBy("key", "parent").agg(
            _cumulative_band_counts(F.col("is_left")).alias("lefts"),
            _cumulative_band_counts(F.col("is_right")).alias("rights"),
            F.count("*").alias("rows"),
        )
        # In a self-join, every row is on both sides and every pair is counted twice.
        sides_per_row = (left_counts[_NUM_BANDS] + right_counts[_NUM_BANDS]) / F.col(
            "rows"
        )
        return (
            key_counts.filter((F.col("rows") > 1) & (num_pairs > 0))
            .withColumn(
                "copies", F.col("rows") + 2 * num_pairs / sides_per_row / self.strip
            )
            .withColumn(
                "overfull",
                F.col("copies") > _OVERSIZED_REPLICATION_FACTOR * F.col("rows"),
            )
        )

    def _leaves(self, root: DataFrame) -> DataFrame:
        """Extend oversized keys while that reduces shuffled rows, and return the leaf entries."""
        entries, leaves = self._lengthened(root), []
        key_stats = self._sizes(entries)
        while True:
            key_stats, num_keys, num_oversized = materialize_and_count(
                key_stats, F.col("overfull")
            )
            entries_with_counts = _with_key_counts(entries, key_stats, num_keys)
            leaves.append(entries_with_counts.filter("NOT overfull"))
            if not num_oversized:
                return reduce(DataFrame.unionByName, leaves)
            oversized_entries = materialize(entries_with_counts.filter("overfull"))
            entries = self._lengthened(oversized_entries)
            child_stats = materialize(self._sizes(entries))
            split_costs = child_stats.groupBy(F.col("parent").alias("key")).agg(
                F.sum("copies").alias("after")
            )
            leaf_keys = materialize(
                split_costs.join(key_stats, "key")
                .filter("after >= copies")
                .select("key")
            )
            leaves.append(
                lookup(
                    oversized_entries,
                    leaf_keys,
                    ["key"],
                    "left_semi",
                    spread_by=["vector_id"],
                )
            )
            key_stats = child_stats.join(
                leaf_keys.toDF("parent"), "parent", "left_anti"
            )

    def _to_strips(self, entries: DataFrame) -> DataFrame:
        """Assign each entry its ``own`` strip and replicate it to each ``other`` it could match."""
        own_counts = _select_by_side("lefts", "rights")
        band = F.col("band")
        rank = own_counts[band] + F.pmod(
            F.xxhash64("vector_id"), own_counts[band + 1] - own_counts[band]
        )
        other_strips = F.sequence(
            F.lit(0), F.floor((_candidate_count() - 1) / self.strip)
        )
        assigned_entries = entries.withColumn("own", F.floor(rank / self.strip))
        return assigned_entries.withColumn("other", F.explode(other_strips))


def _select_by_side(left_col: str, right_col: str) -> Column:
    return F.when(F.col("is_left"), F.col(left_col)).otherwise(F.col(right_col))


def _cumulative_band_counts(condition: Column) -> Column:
    """Count entries meeting ``condition`` in the n highest-mass bands, for n in 0.._NUM_BANDS."""
    return F.array(
        *(F.count_if(condition & (F.col("band") < n)) for n in range(_NUM_BANDS + 1))
    )


def _candidate_count() -> Column:
    """Return the number of entries on the other side with enough mass to match this entry."""
    return _select_by_side("rights", "lefts")[_NUM_BANDS - F.col("band")]


def _with_key_counts(
    entries: DataFrame, key_stats: DataFrame, num_keys: int
) -> DataFrame:
    """Join per-key counts to the entries, dropping those with no candidate but themselves."""
    key_counts = key_stats.drop("parent")
    if num_keys <= _SMALL_KEY_COUNT:
        joined_df = entries.join(F.broadcast(key_counts), "key")
    else:
        joined_df = lookup(
            entries, key_counts, ["key"], spread_by=["vector_id"], row_count="rows"
        )
    includes_self = (
        F.col("is_left") & F.col("is_right") & (2 * F.col("band") < _NUM_BANDS)
    )
    return joined_df.filter(_candidate_count() > includes_self.cast("int")).drop("rows")
