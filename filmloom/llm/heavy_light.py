"""An exact Jaccard self-join that treats small and large sets differently.

Based on Deng, Tao and Li (SIGMOD 2018). With elements sorted by ascending frequency, similar sets
have overlapping prefixes. A small set enumerates the fixed-size subsets of its prefix, and is only
matched with sets that share a subset. A large set has too many subsets, so it scans the posting
lists of single elements. The size boundary between the two is chosen to minimize estimated cost.

Similar-looking sets are grouped into bounded blocks (strips), and posting lists reference strips
rather than sets. Each set is shuffled once to every strip that may contain a match, and overlaps
are counted there. Candidate pairs are therefore never materialized as rows, and each pair of strips
in a large group is compared in a separate task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filmloom.scaling.batches import concat_ranges
from filmloom.scaling.joins import lookup, salted_join
from filmloom.session import get_shuffle_partitions
from filmloom.sources.scratch import materialize, materialize_result

# Assumed cost of shuffling one signature, relative to scanning one posting list entry.
SIGNATURE_COST = 4
# Candidate size boundaries grow by this factor, which gives about a hundred at most.
_SIZE_STEP = 1.25
# A strip id has a hash in this many low bits, and log2 of its blocking key's element count above.
_ID_BITS = 56
_LINKS_SCHEMA = pa.schema(
    {
        "set_id": pa.int64(),
        "linked_copies": pa.int64(),
        "partners": pa.list_(pa.int64()),
        "similarities": pa.list_(pa.float64()),
    }
)
_VALUES_PER_BATCH = 100_000


class _StripAssignment(NamedTuple):
    """A set assigned to a comparison group (``meeting``), on the build or probe (``guest``) side.

    ``shared`` holds only elements that occur in multiple sets. Build-side sets are compared with
    each other in just one group, flagged by ``at_home``.
    """

    meeting: int
    at_home: bool
    guest: bool
    set_id: int
    size: int
    copies: int
    shared: np.ndarray


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[_StripAssignment]:
    for batch in batches:
        fields = (batch[name].to_pylist() for name in _StripAssignment._fields[:-1])
        yield from map(
            _StripAssignment,
            *fields,
            (cell.values.to_numpy() for cell in batch["shared"]),
        )


class _StripIndex:
    """An inverted index over the sets of one strip.

    Each set is indexed by its symmetric difference from the elements present in most of the sets.
    This preserves pairwise distances and keeps posting lists short for near-duplicates.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        elements, counts = np.unique(np.concatenate(sets), return_counts=True)
        self.core = elements[2 * counts > len(sets)]
        diffs = [np.setxor1d(values, self.core, assume_unique=True) for values in sets]
        lengths = np.array([len(diff) for diff in diffs])
        self.unchanged = np.array([len(values) for values in sets]) - lengths
        entries = np.concatenate(diffs)
        order = np.argsort(entries)
        self.entries = entries[order]
        self.owners = np.repeat(np.arange(len(sets)), lengths)[order]

    def overlaps(self, probe: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``probe`` with each set in the strip."""
        diff = np.setxor1d(probe, self.core, assume_unique=True)
        starts, stops = (
            np.searchsorted(self.entries, diff, side) for side in ("left", "right")
        )
        set_indices = self.owners[concat_ranges(starts, stops - starts)]
        diff_overlaps = np.bincount(set_indices, minlength=len(self.unchanged))
        return (len(probe) - len(diff) + self.unchanged) // 2 + diff_overlaps


def _link_strip(
    assignments: Iterator[_StripAssignment], ratio: tuple[int, int], every_link: bool
) -> Iterator[tuple]:
    """Self-join the build side if ``at_home`` is set, then stream the probe side against it."""
    build_rows, first_probe = [], []
    for row in assignments:
        (first_probe if row.guest else build_rows).append(row)
        if row.guest:
            break
    if not build_rows:
        return
    num, denom = ratio
    index = _StripIndex([build_row.shared for build_row in build_rows])
    ids, sizes, copies = np.array([(r.set_id, r.size, r.copies) for r in build_rows]).T
    labels = np.arange(len(build_rows))
    linked_copies = np.zeros(len(build_rows), np.int64)
    start = 0 if build_rows[0].at_home else len(build_rows)
    for position, row in enumerate(
        chain(build_rows[start:], first_probe, assignments), start
    ):
        overlaps = index.overlaps(row.shared)[:position]
        unions = row.size + sizes[:position] - overlaps
        matches = emitted = np.flatnonzero(overlaps * denom >= unions * num)
        if not len(matches):
            continue
        linked_copies[matches] += row.copies
        if not every_link:
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, [*matched_labels, position])] = matched_labels[0]
            emitted = matches[first_indices]
        yield row.set_id, copies[matches].sum(), ids[emitted], (overlaps / unions)[
            emitted
        ]
    for build_idx in np.flatnonzero(linked_copies):
        yield ids[build_idx], linked_copies[build_idx], [], []


def _link_strips(
    ratio: tuple[int, int], every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, value_count = [], 0
    for _, assignments in groupby(_visits(batches), attrgetter("meeting")):
        for row in _link_strip(assignments, ratio, every_link):
            if value_count > _VALUES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), _LINKS_SCHEMA)
                rows, value_count = [], 0
            rows.append(row)
            value_count += 1 + len(row[-1])
    if rows:
        yield pa.record_batch(list(zip(*rows)), _LINKS_SCHEMA)


@dataclass(frozen=True)
class HeavyLightJoin:
    """An exact self-join that links sets with a Jaccard similarity of at least ``threshold``.

    The other fields affect only the execution plan, never the matches. Sets smaller than
    ``boundary`` enumerate subsets of ``subset_size``; by default the boundary is chosen by estimated
    cost. Each strip holds about ``strip_elements`` elements.
    """

    threshold: float = 0.8
    subset_size: int = 2
    boundary: int | None = None
    strip_elements: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.subset_size < 1:
            raise ValueError(
                "The threshold must lie above 0 and up to 1, and subsets be non-empty"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def least_overlap(self) -> Column:
        """Return the minimum overlap that a set of the given ``size`` needs with any match."""
        num, denom = self._ratio
        return F.expr(f"(size * {num} + {denom - 1}) div {denom}")

    def _ranked(self, sets_df: DataFrame) -> DataFrame:
        """Keep sets with enough shared elements to match, and sort those elements rarest first.

        Any match contains one of the first ``slack + 1`` elements, whose posting lists have a total
        length of ``entries``. ``home`` is the blocking key: the smallest element with a frequency
        near the set's median, which is usually the same across near-duplicates.
        """
        elements_df = sets_df.select("set_id", F.explode("elements").alias("element"))
        counts_df = materialize(
            elements_df.groupBy("element").count().where("count > 1")
        )
        shared_df = salted_join(
            elements_df, counts_df, ["element"], ["set_id"], row_count="count"
        )
        ordered = F.sort_array(F.collect_list(F.struct("count", "element"))).alias(
            "ordered"
        )
        median, slack = F.col("median"), F.col("slack")
        near_median = F.filter(
            "ordered", lambda entry: entry["count"].between(median / 2, median * 2)
        )
        prefix_counts = F.slice(F.col("ordered.count"), 1, slack + 1)
        return (
            shared_df.groupBy("set_id")
            .agg(ordered)
            .join(sets_df.drop("elements"), "set_id")
            .withColumn("slack", (F.size("ordered") - self.least_overlap()).cast("int"))
            .where(slack >= 0)
            .withColumn(
                "median", F.get("ordered", F.shiftright(F.size("ordered"), 1))["count"]
            )
            .withColumns(
                {
                    "shared": F.col("ordered.element"),
                    "home": F.array_min(near_median["element"]),
                    "entries": F.aggregate(
                        prefix_counts, F.lit(0.0), lambda acc, x: acc + x
                    ),
                }
            )
            .drop("ordered", "median")
        )

    def cheapest_boundary(self, ranked_df: DataFrame) -> float:
        """Return the set size from which scanning posting lists is cheaper than enumerating subsets."""
        slack = F.col("slack").cast("double")
        steps = range(1, self.subset_size + 1)
        subset_count = math.prod((slack + step) / step for step in steps)
        size_bucket = F.floor(F.log(_SIZE_STEP, "size"))
        buckets = (
            ranked_df.groupBy(size_bucket)
            .agg(
                F.min("size").alias("smallest"),
                F.max("size").alias("largest"),
                F.sum(SIGNATURE_COST * subset_count).alias("enumerating"),
                F.sum(SIGNATURE_COST * (slack + 1) + F.col("entries")).alias(
                    "scanning"
                ),
            )
            .collect()
        )

        def estimate_cost(boundary: float) -> float:
            # Sets just below the boundary are indexed too, since they can match large sets.
            scan_costs = (
                row.scanning
                for row in buckets
                if row.largest >= boundary * self.threshold
            )
            return sum(scan_costs) + sum(
                row.enumerating for row in buckets if row.smallest < boundary
            )

        return min(
            [*sorted(row.smallest for row in buckets), math.inf], key=estimate_cost
        )

    def _with_strips(self, ranked_df: DataFrame) -> DataFrame:
        """Hash-partition each blocking key's sets into strips, giving larger groups higher ids.

        The sets in a strip share one posting list entry, so ``entries`` is scaled down accordingly.
        """
        totals = F.sum("size").alias("volume"), F.count("*").alias("kin")
        key_stats_df = materialize(ranked_df.groupBy("home").agg(*totals))
        num_strips = F.ceil(F.col("volume") / self.strip_elements)
        strip_hash = F.pmod(
            F.xxhash64("home", F.pmod(F.xxhash64("set_id"), num_strips)), 2**_ID_BITS
        )
        return lookup(
            ranked_df, key_stats_df, ["home"], spread_by=["set_id"], row_count="kin"
        ).withColumns(
            {
                "strip": F.shiftleft(F.floor(F.log2("volume")), _ID_BITS) + strip_hash,
                "entries": F.col("entries")
                * F.least(num_strips / F.col("kin"), F.lit(1.0)),
            }
        )

    def _signatures(self, sets_df: DataFrame, length: int) -> DataFrame:
        """Hash each subset of ``length`` elements that could be the first one shared with a match.

        Any further overlap must come from later elements, which bounds the match's size (``reach``).
        """
        num, denom = self._ratio
        count, last_pos = F.col("count"), F.col("last")
        df = sets_df.where(F.size("shared") >= length).withColumns(
            {
                "count": F.size("shared"),
                "shared": F.slice("shared", 1, F.col("slack") + length),
                "signature": F.lit(length),
                "last": F.lit(-1),
            }
        )
        for step in range(length):
            max_pos = F.least("slack", count - length) + step
            df = df.withColumn("last", F.explode(F.sequence(last_pos + 1, max_pos)))
            df = df.withColumn(
                "signature", F.xxhash64("signature", F.get("shared", last_pos))
            )
        df = df.withColumn("overlap", (count - last_pos + length - 1).cast("bigint"))
        max_match_size = F.expr(f"overlap * {num + denom} div {num} - size").alias(
            "reach"
        )
        return df.select("signature", "set_id", "strip", "size", max_match_size)

    def _meetings(self, sets_df: DataFrame, boundary: float) -> DataFrame:
        """Assign sets to comparison groups, using the higher strip id as the build side (``host``).

        Probe sets from small strips share one group; each full strip gets a separate ``party`` key.
        """
        num, denom = self._ratio
        size = F.col("size")
        # Matches too small to share a full subset are also found through the posting lists.
        is_indexed = (size * denom >= boundary * num) | (
            size * num <= (self.subset_size - 1) * denom
        )
        light_df = self._signatures(sets_df.where(size < boundary), self.subset_size)
        postings_df = materialize(
            light_df.union(self._signatures(sets_df.where(is_indexed), 1))
        )
        index_df = postings_df.groupBy("signature", F.col("strip").alias("other")).agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.count("*").alias("members"),
        )
        return (
            salted_join(postings_df, index_df, ["signature"], spread_by=["set_id"])
            .where(
                "least_size <= reach and size <= most_reach and (other != strip or members > 1)"
            )
            .withColumn("party", self._party(F.least("strip", "other")))
            .select("set_id", F.greatest("strip", "other").alias("host"), "party")
            .distinct()
        )

    def _party(self, strip_id: Column) -> Column:
        is_full = (
            F.shiftright(strip_id, _ID_BITS) >= self.strip_elements.bit_length() - 1
        )
        return F.when(is_full, strip_id).otherwise(0)

    def links(self, sets_df: DataFrame, every_link: bool) -> DataFrame:
        """Self-join a materialized table of ``set_id``, ``size``, ``copies`` and ``elements``.

        ``elements`` must hold distinct longs. A set may have several rows in the result, whose
        ``linked_copies`` sum to the total copies of all its matches. With ``every_link``, each link
        is listed once in ``partners`` and ``similarities``; otherwise only enough links are listed
        to preserve the connected components.
        """
        ranked_df = materialize_result(lambda: self._ranked(sets_df))
        blocked_df = self._with_strips(ranked_df)
        boundary = (
            self.cheapest_boundary(blocked_df)
            if self.boundary is None
            else self.boundary
        )
        assignments_df = blocked_df.join(
            self._meetings(blocked_df, boundary), "set_id"
        ).withColumns(
            {
                "meeting": F.xxhash64("host", "party"),
                "at_home": F.col("party") == self._party(F.col("host")),
                "guest": F.col("host") != F.col("strip"),
            }
        )
        return (
            assignments_df.repartition(
                get_shuffle_partitions(sets_df.sparkSession), "host", "party"
            )
            .sortWithinPartitions("host", "party", "guest")
            .select(*_StripAssignment._fields)
            .mapInArrow(
                partial(_link_strips, self._ratio, every_link),
                from_arrow_schema(_LINKS_SCHEMA),
            )
        )
