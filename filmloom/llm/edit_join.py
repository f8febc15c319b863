"""Candidate generation for an edit similarity join, with no false negatives.

An edit destroys at most two adjacent word bigrams of a line. Prefix filtering indexes each line by
its rarest bigrams, taking enough that the allowed edits cannot destroy them all. Two similar lines
then share one of these keys at nearly the same position (Xiao, Wang and Lin, "Ed-Join", VLDB 2008).
This holds for any global ordering of the keys; ordering by frequency only reduces the number of
candidates.

``tolerance`` is the fraction of the longer line's words that may be edited.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.llm.text_arrays import coalesce_arrays, mix_bits
from filmloom.scaling.batches import concat_ranges, run_starts
from filmloom.scaling.joins import lookup, tiled_join
from filmloom.session import get_shuffle_partitions
from filmloom.sources.scratch import materialize

WORD_SLOTS = 1 << 19
PACKED_POSTINGS_SCHEMA = "bucket long, postings binary"
MASKS_SCHEMA = "node long, n_words long, bits array<long>"
_POSTING_DTYPE = np.dtype(
    [("key", "u4"), ("digest", "i8"), ("n_words", "i4"), ("place", "i4")]
)
# Keys with at most this many postings are compared pairwise during prefiltering.
_SMALL_GROUP_LIMIT = 64
_SWEEP_BUCKETS = 4
_MASK_PARTS = 8


def word_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its index in a count table of size :data:`WORD_SLOTS`."""
    return hashes.view(np.int64) & (WORD_SLOTS - 1)


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Quantize counts on a log scale, capped so that the sum of any two fits in a byte."""
    return np.minimum(4 * np.log2(counts + 1), 127).astype(np.uint8)


def _edits(word_counts: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return ``floor(word_counts * ratio)``, with an epsilon so float error never undercounts."""
    return (word_counts * float(ratio) + 1e-6).astype(np.int64)


def build_postings(
    hashes: np.ndarray,
    sizes: np.ndarray,
    digests: np.ndarray,
    word_freqs: np.ndarray,
    tolerance: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return partition hashes and postings for non-empty lines of concatenated word hashes."""
    ends = np.cumsum(sizes)
    positions = concat_ranges(0, sizes)
    starts = ends - sizes
    line_ids = np.repeat(np.arange(len(sizes)), sizes)
    keys = mix_bits(hashes)
    freqs = word_freqs[word_slots(hashes)]
    max_edits = _edits(sizes, tolerance / (1 - tolerance))
    # At a tolerance of 1/3 or more, edits can destroy every bigram, so fall back to unigram keys.
    use_bigrams = tolerance < Fraction(1, 3)
    if use_bigrams:
        next_hashes = np.roll(hashes, -1)
        next_freqs = np.roll(freqs, -1)
        next_hashes[ends - 1], next_freqs[ends - 1] = 0, word_freqs.max()
        keys = mix_bits(keys + next_hashes)
        freqs = freqs + next_freqs
    required_edits = 1 + (max_edits if use_bigrams else _edits(sizes, tolerance))

    ranks = (
        line_ids << 32
        | freqs.astype(np.int64) << 24
        | keys.view(np.int64) & (2**24 - 1)
    )
    sorted_ranks = np.sort(ranks)
    prefix_lens = np.minimum(required_edits, sizes)
    pending = np.flatnonzero(use_bigrams & (max_edits > 0))
    while len(pending):
        lengths = sizes[pending]
        cutoffs = sorted_ranks[starts[pending] + prefix_lens[pending] - 1]
        selected = concat_ranges(starts[pending], lengths)
        selected = selected.compress(ranks[selected] <= np.repeat(cutoffs, lengths))
        # Destroying a run of adjacent bigrams takes one edit for every two bigrams.
        runs = run_starts(selected + line_ids[selected] - np.arange(len(selected)))
        costs = (np.diff(runs, append=len(selected)) + 1) // 2
        deficit = required_edits[pending] - np.add.reduceat(
            costs, run_starts(line_ids[selected[runs]])
        )
        prefix_lens[pending] = np.minimum(
            prefix_lens[pending] + deficit.clip(0) * 3 // 2, lengths
        )
        pending = pending[(deficit > 0) & (prefix_lens[pending] < lengths)]

    # Skip lines too short to allow any edit, even an insertion: they only match exact duplicates.
    cutoffs = np.where(max_edits > 0, sorted_ranks[starts + prefix_lens - 1], -1)
    selected = np.flatnonzero(ranks <= np.repeat(cutoffs, sizes))
    postings = np.empty(len(selected), _POSTING_DTYPE)
    line_ids = line_ids[selected]
    postings["key"], postings["place"] = (
        keys[selected] >> np.uint64(32),
        positions[selected],
    )
    postings["digest"], postings["n_words"] = digests[line_ids], sizes[line_ids]
    return keys[selected].astype(np.uint32), postings


def build_word_masks(hashes: np.ndarray, line_ids: np.ndarray, num_lines: int) -> dict:
    """Return each line's ``n_words`` and ``bits``, a bitmask in which each word sets one bit."""
    masks = np.zeros((num_lines, 64 * _MASK_PARTS), bool)
    masks[line_ids, word_slots(hashes) % masks.shape[1]] = True
    bits = np.packbits(masks).view(np.int64)
    return {
        "n_words": np.bincount(line_ids, minlength=num_lines),
        "bits": pa.ListArray.from_arrays(np.arange(num_lines + 1) * _MASK_PARTS, bits),
    }


def passes_mask_filter(a: Column, b: Column, tolerance: Fraction) -> Column:
    """Return false only for dissimilar lines: each bit absent from the other mask costs an edit."""
    max_len = F.greatest(a["n_words"], b["n_words"])

    def min_edits(line: Column, other: Column) -> Column:
        missing = (
            line.bits[n].bitwiseAND(F.bitwise_not(other.bits[n]))
            for n in range(_MASK_PARTS)
        )
        return sum(map(F.bit_count, missing), max_len - line["n_words"])

    return (
        F.greatest(min_edits(a, b), min_edits(b, a))
        <= max_len * float(tolerance) + 1e-6
    )


def _pack_postings(
    buckets: int, rows: int, parts: Iterable[tuple]
) -> Iterator[pa.RecordBatch]:
    for partition_hashes, postings in coalesce_arrays(parts, rows):
        sort_keys = np.sort(
            partition_hashes.astype(np.int64) % buckets << 32
            | np.arange(len(partition_hashes))
        )
        starts, postings = run_starts(sort_keys >> 32), postings.take(
            sort_keys & (2**32 - 1)
        )
        # Transpose into byte planes so that the high bytes of small integers compress well.
        planes = postings.view(np.uint8).reshape(-1, _POSTING_DTYPE.itemsize)
        packed = [part.T.tobytes() for part in np.split(planes, starts[1:])]
        yield pa.record_batch({"bucket": sort_keys[starts] >> 32, "postings": packed})


def _unpack_postings(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(_POSTING_DTYPE.itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), _POSTING_DTYPE)


def _filter_matchable_postings(postings: np.ndarray, tolerance: Fraction) -> np.ndarray:
    """Keep postings that may match another line's. The input must hold all postings of its keys."""
    sort_keys = postings["key"].astype(np.int64) << 32 | np.arange(len(postings))
    sort_keys.sort()
    same_key = sort_keys[1:] >> 32 == sort_keys[:-1] >> 32
    postings = postings.take(
        sort_keys[np.r_[same_key, False] | np.r_[False, same_key]] & (2**32 - 1)
    )
    digests, sizes, positions = (
        postings[name].copy() for name in ("digest", "n_words", "place")
    )
    starts = run_starts(postings["key"])
    lengths = np.diff(starts, append=len(postings))
    ends = np.repeat(starts + lengths, lengths)
    keep_mask = np.repeat(lengths > _SMALL_GROUP_LIMIT, lengths)
    a = np.flatnonzero(~keep_mask)
    for offset in range(1, _SMALL_GROUP_LIMIT):
        a = a[a + offset < ends[a]]
        b = a + offset
        shift = positions[a] - positions[b]
        min_edits = abs(shift) + abs(sizes[a] - sizes[b] - shift)
        is_candidate = (
            min_edits <= _edits(np.maximum(sizes[a], sizes[b]), tolerance)
        ) & (digests[a] != digests[b])
        keep_mask[a[is_candidate]] = keep_mask[b[is_candidate]] = True
    return postings[keep_mask]


def _prefilter_buckets(
    limit: int, tolerance: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, packed_rows in groupby(rows, lambda row: row["bucket"]):
        parts = ((_unpack_postings(row["postings"]),) for row in packed_rows)
        for chunk_index, (postings,) in enumerate(coalesce_arrays(parts, limit)):
            # Pass oversized buckets through unfiltered, since matches may be in other chunks.
            if not chunk_index and len(postings) < limit:
                postings = _filter_matchable_postings(postings, tolerance)
            columns = {name: postings[name].copy() for name in _POSTING_DTYPE.names}
            columns["key"] = columns["key"].astype(np.int64) | bucket << 32
            yield pa.record_batch(
                {**columns, "sweep": np.full(len(postings), chunk_index)}
            )


def _find_alignable_pairs(rows: DataFrame, tolerance: Fraction) -> DataFrame:
    """Return distinct node pairs whose postings ``a`` and ``b`` pass the positional filter."""
    a, b = F.col("a"), F.col("b")
    shift = a["place"] - b["place"]
    min_edits = F.abs(shift) + F.abs(a["n_words"] - b["n_words"] - shift)
    max_edits = F.greatest(a["n_words"], b["n_words"]) * float(tolerance) + 1e-6
    candidates = rows.filter((min_edits <= max_edits) & (a["node"] != b["node"]))
    nodes = a["node"], b["node"]
    return candidates.select(
        F.least(*nodes).alias("low"), F.greatest(*nodes).alias("high")
    ).distinct()


def _posting_struct() -> Column:
    return F.struct("n_words", "place", "node")


@dataclass(frozen=True)
class EditJoin:
    """Joins the postings of similar lines. The resulting groups do not depend on ``bucket_rows``.

    Nearly all keys occur in only one line, so postings are shuffled as packed binary values into
    buckets of about ``bucket_rows``, and only those with a possible match are expanded into rows.
    """

    bucket_rows: int = 125_000

    def _buckets(self, total_words: int) -> int:
        return total_words // (2 * self.bucket_rows) + 1

    def packer(self, total_words: int) -> Callable:
        """Return a partition function that packs the output of :func:`build_postings`.

        The batches it yields have the schema :data:`PACKED_POSTINGS_SCHEMA`.
        """
        return partial(_pack_postings, self._buckets(total_words), self.bucket_rows)

    def shared(
        self, packed_postings: DataFrame, total_words: int, tolerance: Fraction
    ) -> DataFrame:
        """Return postings that may have a match. Add each line's ``node`` before pairing them."""
        spark = packed_postings.sparkSession
        buckets = self._buckets(total_words)
        cores = spark.sparkContext.defaultParallelism
        num_partitions = max(
            min(buckets // _SWEEP_BUCKETS, get_shuffle_partitions(spark)), cores
        )
        partitioned = packed_postings.repartition(
            num_partitions, "bucket"
        ).sortWithinPartitions("bucket")
        prefilter = partial(
            _prefilter_buckets, _SWEEP_BUCKETS * self.bucket_rows, tolerance
        )
        schema = "key long, digest long, n_words int, place int, sweep long"
        return partitioned.mapInArrow(prefilter, schema)

    def spanning_pairs(self, postings: DataFrame, tolerance: Fraction) -> DataFrame:
        """Return ``(low, high)`` candidates of adjacent lines per key, at most one per posting."""
        key_window = Window.partitionBy("key", "sweep").orderBy(
            "n_words", "place", "node"
        )
        adjacent_pairs = postings.select(
            _posting_struct().alias("a"),
            F.lag(_posting_struct()).over(key_window).alias("b"),
        )
        return _find_alignable_pairs(adjacent_pairs, tolerance)

    def pairs_across(self, postings: DataFrame, tolerance: Fraction) -> DataFrame:
        """Return all ``(low, high)`` candidates among materialized postings differing in ``label``.

        Postings with a key's most frequent label cannot pair with each other, so they are excluded
        from one side of the join.
        """
        label_stats = (
            postings.groupBy("key", "label")
            .count()
            .groupBy("key")
            .agg(
                F.max_by("label", "count").alias("commonest"),
                F.count("*").alias("labels"),
                F.sum("count").alias("total"),
            )
        )
        multi_label_keys = materialize(label_stats.filter("labels > 1").drop("labels"))
        rows = materialize(
            lookup(
                postings,
                multi_label_keys,
                ["key"],
                spread_by=["node"],
                row_count="total",
            )
        )
        posting = _posting_struct().withField("label", F.col("label"))
        minority_rows = rows.filter("label != commonest").select(
            "key", posting.alias("a")
        )
        joined = tiled_join(
            minority_rows,
            rows.select("key", posting.alias("b")),
            ["key"],
            "a.node",
            "b.node",
        )
        return _find_alignable_pairs(joined.filter("a.label != b.label"), tolerance)
