"""SimHash signatures and Hamming-distance similarity joins based on pigeonhole blocking.

A signature consists of four independently seeded 64-bit SimHashes, each split into eight one-byte
blocks. Two hashes within Hamming distance 7 must share a block (Manku, Jain and Das Sarma,
WWW 2007), and most within twice that distance do. Signatures are *near* if they share a block under
every seed and differ in at most ``radius`` bits, with at most a third of that under any one seed.

Each row is assigned to one bucket per block of its first seed. Oversized buckets are split by the
blocks of the next seed: in Spark while they are too large for a task, and then within the task. The
pairs found do not depend on the split depth. Spark's buckets are processed in *waves* that each
replicate a row eight times, so the shuffle size of any one job stays linear in the table size.

The joins expect a materialised DataFrame with a unique 64-bit ``node`` and a binary ``signature``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from filmloom.llm.text_arrays import to_flat_bytes, coalesce_arrays, mix_bits
from filmloom.scaling.batches import concat_ranges, run_starts, rebatch_by_key
from filmloom.scaling.graphs import EDGES_PER_BATCH, merge_trees
from filmloom.scaling.joins import lookup
from filmloom.sources.scratch import materialize, materialize_and_count

SEEDS = 4
BLOCKS = 8
MAX_WEIGHT = 4
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
# Up to this bucket size, an all-pairs comparison is cheaper than splitting again.
_SCANNED_ROWS = 128
_ROWS_PER_STEP = 40_000
_ROWS_PER_PACKING = 150_000
_PAIRS_PER_STEP = 100_000
_TEXTS_PER_STEP = 2_000
# When sizing strips, this many bytes of text count as one additional row.
_BYTES_PER_ROW = 16
# Approximate shuffle budget per job: copies of the texts or size-weighted rows, whichever is larger.
_COPIES_PER_JOB, _ROWS_PER_JOB = 2, 32_000_000

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]
# Takes an array of texts and returns a similarity predicate over pairs of row indices.
VerifierFactory = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def rehash_with_seed(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Rehash feature hashes so that results for different seeds are independent."""
    mixed = mix_bits(hashes + np.uint64(seed))
    return mixed ^ mixed >> np.uint64(32)


def compute_signatures(
    hashes: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Take a weighted majority vote per bit over each consecutive, non-empty run of feature hashes.

    Eight bits are counted at once in the bytes of one integer, in chunks too short to overflow.
    """
    starts = np.cumsum(sizes) - sizes
    chunk_size = 255 // MAX_WEIGHT
    chunk_counts = -(-sizes // chunk_size)
    chunk_starts = np.repeat(starts, chunk_counts) + chunk_size * concat_ranges(
        0, chunk_counts
    )
    weights = np.minimum(weights, MAX_WEIGHT).astype(np.uint64)
    bit_counts = np.empty((len(chunk_starts), SEEDS * 8), np.uint64)
    votes = np.empty_like(hashes)
    for seed in range(SEEDS):
        bits = rehash_with_seed(hashes, seed)
        for bit in range(8):
            np.bitwise_and(bits, _LOW_BIT_OF_EACH_BYTE, out=votes)
            votes *= weights
            bit_counts[:, 8 * seed + bit] = np.add.reduceat(votes, chunk_starts)
            bits >>= np.uint64(1)
    bit_counts = bit_counts.view(np.uint8)
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    totals = bit_counts[first_chunks].astype(np.uint32)
    for chunk in range(1, chunk_counts.max(initial=1)):
        totals[chunk_counts > chunk] += bit_counts[
            first_chunks[chunk_counts > chunk] + chunk
        ]
    thresholds = (np.add.reduceat(weights, starts) // 2).astype(np.uint32)
    return _to_binary_array(
        np.packbits(totals > thresholds[:, None]),
        SEEDS * BLOCKS * np.arange(len(sizes) + 1),
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _run_ends(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the exclusive end index of its run of equal values."""
    starts = run_starts(values)
    lengths = np.diff(starts, append=len(values))
    return np.repeat(starts + lengths, lengths)


@dataclass(frozen=True)
class _NearPairSearch:
    """Finds near pairs of rows with different labels. The caller may merge labels between steps."""

    hashes: np.ndarray
    labels: np.ndarray
    radius: int

    def in_buckets(
        self, rows: np.ndarray, lengths: np.ndarray, seed: int, parent_path=()
    ) -> PairBatches:
        """Yield near pairs within consecutive buckets, splitting each by every block of this seed."""
        parent_keys = np.arange(len(lengths)).repeat(lengths) << 8
        blocks = self.hashes.view(np.uint8)
        for block in range(BLOCKS * seed, BLOCKS * (seed + 1)):
            entries = np.sort((parent_keys | blocks[rows, block]) << 32 | rows)
            members = entries & (2**32 - 1)
            starts = run_starts(entries >> 32)
            sizes = np.diff(starts, append=len(members))
            labels = self.labels[members]
            has_mixed_labels = np.minimum.reduceat(
                labels, starts
            ) < np.maximum.reduceat(labels, starts)
            order = np.flatnonzero(has_mixed_labels)[
                np.argsort(-sizes[has_mixed_labels])
            ]
            members = members[concat_ranges(starts[order], sizes[order])]
            sizes = sizes[order]
            hot_sizes = sizes[sizes > _SCANNED_ROWS]
            path = (*parent_path, block)
            hot_rows, small_bucket_rows = np.split(members, [hot_sizes.sum()])
            yield from self._scan(small_bucket_rows, sizes[len(hot_sizes) :], path)
            if len(hot_rows) and seed + 1 < SEEDS:
                yield from self.in_buckets(hot_rows, hot_sizes, seed + 1, path)
            elif len(hot_rows):
                yield from self._sweep(
                    hot_rows, np.arange(len(hot_sizes)).repeat(hot_sizes), path
                )

    def _near(self, a: np.ndarray, b: np.ndarray, path: tuple[int, ...]) -> PairBatches:
        """Yield the near candidate pairs whose first matching blocks are those in ``path``."""
        labels_differ = self.labels[a] != self.labels[b]
        a, b = a[labels_differ], b[labels_differ]
        diff_bits = self.hashes.take(a, axis=0) ^ self.hashes.take(b, axis=0)
        distances = np.bitwise_count(diff_bits)
        within_radius = np.flatnonzero(sum(distances.T.astype(np.int32)) <= self.radius)
        block_matches = diff_bits[within_radius].view(np.uint8) == 0
        is_match = (
            (block_matches.view(np.uint64) > 0)
            & (distances[within_radius] <= self.radius // 3)
        ).all(axis=1)
        for block in path:
            is_match &= ~block_matches[:, block - block % BLOCKS : block].any(axis=1)
        matches = within_radius[is_match]
        if len(matches):
            yield a[matches], b[matches]

    def _scan(
        self, rows: np.ndarray, sizes: np.ndarray, path: tuple[int, ...]
    ) -> PairBatches:
        """Compare all pairs in small buckets, sorted largest first, prefiltering on the last seed."""
        last_hashes = self.hashes[rows, -1]
        ends = sizes.cumsum()
        candidates = []
        count = 0
        offsets = np.arange(1, sizes.max(initial=1))
        for offset, end in zip(
            offsets.tolist(), ends[np.searchsorted(-sizes, -offsets) - 1].tolist()
        ):
            distances = np.bitwise_count(
                last_hashes[: end - offset] ^ last_hashes[offset:end]
            )
            matches = np.flatnonzero(distances <= self.radius // 3)
            candidates.append((matches, matches + offset))
            count += len(matches)
            if count > _PAIRS_PER_STEP or offset == len(offsets):
                yield from self._near(*rows[np.hstack(candidates)], path)
                candidates, count = [], 0

    def _sweep(
        self, rows: np.ndarray, buckets: np.ndarray, path: tuple[int, ...]
    ) -> PairBatches:
        """Compare rows in bounded batches for buckets that have no remaining seed to split on.

        The sweep restarts, skipping same-label pairs, whenever that at least halves the remaining
        comparisons. This avoids an all-pairs comparison within dense clusters.
        """
        cursors = np.arange(len(rows)) + 1
        ends = _run_ends(buckets)
        while remaining := (ends - cursors).sum():
            if remaining > _PAIRS_PER_STEP:
                rows_by_label = rows[np.lexsort((self.labels[rows], buckets))]
                label_ends = np.minimum(_run_ends(self.labels[rows_by_label]), ends)
                if 2 * (ends - label_ends).sum() < remaining:
                    rows, cursors = rows_by_label, label_ends
                    continue
            max_pairs_per_row = max(
                _PAIRS_PER_STEP // np.count_nonzero(ends - cursors), 1
            )
            pair_counts = np.minimum(ends - cursors, max_pairs_per_row)
            yield from self._near(
                np.repeat(rows, pair_counts),
                rows[concat_ranges(cursors, pair_counts)],
                path,
            )
            cursors = cursors + pair_counts


def _unpack_signatures(signatures: pa.Array) -> np.ndarray:
    return to_flat_bytes(signatures)[0].view(np.uint64).reshape(-1, SEEDS)


def _pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each tile's rows into a binary value, since Spark's cost is dominated by row count."""

    def to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        nodes = batch["node"].to_numpy().view(np.uint64)
        return batch["tile"].to_numpy(), np.column_stack(
            [nodes, _unpack_signatures(batch["signature"])]
        )

    for tiles, rows in coalesce_arrays(map(to_arrays, batches), _ROWS_PER_PACKING):
        order = np.argsort(tiles)
        starts = run_starts(tiles[order])
        packed = _to_binary_array(
            rows.take(order, axis=0), np.append(starts, len(rows)) * rows[0].nbytes
        )
        yield pa.record_batch({"tile": tiles[order[starts]], "parcel": packed})


def _unpack_tiles(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = to_flat_bytes(batch["parcel"])
    rows = data.view(np.int64).reshape(-1, 1 + SEEDS)
    return pa.record_batch(
        {
            "tile": batch["tile"].to_numpy().repeat(np.diff(offsets) // rows[0].nbytes),
            "node": rows[:, 0].copy(),
            "signature": _to_binary_array(
                rows[:, 1:].copy(), SEEDS * BLOCKS * np.arange(len(rows) + 1)
            ),
        }
    )


def _build_spanning_forest(
    tiles: pa.Table, depth: int, radius: int, judge: VerifierFactory | None
) -> pa.RecordBatch:
    """Return a spanning forest of the near pairs in each tile.

    If ``judge`` is given, connect labels instead of rows, using only pairs with similar texts.
    """
    nodes = tiles["node"].to_numpy()
    row_indices = np.arange(len(tiles))
    labels = row_indices.copy()
    edges = [np.zeros((2, 0), np.int64)]
    if judge:
        _, first_indices, label_ids = np.unique(
            tiles["label"], return_index=True, return_inverse=True
        )
        labels = first_indices[label_ids]
        is_similar = judge(tiles["text"].combine_chunks())
    search = _NearPairSearch(
        _unpack_signatures(tiles["signature"].combine_chunks()), labels, radius
    )
    lengths = np.diff(run_starts(tiles["tile"].to_numpy()), append=len(tiles))
    for pairs in map(np.stack, search.in_buckets(row_indices, lengths, depth)):
        pairs = pairs[:, is_similar(*pairs)] if judge else pairs
        edges.append(pairs[:, merge_trees(labels, *pairs)])
    return pa.record_batch(
        list(np.sort(nodes[np.hstack(edges)], axis=0)), ["low", "high"]
    )


def _emit_spanning_edges(
    depth: int, radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(map(_unpack_tiles, batches), "tile", _ROWS_PER_STEP):
        yield _build_spanning_forest(tiles, depth, radius, None)


def _emit_verified_edges(
    depth: int, radius: int, judge: VerifierFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile", _TEXTS_PER_STEP):
        yield _build_spanning_forest(tiles, depth, radius, judge)


def _map_tiles(df: DataFrame, func: Callable) -> DataFrame:
    partitioned_df = df.repartition("tile").sortWithinPartitions("tile")
    return partitioned_df.mapInArrow(func, "low long, high long").filter("low < high")


def _drop_redundant_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop duplicate and cycle-forming edges, as each bucket spans a cluster independently."""
    for edges in rebatch_by_key(batches, "high", EDGES_PER_BATCH):
        nodes, endpoints = np.unique(np.stack(edges.columns), return_inverse=True)
        yield from edges.take(
            merge_trees(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ).to_batches()


def _assign_bucket_waves(nodes: DataFrame, strip: int) -> tuple[list[DataFrame], int]:
    """Return one DataFrame per wave, with a row per node and ``bucket``, and the seed count used."""
    depth, avg_bucket_size = 1, nodes.count() / 256
    while 2 * avg_bucket_size > strip and depth + 1 < SEEDS:
        depth, avg_bucket_size = depth + 1, avg_bucket_size / 256
    *prefix_blocks, last_blocks = (
        range(BLOCKS * seed + 1, BLOCKS * (seed + 1) + 1) for seed in range(depth)
    )
    exploded_df = nodes.withColumn("block", F.explode(F.lit(list(last_blocks))))

    def assign_buckets(path: tuple[int, ...]) -> DataFrame:
        bucket = F.lit(0)
        for block in (*map(F.lit, path), F.col("block")):
            bucket = F.xxhash64(bucket, block, F.substr("signature", block, F.lit(1)))
        return exploded_df.withColumn("bucket", bucket).drop("block")

    return [assign_buckets(path) for path in product(*prefix_blocks)], depth


@dataclass(frozen=True)
class HammingJoin:
    """Similarity join on 256-bit signatures within a Hamming distance of ``radius``.

    Buckets larger than ``strip_rows`` are salted into sub-buckets (*strips*), and a task holds at
    most two of a bucket's strips at a time. Rows with text are far more expensive to compare, so
    their strips are also capped at ``text_rows``.
    """

    radius: int = 56
    strip_rows: int = 1_000_000
    text_rows: int = 100_000

    def __post_init__(self) -> None:
        if not 0 <= self.radius < SEEDS * BLOCKS * 4:
            raise ValueError("The radius must be less than half of a signature's bits")

    def spanning_pairs(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return a sparse set of near pairs ``(low, high)`` that preserves connected components.

        The second DataFrame lists the nodes in buckets that were split into strips. Cross-strip
        pairs are not compared here; :meth:`bridges` handles them once most share a label.
        """
        waves, depth = _assign_bucket_waves(
            nodes.select("node", "signature"), self.strip_rows
        )
        wave_results = zip(*(self._span_wave(wave, depth) for wave in waves))
        edges, hot_nodes = (reduce(DataFrame.union, dfs) for dfs in wave_results)
        sorted_edges = edges.repartition("high").sortWithinPartitions("high")
        return (
            materialize(sorted_edges.mapInArrow(_drop_redundant_edges, edges.schema)),
            hot_nodes,
        )

    def _span_wave(self, df: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
        strip_counts = df.groupBy("bucket").agg(
            F.ceil(F.count("*") / self.strip_rows).alias("strips")
        )
        hot_buckets, n_hot_buckets = materialize_and_count(
            strip_counts.filter("strips > 1")
        )
        tile = F.col("bucket")
        hot_nodes = df.select("node").limit(0)
        if n_hot_buckets:
            df = lookup(df, hot_buckets, ["bucket"], "left", spread_by=["node"])
            tile = F.xxhash64("bucket", F.pmod(F.xxhash64("node", "bucket"), "strips"))
            hot_nodes = materialize(df.filter("strips > 1").select("node").distinct())
        df = df.select(tile.alias("tile"), "signature", "node")
        packed_df = df.mapInArrow(_pack_tiles, "tile long, parcel binary")
        # A retried task may pick different pairs, so materialise before a shuffle can mix attempts.
        return (
            materialize(
                _map_tiles(packed_df, partial(_emit_spanning_edges, depth, self.radius))
            ),
            hot_nodes,
        )

    def bridges(self, nodes: DataFrame, judge: VerifierFactory) -> DataFrame:
        """Return enough near pairs ``(low, high)`` with similar ``text`` to link all linkable labels.

        Texts are verified in the task that matches their signatures, so the many rejected pairs are
        never emitted. A bucket's most frequent label gets dedicated strips, which do not need to be
        compared with each other.
        """
        strip = min(self.strip_rows, self.text_rows)
        waves, depth = _assign_bucket_waves(
            nodes.select("node", "signature", "label", "text"), strip
        )
        wave_edges = (self._bridge_wave(wave, depth, strip, judge) for wave in waves)
        return reduce(DataFrame.union, wave_edges)

    def _bridge_wave(
        self, df: DataFrame, depth: int, strip: int, judge: VerifierFactory
    ) -> DataFrame:
        total_weight = F.sum("count")
        max_weight = F.max("count")
        weight = F.sum(1 + F.floor(F.octet_length("text") / _BYTES_PER_ROW)).alias(
            "count"
        )
        bucket_stats = (
            df.groupBy("bucket", "label")
            .agg(weight)
            .groupBy("bucket")
            .agg(
                total_weight.alias("total"),
                F.max_by("label", "count").alias("commonest"),
                F.ceil(max_weight / strip).alias("major"),
                F.ceil((total_weight - max_weight) / strip).alias("minor"),
            )
        )
        is_hot = F.col("total") > strip
        observation = Observation()
        replication = F.when(is_hot, F.col("minor") + 1).otherwise(1)
        shuffle_budget = F.greatest(
            F.sum("total") * _COPIES_PER_JOB / BLOCKS, F.lit(_ROWS_PER_JOB)
        )
        required_jobs = F.ceil(
            F.zeroifnull(F.sum(replication * F.col("total"))) / shuffle_budget
        ).alias("jobs")
        hot_buckets = materialize(
            bucket_stats.observe(observation, required_jobs).filter(is_hot)
        )
        n_jobs = max(observation.get["jobs"], 1)
        df = lookup(
            df, hot_buckets, ["bucket"], "left", spread_by=["node"], row_count="total"
        )

        major = F.col("major")
        minor = F.col("minor")
        salt = F.xxhash64("node")
        is_top_label = F.col("label") == F.col("commonest")
        strip_id = F.when(is_top_label, minor + F.pmod(salt, major)).otherwise(
            F.pmod(salt, minor)
        )
        n_paired_strips = F.coalesce(
            F.when(is_top_label, minor), minor + major, F.lit(1)
        )
        df = df.filter(n_paired_strips > 0)
        df = df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_paired_strips - 1))
        )
        tile = F.xxhash64(
            "bucket", F.least(strip_id, "other"), F.greatest(strip_id, "other")
        ).alias("tile")
        df = df.select(tile, "signature", "node", "label", "text")
        shards = (
            df.filter(F.pmod("tile", F.lit(n_jobs)) == job) for job in range(n_jobs)
        )
        emit_edges = partial(_emit_verified_edges, depth, self.radius, judge)
        return reduce(
            DataFrame.union,
            (materialize(_map_tiles(shard, emit_edges)) for shard in shards),
        )
