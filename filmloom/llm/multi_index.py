"""An inverted multi-index for exact inner-product search (Babenko and Lempitsky, CVPR 2012).

Each vector is split into two subvectors with one codebook each, and is assigned to the cell of its
two nearest codewords. Every subvector lies within its codeword's radius, so a query's score on a
subvector is at most its score on the codeword plus its own norm times the radius. A search visits
cells by descending sum of both bounds, and stops once no remaining cell can change the result.

Cells are concatenated and split into shards, so a dense cell can span several shards. A probe first
searches its own shard. Those hits narrow its score windows, and it is then routed only to shards
with a cell whose bound reaches a window. Duplicate vectors tie on every score and ties are broken by
lower id, so only the first few duplicates of a vector need to be searched.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.llm.text_arrays import to_flat_bytes
from filmloom.scaling.batches import concat_ranges, run_starts
from filmloom.scaling.joins import lookup
from filmloom.scaling.ranking import first_per_group, top_n_per_group
from filmloom.sources.scratch import materialize, materialize_and_count

# Exclusive upper bound on the absolute value of any score.
SCORE_LIMIT = 2**62
_MAX_CODEWORDS = 256
_K_MEANS_ITERATIONS = 10
# Duplicate vectors are only pruned if some cell exceeds this multiple of the target cell size.
_DENSE_CELL_THRESHOLD = 8
# Scores are computed in blocks of up to this many probes by this many rows.
_BLOCK_SIZE = 1_024
_HITS_PER_MERGE = 200_000
# Relative margin added to bounds, large enough to cover floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
_PROBE_COLUMNS = ["vec_id", "label", "codes", "lows", "highs"]
_SEARCH_RESULT_SCHEMA = (
    "vec_id long, label long, codes binary, shard long, highs array<long>, lows array<long>, "
    "hits array<struct<window: long, score: long, match_id: long>>"
)


@dataclass(frozen=True)
class IndexConfig:
    """Training and sharding settings for an index. They do not affect search results.

    The codebooks are fitted on at most ``sample_rows`` vectors, with enough codewords for cells of
    about ``cell_rows``. A task holds about ``shard_values`` components and ``task_probes`` probes.
    """

    sample_rows: int = 8_192
    cell_rows: int = 256
    shard_values: int = 4 << 20
    task_probes: int = 16_384


def _to_padded_matrix(lists: pa.Array, width: int, fill_value: int = 0) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padded to ``width`` with ``fill_value``."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(len(lists)).repeat(lengths), concat_ranges(0, lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _find_nearest_codewords(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return ((codewords**2).sum(axis=1) - 2 * points @ codewords.T).argmin(axis=1)


def _fit_k_means(points: np.ndarray, count: int) -> np.ndarray:
    codewords = points[np.arange(count) % len(points)]
    for _ in range(_K_MEANS_ITERATIONS):
        membership = np.eye(count)[_find_nearest_codewords(points, codewords)].T
        cluster_sizes = membership.sum(axis=1, keepdims=True)
        codewords = np.where(
            cluster_sizes > 0,
            membership @ points / np.maximum(cluster_sizes, 1),
            codewords,
        )
    return codewords


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors.astype(np.float64), 2, axis=1)


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int, int]]:
    """Yield ``(first[i] + second[j], i, j)`` for all index pairs, in descending order of the sum."""
    rows = np.argsort(-first)
    columns = np.argsort(-second)
    neg_first = (-first[rows]).tolist()
    neg_second = (-second[columns]).tolist()
    rows = rows.tolist()
    columns = columns.tolist()
    heap = [(neg_first[0] + neg_second[0], 0, 0)]
    while heap:
        neg_sum, i, j = heapq.heappop(heap)
        yield -neg_sum, rows[i], columns[j]
        if j == 0 and i + 1 < len(neg_first):
            heapq.heappush(heap, (neg_first[i + 1] + neg_second[0], i + 1, 0))
        if j + 1 < len(neg_second):
            heapq.heappush(heap, (neg_first[i] + neg_second[j + 1], i, j + 1))


@dataclass(frozen=True)
class Codebooks:
    """The ``codewords`` of both subspaces, for vector components of magnitude up to ``largest``."""

    codewords: np.ndarray
    largest: int

    @property
    def size(self) -> int:
        return self.codewords.shape[1]

    @property
    def width(self) -> int:
        return 2 * self.codewords.shape[2]

    @property
    def _stored_type(self) -> np.dtype:
        return np.min_scalar_type(-self.largest - 1)

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield rows with their packed ``codes``, assigned ``cell`` and distances to its codewords."""
        for batch in batches:
            vectors = _to_padded_matrix(batch["vector"], self.width)
            codeword_ids, distances = [], {}
            for name, subvectors, codewords in zip(
                ("first", "second"), _split_subvectors(vectors), self.codewords
            ):
                codeword_ids.append(_find_nearest_codewords(subvectors, codewords))
                distances[name] = np.linalg.norm(
                    subvectors - codewords[codeword_ids[-1]], axis=1
                )
            codes = pa.array(
                [row.tobytes() for row in vectors.astype(self._stored_type)]
            )
            passthrough = {name: batch[name] for name in ("vec_id", "label")}
            cells = codeword_ids[0] * self.size + codeword_ids[1]
            yield pa.record_batch(
                {**passthrough, "codes": codes, "cell": cells, **distances}
            )

    def vectors(self, codes: pa.Array) -> np.ndarray:
        """Decode packed vectors to the fastest dtype that keeps all scores exact."""
        vectors = np.frombuffer(to_flat_bytes(codes)[0].tobytes(), self._stored_type)
        fits_double = self.width * self.largest**2 < 2**53
        return vectors.reshape(-1, self.width).astype(
            np.float64 if fits_double else np.int64
        )

    def bounds(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds, indexed by subspace, query and codeword."""
        subvectors = np.stack(_split_subvectors(queries))
        padded_radii = radii + _BOUND_TOLERANCE * (
            radii + np.linalg.norm(self.codewords, axis=2)
        )
        margins = (
            np.linalg.norm(subvectors, axis=2)[:, :, None] * padded_radii[:, None, :]
        )
        codeword_scores = subvectors @ self.codewords.transpose(0, 2, 1)
        return codeword_scores - margins, codeword_scores + margins


class _WindowTopK:
    """Running top-k hits per probe and window. A full window's lower bound rises to its k-th score."""

    def __init__(self, probes: pa.RecordBatch, count: int):
        self.count = count
        self.width = probes["lows"].value_lengths().to_numpy().max(initial=1)
        self.lows = _to_padded_matrix(probes["lows"], self.width, SCORE_LIMIT)
        self.highs = _to_padded_matrix(probes["highs"], self.width, -SCORE_LIMIT)
        self.lows[self.lows > self.highs] = SCORE_LIMIT
        self.last_ids = np.full(self.lows.shape, np.iinfo(np.int64).max)
        # Each hit is one column: window index (flattened across all probes), score and id.
        self.hits = np.zeros((3, 0), np.int64)
        self._offered = []
        self._waiting = 0

    def meet(
        self, probes: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return whether each window of the given probes overlaps the range ``[lower, upper]``."""
        return (upper[:, None] >= self.lows[probes]) & (
            lower[:, None] <= self.highs[probes]
        )

    def offer(self, probes: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Buffer scored rows for each window in which they could enter the top k."""
        passes_tiebreak = (scores[:, None] > self.lows[probes]) | (
            ids[:, None] <= self.last_ids[probes]
        )
        hit_idx, window_idx = np.nonzero(
            self.meet(probes, scores, scores) & passes_tiebreak
        )
        self._offered.append(
            np.stack(
                [
                    probes[hit_idx] * self.width + window_idx,
                    scores[hit_idx],
                    ids[hit_idx],
                ]
            )
        )
        self._waiting += len(hit_idx)
        if self._waiting > _HITS_PER_MERGE:
            self.merge()

    def merge(self) -> None:
        """Merge buffered hits, keeping each window's top k by descending score, then ascending id."""
        windows, scores, ids = hits = np.hstack([self.hits, *self._offered])
        windows, scores, ids = hits = hits[:, np.lexsort((ids, -scores, windows))]
        rank = np.arange(len(windows)) - np.searchsorted(windows, windows)
        is_kth = rank == self.count - 1
        self.lows.flat[windows[is_kth]], self.last_ids.flat[windows[is_kth]] = (
            scores[is_kth],
            ids[is_kth],
        )
        self.hits, self._offered, self._waiting = hits[:, rank < self.count], [], 0

    def columns(self) -> dict[str, pa.Array]:
        """Return each probe's tightened ``lows`` and its ``hits`` as Arrow columns."""
        probe_idx, window_idx = np.divmod(self.hits[0], self.width)
        hits = pa.StructArray.from_arrays(
            [window_idx, *self.hits[1:]], ["window", "score", "match_id"]
        )
        offsets = np.searchsorted(probe_idx, np.arange(len(self.lows) + 1))
        return {
            "lows": pa.array(list(self.lows)),
            "hits": pa.ListArray.from_arrays(offsets, hits),
        }


class Shard:
    """A partition of the indexed rows, sorted by cell. ``scored`` counts the pairs scored so far."""

    def __init__(self, rows: pa.Table, books: Codebooks):
        rows = rows.sort_by(
            [("cell", "ascending"), ("vec_id", "ascending")]
        ).combine_chunks()
        self.ids, self.labels, self.cells = map(
            np.array, rows.select(["vec_id", "label", "cell"])
        )
        self.books = books
        self.vectors = books.vectors(rows["codes"].chunk(0))
        self.scored = 0
        # Shard-local radii give tighter bounds than those of the whole index.
        self.radii, codeword_ids = np.zeros((2, books.size)), np.divmod(
            self.cells, books.size
        )
        for radii, subspace_ids, name in zip(
            self.radii, codeword_ids, ("first", "second")
        ):
            np.maximum.at(radii, subspace_ids, rows[name].to_numpy())
        self.words = [np.unique(subspace_ids) for subspace_ids in codeword_ids]

    def search(
        self, probes: pa.RecordBatch, count: int, same_label: bool
    ) -> _WindowTopK:
        """Find each window's top hits. Probes advance in strides so a cell is scored for many at once."""
        top_k = _WindowTopK(probes, count)
        queries = self.books.vectors(probes["codes"])
        ids = probes["vec_id"].to_numpy()
        labels = probes["label"].to_numpy()
        for cell_probes, cell in self._visits(queries, top_k):
            start, stop = np.searchsorted(self.cells, [cell, cell + 1])
            for block_start in range(start, stop, _BLOCK_SIZE):
                block = slice(block_start, min(block_start + _BLOCK_SIZE, stop))
                scores = queries[cell_probes] @ self.vectors[block].T
                is_candidate = scores >= top_k.lows[cell_probes].min(
                    axis=1, keepdims=True
                )
                is_candidate &= (
                    labels[cell_probes, None] == self.labels[block]
                ) == same_label
                i, j = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
                not_self = ids[cell_probes[i]] != self.ids[block_start + j]
                i, j = i[not_self], j[not_self]
                top_k.offer(
                    cell_probes[i],
                    scores[i, j].astype(np.int64),
                    self.ids[block_start + j],
                )
                self.scored += scores.size
        return top_k

    def _visits(
        self, queries: np.ndarray, top_k: _WindowTopK
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (probe indices, cell) pairs until no remaining cell can change any probe's top k."""
        lower, upper = self.books.bounds(queries, self.radii)
        cell_iterators = list(
            map(multi_sequence, upper[0][:, self.words[0]], upper[1][:, self.words[1]])
        )
        active_probes, stride = range(len(queries)), 1
        while active_probes:
            visits = []
            min_scores = top_k.lows.min(axis=1).tolist()
            for probe in active_probes:
                for bound, i, j in islice(cell_iterators[probe], stride):
                    if bound < min_scores[probe]:
                        break
                    visits += probe, i, j
            probes, i, j = np.array(visits, np.int64).reshape(-1, 3).T
            active_probes = np.flatnonzero(np.bincount(probes) == stride).tolist()
            i, j, stride = (
                self.words[0][i],
                self.words[1][j],
                min(2 * stride, _BLOCK_SIZE // 4),
            )
            cell_bounds = (
                bounds[0, probes, i] + bounds[1, probes, j] for bounds in (lower, upper)
            )
            overlapping = np.flatnonzero(top_k.meet(probes, *cell_bounds).any(axis=1))
            cells = i * self.books.size + j
            overlapping = overlapping[np.argsort(cells[overlapping])]
            starts = run_starts(cells[overlapping])
            yield from zip(
                np.split(probes[overlapping], starts[1:]), cells[overlapping[starts]]
            )
            top_k.merge()


def _search_shard(
    books: Codebooks, count: int, same_label: bool, rows: pa.Table, probes: pa.Table
) -> pa.Table:
    if not len(rows) or not len(probes):
        return pa.table({})
    shard, results = Shard(rows, books), []
    for block in probes.combine_chunks().to_batches(_BLOCK_SIZE):
        passthrough = {
            name: block[name] for name in ("vec_id", "label", "codes", "shard", "highs")
        }
        results.append(
            pa.table(passthrough | shard.search(block, count, same_label).columns())
        )
    return pa.concat_tables(results)


def _route_probes(
    books: Codebooks,
    radii: np.ndarray,
    holdings: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replicate each probe to every other shard with a cell whose upper bound reaches a window."""
    shards, (first, second) = holdings[0], np.divmod(holdings[1], books.size)
    starts = run_starts(shards)
    step = _BLOCK_SIZE**2 // (len(shards) + 1) + 1
    for probes in (
        batch[n : n + step] for batch in batches for n in range(0, len(batch), step)
    ):
        _, upper = books.bounds(books.vectors(probes["codes"]), radii)
        shard_bounds = np.maximum.reduceat(
            upper[0][:, first] + upper[1][:, second], starts, axis=1
        )
        may_match = shard_bounds >= _WindowTopK(probes, 1).lows.min(
            axis=1, keepdims=True
        )
        probe_idx, shard_idx = np.nonzero(
            may_match & (shards[starts] != probes["shard"].to_numpy()[:, None])
        )
        yield probes.select(_PROBE_COLUMNS).take(probe_idx).append_column(
            "shard", shards[starts][shard_idx]
        )


def _summarize_cells(rows: DataFrame) -> list[np.ndarray]:
    """Return the non-empty cells, their row counts and their maximum distance to each codeword."""
    summary = rows.groupBy("cell").agg(F.count("*"), F.max("first"), F.max("second"))
    return [np.array(column) for column in summary.toArrow().sort_by("cell").columns]


@dataclass(frozen=True)
class MultiIndex:
    """Materialized ``rows`` with their cell and shard, plus a summary of at most 256 by 256 cells.

    ``contenders`` is ``rows`` without the duplicate vectors that no search can return.
    """

    rows: DataFrame
    contenders: DataFrame
    books: Codebooks
    radii: np.ndarray
    # Shard-to-cell mapping, with one column per (shard, cell) pair.
    holdings: np.ndarray
    layout: IndexConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, depth: int, config: IndexConfig = IndexConfig()
    ) -> "MultiIndex":
        """Build an index from rows of non-null ``vec_id``, ``label`` and integer ``vector``.

        A search may request up to ``depth`` rows per window. Shorter vectors are zero-padded. Rows
        with the same id are deduplicated, keeping the first by label and vector. Raises
        ``ValueError`` if components are so large that a score might overflow 63 bits.
        """
        spark = vectors.sparkSession
        extremes = (F.array_max("vector"), -F.array_min("vector"))
        num_rows, num_ids, width, max_magnitude = vectors.agg(
            F.count("*"),
            F.count_distinct("vec_id"),
            F.greatest(F.max(F.size("vector")), F.lit(2)),
            F.zeroifnull(F.max(F.greatest(*extremes))),
        ).first()
        width += width % 2
        if width * max_magnitude**2 >= SCORE_LIMIT:
            raise ValueError(
                f"Scores of vectors with a component of {max_magnitude} may overflow"
            )
        if num_rows > num_ids:
            vectors = materialize(
                first_per_group(vectors, ["vec_id"], ["label", "vector"])
            )

        sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(max(num_ids, 1)))
        sample = vectors.filter(sample_key < 2 * config.sample_rows).orderBy(
            sample_key, "vec_id"
        )
        sample = sample.select("vector").limit(config.sample_rows).toArrow()["vector"]
        points = (
            _to_padded_matrix(sample.combine_chunks(), width)
            if len(sample)
            else np.zeros((1, width))
        )
        num_codewords = min(
            max(math.isqrt(num_ids // config.cell_rows), 2), _MAX_CODEWORDS
        )
        books = Codebooks(
            np.stack(
                [
                    _fit_k_means(half, num_codewords)
                    for half in _split_subvectors(points)
                ]
            ),
            max_magnitude,
        )

        keyed = vectors.select("vec_id", F.xxhash64("label").alias("label"), "vector")
        schema = "vec_id long, label long, codes binary, cell long, first double, second double"
        rows = candidates = materialize(keyed.mapInArrow(books.assign, schema))
        cells, sizes, *distances = _summarize_cells(rows)
        if sizes.max(initial=0) > _DENSE_CELL_THRESHOLD * config.cell_rows:
            # Keep depth + 1 duplicates, since a probe never matches itself.
            pruned = top_n_per_group(
                rows, ["codes", "label"], ["vec_id"], depth + 1, "copy"
            )
            candidates = materialize(pruned.drop("copy"))
            cells, sizes, *distances = _summarize_cells(candidates)
        radii = np.zeros((2, num_codewords))
        for subspace_radii, codeword_ids, max_distances in zip(
            radii, np.divmod(cells, num_codewords), distances
        ):
            np.maximum.at(subspace_radii, codeword_ids, max_distances)

        rows_per_task = max(
            num_ids // spark.sparkContext.defaultParallelism + 1, config.cell_rows
        )
        shard_rows = min(rows_per_task, config.shard_values // width + 1)
        starts = sizes.cumsum() - sizes
        shards_per_cell = (starts + sizes - 1) // shard_rows - starts // shard_rows + 1
        holdings = np.stack(
            [
                concat_ranges(starts // shard_rows, shards_per_cell),
                cells.repeat(shards_per_cell),
            ]
        )
        cell_ranges = spark.createDataFrame(
            pa.table({"cell": cells, "start": starts, "size": sizes})
        )
        shard = F.expr(
            f"zeroifnull((start + pmod(xxhash64(vec_id), size)) div {shard_rows}) shard"
        )
        with_ranges = (
            df.join(F.broadcast(cell_ranges), "cell", "left")
            for df in (rows, candidates)
        )
        rows, candidates = (df.select(*rows.columns, shard) for df in with_ranges)
        return cls(rows, candidates, books, radii, holdings, config)

    def search(self, probes: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top ``count`` matches in each window of each probe, excluding the probe itself.

        Matches have the probe's label if ``same_label`` is true, and a different label otherwise.
        Probes are a subset of :attr:`rows` with ``lows`` and ``highs`` arrays that define inclusive
        score windows. The result has ``vec_id``, ``window``, ``score``, ``match_id`` and ``rank``.
        """
        probes, num_probes = materialize_and_count(
            probes.select(*_PROBE_COLUMNS, "shard")
        )
        search_shards = partial(
            self._visit, count, same_label, num_probes > self.layout.task_probes
        )
        local_results = materialize(search_shards(probes))
        route = partial(_route_probes, self.books, self.radii, self.holdings)
        remote_results = search_shards(
            local_results.drop("hits").mapInArrow(route, probes.schema)
        )
        hits = local_results.union(remote_results).select("vec_id", F.inline("hits"))
        order_by = [-F.col("score"), "match_id"]
        return top_n_per_group(hits, ["vec_id", "window"], order_by, count, "rank")

    def _visit(
        self, count: int, same_label: bool, use_salting: bool, probes: DataFrame
    ) -> DataFrame:
        """Cogroup probes with their shards and search. Salting replicates a hot shard once per salt."""
        rows, group_keys, books = self.contenders, ["shard"], self.books
        if use_salting:
            probes, num_salts = materialize(probes), F.ceil(
                F.count("*") / self.layout.task_probes
            )
            salt_counts = materialize(
                probes.groupBy("shard").agg(num_salts.alias("parties"))
            )
            rows = lookup(rows, salt_counts, group_keys, spread_by=["vec_id"])
            rows = rows.withColumn(
                "party", F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
            )
            probes = lookup(probes, salt_counts, group_keys, spread_by=["vec_id"])
            probes = probes.withColumn(
                "party", F.pmod(F.xxhash64("shard", "vec_id"), "parties")
            )
            rows, probes, group_keys = (
                rows.drop("parties"),
                probes.drop("parties"),
                ["shard", "party"],
            )

        def search_group(rows: pa.Table, probes: pa.Table) -> pa.Table:
            return _search_shard(books, count, same_label, rows, probes)

        return (
            rows.groupBy(group_keys)
            .cogroup(probes.groupBy(group_keys))
            .applyInArrow(search_group, _SEARCH_RESULT_SCHEMA)
        )
