"""Batch nearest-neighbour search over the learned film vectors.

Exact search scores every query against every vector, block by block. Indexed search uses an
inverted file (IVF) index: vectors are partitioned into cells around k-means centroids, and each
query searches only its nearest cells (Sivic and Zisserman, ICCV 2003). The number of cells is
estimated by running exact search on a small sample of probe queries and choosing the smallest
number that reaches the target recall.

Input DataFrames have the columns ``line_no``, ``id`` and ``vector``.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.learning.dense_vectors import DECIMALS
from filmloom.scaling.batches import rebatch_by_key
from filmloom.scaling.ranking import top_n_per_group
from filmloom.session import get_shuffle_partitions
from filmloom.similarity.requests import DEFAULT_TOP_N
from filmloom.sources.scratch import materialize, materialize_and_count

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 10_000
TARGET_RECALL = 0.95
PROBE_QUERIES = 300
# Maximum sample size for k-means. The sample has at least sixteen vectors per centroid.
SAMPLE_ROWS = 1 << 17
_SAMPLES_PER_CELL = 16
_MIN_CELL_ROWS = 50
_K_MEANS_ITERATIONS = 8
_SCORES_PER_STEP = 2_000_000


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _find_nearest_in_tiles(
    top_n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top matches within each tile. Tiles must be sorted by ``line_no``."""
    for tile in rebatch_by_key(batches, "tile", 1):
        query_mask = tile["asks"].to_numpy()
        queries = tile.filter(query_mask)
        candidates = tile.filter(~query_mask)
        if not len(queries) or not len(candidates):
            continue
        vectors = _to_matrix(candidates["vector"])
        chunk_size = max(_SCORES_PER_STEP // len(candidates), 1)
        ids = candidates["id"].fill_null(0).to_numpy()
        has_id = candidates["id"].is_valid().to_numpy()
        for start in range(0, len(queries), chunk_size):
            query_chunk = queries.slice(start, chunk_size)
            scores = np.rint(
                _to_matrix(query_chunk["vector"]) @ vectors.T * 10**DECIMALS
            )
            scores[(query_chunk["id"].to_numpy()[:, None] == ids) & has_id] = -np.inf
            sort_keys = np.arange(len(candidates)) - scores * len(candidates)
            top_idx = np.argpartition(sort_keys, min(top_n, len(candidates)) - 1)[
                :, :top_n
            ]
            query_idx = np.arange(len(query_chunk)).repeat(top_idx.shape[1])
            match_idx = top_idx.ravel()
            matches = pa.table(
                {
                    "query_line": query_chunk["line_no"].take(query_idx),
                    "query_id": query_chunk["id"].take(query_idx),
                    "line_no": candidates["line_no"].take(match_idx),
                    "id": candidates["id"].take(match_idx),
                    "similarity": scores[query_idx, match_idx] / 10**DECIMALS,
                }
            )
            yield from matches.filter(
                np.isfinite(scores[query_idx, match_idx])
            ).to_batches()


def _search_cells(df: DataFrame, top_n: int, block_rows: int) -> DataFrame:
    """Return the top matches for each query (rows with ``asks`` set) across its assigned cells.

    Each cell is split into a grid of tiles, one per pair of query block and candidate block.
    """
    is_query, height, width = map(F.col, ("asks", "height", "width"))
    grid_sizes = df.groupBy("cell").agg(
        (F.floor(F.count_if(is_query) / block_rows) + 1).alias("height"),
        (F.floor(F.count_if(~is_query) / block_rows) + 1).alias("width"),
    )
    row_start = F.pmod(F.xxhash64("line_no"), height) * width
    column_tiles = F.sequence(
        F.pmod(F.xxhash64("line_no"), width), height * width - 1, width
    )
    tile_index = F.explode(
        F.when(is_query, F.sequence(row_start, row_start + width - 1)).otherwise(
            column_tiles
        )
    )
    schema = "query_line bigint, query_id bigint, line_no bigint, id bigint, similarity double"
    tile_matches = (
        df.join(F.broadcast(grid_sizes), "cell")
        .withColumn("place", tile_index)
        .select(
            F.xxhash64("cell", "place").alias("tile"), "line_no", "id", "vector", "asks"
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "tile")
        .sortWithinPartitions("tile", "line_no")
        .mapInArrow(partial(_find_nearest_in_tiles, max(top_n, 1)), schema)
    )
    order_by = [-F.col("similarity"), "line_no"]
    top_matches = top_n_per_group(
        tile_matches, ["query_line"], order_by, top_n, "match_rank"
    )
    return top_matches.select(
        "query_line", "query_id", "match_rank", "line_no", "id", "similarity"
    )


def _select_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    key_cols = (F.col(name).cast("bigint") for name in ("line_no", "id"))
    is_valid_query = F.coalesce(is_query & F.col("id").isNotNull(), F.lit(False))
    return vectors.dropna(subset="vector").select(
        *key_cols, "vector", is_valid_query.alias("asks")
    )


def _search_brute_force(
    queries: DataFrame, candidates: DataFrame, top_n: int, block_rows: int
) -> DataFrame:
    combined = queries.union(candidates.withColumn("asks", F.lit(False)))
    # All vectors have the same dimension, so this assigns them to a single cell.
    return _search_cells(
        combined.withColumn("cell", F.size("vector")), top_n, block_rows
    )


def exact_search(
    vectors: DataFrame,
    is_query: Column,
    top_n: int = DEFAULT_TOP_N,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the exact nearest neighbours of each row that satisfies ``is_query``.

    Rows with the query's own ``id`` are excluded, and ties are broken by ``line_no``.
    """
    valid_df = materialize(_select_valid_vectors(vectors, is_query))
    return _search_brute_force(valid_df.filter("asks"), valid_df, top_n, block_rows)


def _find_nearest_cells(points: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, in no particular order."""
    chunks = np.array_split(points, len(points) * len(centres) // _SCORES_PER_STEP + 1)
    if k == 1:
        return np.concatenate(
            [(chunk @ centres.T).argmax(axis=1, keepdims=True) for chunk in chunks]
        )
    partial_orders = (np.argpartition(-chunk @ centres.T, k - 1) for chunk in chunks)
    return np.concatenate([order[:, :k].copy() for order in partial_orders])


def _sample_deterministically(
    df: DataFrame, total_rows: int, sample_size: int
) -> DataFrame:
    """Return a reproducible, hash-based sample of up to ``sample_size`` rows.

    Filtering before the sort means each task emits only its own share of the sample.
    """
    hash_bucket = F.pmod(F.xxhash64("line_no"), F.lit(total_rows))
    return (
        df.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "line_no")
        .limit(sample_size)
    )


def _fit_centroids(df: DataFrame, total_rows: int, sample_rows: int) -> np.ndarray:
    num_cells = min(
        math.isqrt(total_rows) * 2,
        total_rows // _MIN_CELL_ROWS,
        sample_rows // _SAMPLES_PER_CELL,
    )
    sample = _sample_deterministically(
        df, total_rows, min(4 * _SAMPLES_PER_CELL * max(num_cells, 1), sample_rows)
    )
    points = _to_matrix(sample.toArrow()["vector"])
    centres = points[: max(num_cells, 1)]
    for _ in range(_K_MEANS_ITERATIONS):
        sums = centres * 1e-9
        np.add.at(sums, _find_nearest_cells(points, centres, 1)[:, 0], points)
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(
            min=np.finfo(float).tiny
        )
    return centres


def _estimate_cells_to_probe(
    matches: DataFrame, vectors: DataFrame, centres: np.ndarray, recall: float
) -> int:
    """Estimate how many cells a query must search to reach ``recall`` on the exact ``matches``."""
    for join_key, vector_col in (("query_line", "asked"), ("line_no", "found")):
        matches = (
            vectors.select("line_no", "vector")
            .toDF(join_key, vector_col)
            .join(F.broadcast(matches), join_key)
        )
    if not len(pairs := matches.select("asked", "found").toArrow()):
        return 1
    cell_scores = _to_matrix(pairs["asked"]) @ centres.T
    match_cell_scores = np.take_along_axis(
        cell_scores, _find_nearest_cells(_to_matrix(pairs["found"]), centres, 1), axis=1
    )
    return int(
        np.quantile(
            (cell_scores >= match_cell_scores).sum(axis=1), recall, method="higher"
        )
    )


def _assign_cells(
    centres: np.ndarray, visits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each row to its nearest cell, and copy each query to its ``visits`` nearest cells."""
    for batch in map(pa.table, batches):
        for rows, num_cells, is_query in (
            (batch, 1, False),
            (batch.filter(batch["asks"]), visits, True),
        ):
            for start in range(0, len(rows), chunk_size := BLOCK_ROWS // num_cells + 1):
                chunk = rows.slice(start, chunk_size).drop_columns("asks")
                cells = _find_nearest_cells(
                    _to_matrix(chunk["vector"]), centres, num_cells
                ).ravel()
                replicated = chunk.take(np.arange(len(chunk)).repeat(num_cells))
                replicated = replicated.append_column(
                    "asks", [np.full(len(cells), is_query)]
                )
                yield from replicated.append_column("cell", [cells]).to_batches()


def indexed_search(
    vectors: DataFrame,
    is_query: Column,
    top_n: int = DEFAULT_TOP_N,
    recall: float = TARGET_RECALL,
    probes: int = PROBE_QUERIES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return approximate nearest neighbours, targeting ``recall`` against :func:`exact_search`.

    Similarity scores are exact. Every row is indexed and every query is searched.
    """
    valid_df, total_rows, num_queries = materialize_and_count(
        _select_valid_vectors(vectors, is_query), F.col("asks")
    )
    exact_matches = _search_brute_force(
        _sample_deterministically(valid_df.filter("asks"), num_queries or 1, probes),
        valid_df,
        top_n,
        BLOCK_ROWS,
    )
    if num_queries <= probes:
        return exact_matches
    centres = _fit_centroids(valid_df, total_rows, sample_rows)
    assign_cells = partial(
        _assign_cells,
        centres,
        _estimate_cells_to_probe(exact_matches, valid_df, centres, recall),
    )
    assigned_df = materialize(
        valid_df.mapInArrow(assign_cells, f"{valid_df.schema.toDDL()}, cell bigint")
    )
    return _search_cells(assigned_df, top_n, BLOCK_ROWS)
