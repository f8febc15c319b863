"""Approximate similarity index and nearest neighbours that scale linearly with catalog size.

As in an LSH forest (Bawa, Condie and Ganesan, WWW 2005), each tree orders a vector's terms by a
weighted random permutation and sorts the vectors by that sequence. Similar vectors tend to sort
close together, so comparisons are limited to small blocks. The split points between blocks are
fitted on a bounded sample, and every vector is then shuffled once per tree.

A fixed number of probe films is matched exactly against the whole catalog to estimate how many
trees the target recall requires. Films with many duplicates are the most likely probes, and probes
keep their exact results. Every reported similarity is exact, and the output is deterministic.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.scaling.ranking import top_n_per_group
from filmloom.session import estimate_num_partitions
from filmloom.similarity import forest, index
from filmloom.similarity.cosine_join import validate_threshold
from filmloom.similarity.index import FilmVectors
from filmloom.sources.scratch import materialize

NUM_PROBE_FILMS = 500
VECTORS_PER_BLOCK = 2_048
# Use only this fraction of the allowed recall loss, leaving a margin for probe sampling error.
_LOSS_BUDGET_FRACTION = 0.5
# Approximate sample size for fitting split points: vectors per block, and the overall cap.
_SAMPLED_PER_BLOCK, SAMPLE_VECTORS = 32, 150_000
# Candidate forest sizes. If the largest misses the recall target, fall back to the exact join.
_TREE_COUNTS = (8, 10, 12, 16, 24, 32, 48, 64, 96, 128)
_VECTORS_PER_TASK = 250_000
_VECTOR_COLUMNS = ["vector_id", "terms", "weights"]
_TILES_SCHEMA = "tiles array<long>"
_PAIRS_SCHEMA = "vector_a long, vector_b long, similarity double"


def _random_uniform(*seeds: Column | str) -> Column:
    """Return a deterministic pseudo-random number in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 11) + 1) / 2.0**53


def _sample_probes(films: FilmVectors, count: int) -> pa.Table:
    priority = _random_uniform(F.lit("probe"), "vector_id") / F.col("copies")
    return films.vectors.orderBy(priority, "vector_id").limit(count).toArrow()


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    id_cols = "vector_a", "vector_b"
    return pairs.withColumns(
        {"vector_a": F.least(*id_cols), "vector_b": F.greatest(*id_cols)}
    )


def _fit_forest_splits(films: FilmVectors, block: int) -> forest.SplitPoints:
    """Fit split points for the largest forest.

    The sample is only used to balance block sizes; all vectors are still indexed.
    """
    sample_step = max(
        block // _SAMPLED_PER_BLOCK, math.ceil(films.vector_count / SAMPLE_VECTORS), 1
    )
    sample = films.vectors.filter(
        F.pmod(F.xxhash64("vector_id"), F.lit(sample_step)) == 0
    ).select(_VECTOR_COLUMNS)
    num_blocks = math.ceil(films.vector_count / block)
    return forest.fit_split_points(sample.toArrow(), num_blocks, _TREE_COUNTS[-1])


def _score_probes(
    films: FilmVectors,
    probes: pa.Table,
    thresholds: float | list[float],
    splits: forest.SplitPoints = (),
    best: int | None = None,
) -> DataFrame:
    """Score the probes against all vectors map-side, without a shuffle."""
    match_fn = partial(
        forest.match_probes, splits, probes, np.full(len(probes), thresholds), best
    )
    return films.vectors.mapInArrow(match_fn, f"{_PAIRS_SCHEMA}, tree int, copies long")


def _min_trees_for_recall(
    matches: DataFrame, allowed_loss: float, count: int | None = None
) -> int | None:
    """Return the smallest forest size that meets the recall target on the probes, or None.

    If ``count`` is given, at most that many matches are counted per probe.
    """
    match_counts = (
        F.least(
            F.sum(F.when(F.col("tree") < num_trees, F.col("copies")).otherwise(0)),
            F.lit(count),
        )
        for num_trees in (*_TREE_COUNTS, math.inf)
    )
    counts_by_probe = (
        matches.groupBy("vector_a").agg(F.array(*match_counts).alias("met")).collect()
    )
    *found_counts, total = sum(
        (np.array(row.met) for row in counts_by_probe), np.zeros(len(_TREE_COUNTS) + 1)
    )
    required = total * (1 - allowed_loss * _LOSS_BUDGET_FRACTION)
    return next(
        (
            num_trees
            for num_trees, found in zip(_TREE_COUNTS, found_counts)
            if found >= required
        ),
        None,
    )


def _estimate_forest_partitions(films: FilmVectors, splits: forest.SplitPoints) -> int:
    return estimate_num_partitions(
        films.vectors.sparkSession, films.vector_count * len(splits), _VECTORS_PER_TASK
    )


def _find_forest_pairs(
    films: FilmVectors,
    splits: forest.SplitPoints,
    threshold: float,
    best: int | None = None,
) -> DataFrame:
    """Find the matching pairs within all blocks, without duplicates.

    Returns each pair once in either order or, if ``best`` is given, each vector's top matches.
    """
    vectors = films.vectors.select(_VECTOR_COLUMNS)
    return (
        vectors.mapInArrow(
            partial(forest.place, splits), f"{vectors.schema.toDDL()}, {_TILES_SCHEMA}"
        )
        .select(*_VECTOR_COLUMNS, F.explode("tiles").alias("tile"))
        .repartition(_estimate_forest_partitions(films, splits), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(forest.match_blocks, splits, threshold, best), _PAIRS_SCHEMA
        )
    )


def approx_similarity_index(
    films: FilmVectors,
    threshold: float = index.INDEX_THRESHOLD,
    allowed_loss: float = 0.05,
    probes: int = NUM_PROBE_FILMS,
    block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Build a similarity index that may miss up to ``allowed_loss`` of the matching pairs.

    Pairs of films with identical vectors are never missed.
    """
    validate_threshold(threshold)
    splits = _fit_forest_splits(films, block)
    probe_scores = _score_probes(
        films, _sample_probes(films, probes), threshold, splits
    )
    exact_pairs = materialize(probe_scores.filter("vector_a != vector_b"))
    if (num_trees := _min_trees_for_recall(exact_pairs, allowed_loss)) is None:
        return index.similarity_index(films, threshold)
    missed_pairs = (
        _normalize_pair_order(exact_pairs.filter(F.col("tree") >= num_trees))
        .drop("tree", "copies")
        .distinct()
    )
    pairs = materialize(
        _find_forest_pairs(films, splits[:num_trees], threshold).unionByName(
            missed_pairs
        )
    )
    return index.build_index_from_pairs(pairs, films)


def approx_nearest_neighbours(
    films: FilmVectors,
    count: int,
    threshold: float,
    allowed_loss: float = 0.1,
    probes: int = NUM_PROBE_FILMS,
    block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Build neighbour lists that may miss up to ``allowed_loss`` of all films' true neighbours."""
    validate_threshold(threshold)
    top_k = count + 1
    order_by = [-F.col("similarity"), "vector_b"]

    def keep_top_k(pairs: DataFrame) -> DataFrame:
        return top_n_per_group(pairs, ["vector_a"], order_by, top_k, "place").drop(
            "place"
        )

    probe_vectors = _sample_probes(films, probes)
    splits = _fit_forest_splits(films, block)
    exact_pairs = materialize(
        keep_top_k(_score_probes(films, probe_vectors, threshold, best=top_k))
    )
    preceding_count = F.sum("copies").over(
        Window.partitionBy("vector_a").orderBy(*order_by)
    ) - F.col("copies")
    top_pairs = exact_pairs.withColumn("ahead", preceding_count).filter(
        F.col("ahead") < top_k
    )
    min_similarity = dict(top_pairs.groupBy("vector_a").min("similarity").collect())
    probe_thresholds = [
        min_similarity.get(probe_id, threshold)
        for probe_id in probe_vectors["vector_id"].to_pylist()
    ]
    # A film does not count as its own neighbour.
    copies_excluding_self = F.col("copies") - (
        F.col("vector_a") == F.col("vector_b")
    ).cast("int")
    matches = _score_probes(films, probe_vectors, probe_thresholds, splits).withColumn(
        "copies", copies_excluding_self
    )
    if (num_trees := _min_trees_for_recall(matches, allowed_loss, count)) is None:
        return index.find_nearest_neighbours(films, count, threshold)
    candidates = (
        _find_forest_pairs(films, splits[:num_trees], threshold, top_k)
        .join(F.broadcast(exact_pairs.select("vector_a")), "vector_a", "left_anti")
        .unionByName(exact_pairs.drop("tree", "copies"))
        .repartition(_estimate_forest_partitions(films, splits[:num_trees]), "vector_a")
    )
    return index.build_neighbour_lists(keep_top_k(candidates), films, count)
