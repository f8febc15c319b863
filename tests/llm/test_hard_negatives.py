import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmloom.llm.hard_negatives import (
    TripletConfig,
    mine_hard_negatives,
    quantize_embeddings,
)
from filmloom.llm.multi_index import (
    SCORE_LIMIT,
    IndexConfig,
    MultiIndex,
    Shard,
    multi_sequence,
)
from tests.comparing import collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, anchor_stride, config=TripletConfig()):
    valid_rows = {}
    for key, values, label in rows:
        if None not in (key, values, label, *(values or [])) and all(
            map(math.isfinite, values)
        ):
            row = label, [math.floor(256 * x) for x in values]
            valid_rows[key] = min(valid_rows.get(key, row), row)
    triplets = []
    for anchor, (label, vector) in (
        item for item in valid_rows.items() if item[0] % anchor_stride == 0
    ):
        scores = {
            key: sum(x * y for x, y in zip(vector, row[1]))
            for key, row in valid_rows.items()
        }
        ranked = sorted(set(valid_rows) - {anchor}, key=lambda key: (-scores[key], key))
        negatives = [key for key in ranked if valid_rows[key][0] != label]
        for positive in [key for key in ranked if valid_rows[key][0] == label][
            : config.positives
        ]:
            low, high = (
                n * scores[positive] for n in (config.low_percent, config.high_percent)
            )
            hard_negatives = [
                key for key in negatives if low <= 100 * scores[key] <= high
            ][: config.negatives]
            triplets += [
                (anchor, positive, rank, key, scores[positive], scores[key])
                for rank, key in enumerate(hard_negatives, 1)
            ]
    return sorted(triplets)


def make_clustered_embeddings(count, dim, spread, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dim))
    points = centroids[rng.integers(12, size=count)] + spread * rng.normal(
        size=(count, dim)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return [(n, point, int(rng.integers(4))) for n, point in enumerate(points.tolist())]


def test_multi_sequence_yields_each_cell_once_in_descending_order():
    first = np.array([1.0, 7.0, 4.0, 4.0])
    second = np.array([0.5, -2.0, 3.5])
    cells = list(multi_sequence(first, second))
    assert [bound for bound, _, _ in cells] == sorted(
        np.add.outer(first, second).flat, reverse=True
    )
    assert sorted(cells) == sorted(
        (first[i] + second[j], i, j) for i, j in np.ndindex(4, 3)
    )


@pytest.mark.parametrize("spread", [0.15, 5])
def test_triplets_match_brute_force_with_and_without_clusters(table, spread):
    rows = make_clustered_embeddings(1_500, 8, spread)
    index_config = IndexConfig(sample_rows=200, cell_rows=6)
    result = mine_hard_negatives(
        table(rows, EMBEDDINGS_SCHEMA), F.col("vec_id") % 20 == 0, layout=index_config
    )
    assert collect_rows(result) == brute_force(rows, 20)


def test_handles_edge_cases_ties_and_skew_with_small_shards(table, no_broadcasts):
    rng = np.random.default_rng(1)
    rows = [
        (n, (rng.integers(-2, 3, 5) / 256).tolist(), n % 3) for n in range(-20, 130)
    ]
    rows += [(n, [2 / 256] * 5, n % 2) for n in range(130, 230)]
    rows += [
        (230, None, 1),
        (232, [0.1], None),
        (234, [0.1, None], 1),
        (None, [0.1], 1),
    ]
    rows += [
        (236, [math.nan], 1),
        (238, [-math.inf], 1),
        (240, [], 1),
        (242, [0.01], 2),
    ]
    rows += [(244, [0.01] * 5, 7), rows[20], (2, [0.5, 0.5], 0)]
    conflicting_columns = dict.fromkeys(
        ["vector", "cell", "shard", "rank", "a.b"], F.lit("mine")
    )
    index_config = IndexConfig(cell_rows=10, shard_values=120, task_probes=16)
    triplet_config = TripletConfig(
        positives=3, negatives=4, low_percent=30, high_percent=100
    )
    embeddings = table(rows, EMBEDDINGS_SCHEMA).withColumns(conflicting_columns)
    result = mine_hard_negatives(
        embeddings, F.col("vec_id") % 2 == 0, triplet_config, layout=index_config
    )
    assert collect_rows(result) == brute_force(rows, 2, triplet_config)


def test_scores_beyond_double_precision_stay_exact(table):
    rows = [
        (n, [x * 3e6 for x in point], label)
        for n, point, label in make_clustered_embeddings(120, 4, 0.5)
    ]
    result = mine_hard_negatives(
        table(rows, EMBEDDINGS_SCHEMA), F.col("vec_id") % 10 == 0
    )
    assert collect_rows(result) == brute_force(rows, 10)
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(table([(0, [-1e30], 1)], EMBEDDINGS_SCHEMA), F.lit(True))


def test_search_terminates_early_once_top_k_is_final(table):
    vectors = quantize_embeddings(
        table(make_clustered_embeddings(4_000, 8, 0.05), EMBEDDINGS_SCHEMA)
    )
    index = MultiIndex.build(vectors, 5, IndexConfig(cell_rows=4))
    probes = index.rows.filter("vec_id % 40 = 0")
    probes = probes.withColumns(
        {"lows": F.lit([-SCORE_LIMIT]), "highs": F.lit([SCORE_LIMIT])}
    )
    shard = Shard(index.rows.toArrow(), index.books)
    probes = probes.toArrow().combine_chunks()
    shard.search(probes.to_batches()[0], count=5, same_label=True)
    assert shard.scored < 0.2 * 4_000 * len(probes)


def test_index_limits_duplicate_vector_candidates_to_lowest_ids(table):
    rows = [(n, [0.5, 0.25], n % 2) for n in range(3_000)]
    index = MultiIndex.build(
        quantize_embeddings(table(rows, EMBEDDINGS_SCHEMA)), depth=5
    )
    assert index.rows.count() == 3_000
    assert collect_rows(index.contenders, "vec_id") == [(n,) for n in range(12)]


def test_empty_input_returns_no_triplets(table):
    assert mine_hard_negatives(table([], EMBEDDINGS_SCHEMA), F.lit(True)).isEmpty()
