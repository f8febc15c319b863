"""Test the code paths for large or skewed inputs, using low thresholds to trigger them."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from filmloom.scaling import graphs, joins, ranking
from tests.comparing import collect_rows
from tests.settings import session_setting


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_row_numbers_are_consecutive_across_partitions(table):
    keys = Random(1).sample(range(-(2**61), 2**61), 500)
    numbered_df = ranking.add_row_numbers(
        table(zip(keys), "key bigint"), ["key"], "number"
    )
    assert collect_rows(numbered_df, "number", "key") == list(
        enumerate(sorted(keys), 1)
    )


@pytest.mark.parametrize("group_limit", [1_000, 2])
def test_top_n_per_group_window_and_sort_strategies_agree(spark, table, group_limit):
    df = table([([None, "a", "b"][n % 3], n) for n in range(60)], "name string, n int")
    with session_setting(spark, ranking.GROUP_LIMIT_SETTING, group_limit):
        top_df = ranking.top_n_per_group(df, ["name"], [-F.col("n")], 3, "place")
    assert collect_rows(top_df, "n", "place") == [
        (n, 20 - n // 3) for n in range(51, 60)
    ]


@pytest.mark.parametrize("group_limit", [1_000, 2])
def test_top_n_rows_avoids_collect_list_above_group_limit(spark, table, group_limit):
    df = table([(n, "x") for n in range(60)], "n int, `a.b` string")
    with session_setting(spark, ranking.GROUP_LIMIT_SETTING, group_limit):
        top_df = ranking.top_n_rows(df, [-F.col("n")], 5, "place")
    assert top_df.dtypes == [("place", "int"), *df.dtypes]
    assert top_df.collect() == [(rank, 60 - rank, "x") for rank in range(1, 6)]
    assert ("collect_list" in str(top_df._jdf.queryExecution().toString())) == (
        group_limit >= 5
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, lost_shuffles):
    df = (
        spark.range(20_000, numPartitions=8)
        .groupBy((F.col("id") % 5_000).alias("key"))
        .count()
    )
    # Whether lost shuffle output triggers a retry depends on timing, so this may take several runs.
    for _ in range(20):
        numbered_df = ranking.add_row_numbers(df, ["key"], "number")
        assert collect_rows(numbered_df, "number", "key", "count") == [
            (n + 1, n, 4) for n in range(5_000)
        ]
        if lost_shuffles:
            break
    assert lost_shuffles


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(table):
    left = [(0, n) for n in range(120)] + [(1, 0), (2, 0)]
    right = [(0, n) for n in range(90)] + [(1, n) for n in range(30)] + [(3, 0)]
    joined_df = joins.tiled_join(
        table(left, "key int, a int"),
        table(right, "key int, b int"),
        ["key"],
        "a",
        "b",
        10,
    )
    rows = joined_df.select("key", "a", "b", F.spark_partition_id()).collect()
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 2


@pytest.mark.parametrize("max_inline", [100, 2])
def test_substring_matching_inline_and_join_strategies_agree(table, max_inline):
    texts = ["Musical, War", "Music", "", None, "🎬 Été", "aaaa", "Music"]
    needles = ["", "a", "Mu", "War", "Music", "Musical", "Musk", "🎬 É", "aaa", "."]
    df = table(enumerate(texts), "n int, text string")
    result = joins.with_matching_substrings(
        df, "text", table(zip(needles), "x string"), "found", max_inline
    )
    assert collect_rows(result, "n", "found") == [
        (n, sorted(needle for needle in needles if text is not None and needle in text))
        for n, text in enumerate(texts)
    ]


def test_range_join_matches_filtered_cross_join(table):
    points = [-(2**31), -33, -1, 0, 1, 7, 8, 15, 16, 1999, 2048, 2**29 - 1, 2**31 - 1]
    ranges = [(low, high) for low in points for high in points]
    joined_df = joins.range_join(
        table(zip(points), "x int"),
        "x",
        table(ranges, "low int, high int"),
        "low",
        "high",
    )
    expected = [
        (x, low, high) for x in points for low, high in ranges if low <= x <= high
    ]
    assert collect_rows(joined_df) == expected


def _shuffled_chain():
    nodes = Random(2).sample(range(-150, 150), 300)
    return list(zip(nodes, nodes[1:]))


GRAPHS = {
    "ascending chain": [(n, n + 1) for n in range(2_000)],
    "shuffled chain": _shuffled_chain(),
    "hub": [(n, 150) for n in range(300)] + [(n, n + 1) for n in range(0, 140, 2)],
    "random": [tuple(Random(n).choices(range(400), k=2)) for n in range(350)],
}


@pytest.fixture(params=GRAPHS)
def graph(request, table):
    """Return a graph as both a repartitioned edge DataFrame and an adjacency dict."""
    adjacency = defaultdict(set)
    for a, b in GRAPHS[request.param]:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    pairs = table(GRAPHS[request.param], "a bigint, b bigint").repartition(4)
    return graphs.to_undirected_edges(pairs, "a", "b"), dict(sorted(adjacency.items()))


def test_greedy_leaders_match_sequential_maximal_independent_set(graph):
    edges, adjacency = graph
    leaders = set()
    for node, neighbors in adjacency.items():
        if not neighbors & leaders:
            leaders.add(node)
    edge_count = edges.count()
    nodes = edges.select(F.explode(F.array("low", "high"))).distinct()
    result = graphs.greedy_leaders(
        nodes, edges, edge_count, edges_per_sweep=edge_count // 4
    )
    assert collect_rows(result) == sorted(zip(leaders))


@pytest.mark.parametrize("sweep", [200, graphs.EDGES_PER_BATCH])
def test_connected_components_match_depth_first_search(graph, sweep):
    edges, adjacency = graph
    roots = {}
    for start in adjacency:
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += adjacency[node]
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_rows(graphs.connected_components(edges, sweep), "node", "root")
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    table, no_broadcasts, how
):
    df = table([(n, [None, 0, 0, 1, n][n % 5]) for n in range(500)], "n long, key long")
    lookup_df = table(
        [(0, "a"), (0, "b"), (9, "c"), (None, "d")], "key int, value string"
    )
    joined_df = joins.salted_join(df, lookup_df, ["key"], ["n"], how, rows_per_salt=10)
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))
    partition_key_pairs = joined_df.select(F.spark_partition_id(), "key").collect()
    assert max(Counter(partition_key_pairs).values()) < len(partition_key_pairs) / 2


def test_table_size_estimate_includes_nested_values(table):
    nested_df = table([([{"text": "x" * 5_000}],)], "items array<struct<text: string>>")
    assert joins.estimate_table_size(nested_df) == (1, pytest.approx(5_000, abs=200))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [10, 1_000, 100_000])
def test_lookup_matches_plain_join_at_any_broadcast_threshold(spark, table, how, limit):
    df = table([(n, n % 300 or None) for n in range(600)], "n long, key long")
    lookup_df = table([(7 * n, "x") for n in range(100)], "key int, value string")
    spark.conf.set(joins.BROADCAST_SETTING, limit)
    try:
        joined_df = joins.lookup(df, lookup_df, ["key"], how)
    finally:
        spark.conf.unset(joins.BROADCAST_SETTING)
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))
