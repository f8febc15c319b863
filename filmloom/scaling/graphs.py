"""Connected components and greedy leader selection over an edge list DataFrame.

Both algorithms iterate until convergence, regardless of graph diameter. In each iteration, a task
resolves as much as it can from its local edges, which greatly reduces the iteration count. Results
are materialized to a scratch table, so losing an executor costs at most one iteration.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.scaling.batches import run_starts, rebatch_by_key
from filmloom.scaling.joins import lookup
from filmloom.sources.scratch import materialize, materialize_and_count

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BATCH = 250_000


def to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Normalize integer edges to ``(low, high)``, dropping self-loops and null endpoints."""
    endpoints = {"low": F.least(src_col, dst_col), "high": F.greatest(src_col, dst_col)}
    valid_edges = edges.filter(F.col(src_col) != F.col(dst_col))
    return valid_edges.select(
        *(endpoint.cast("bigint").alias(name) for name, endpoint in endpoints.items())
    )


def connected_components(
    edges: DataFrame, edges_per_sweep: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest node in its component. Roots have no row."""

    def contract_edges(links: DataFrame) -> DataFrame:
        return links.mapInArrow(
            partial(_link_to_local_roots, edges_per_sweep), "low long, high long"
        )

    # Contracting first leaves one link per node per batch, so hub nodes cannot skew the shuffle.
    links, link_count = materialize_and_count(
        contract_edges(edges.select("low", "high"))
    )
    while link_count > edges_per_sweep:
        links = materialize(
            contract_edges(links.repartition("high").sortWithinPartitions("high"))
        )
        endpoints = links.toDF("parent", "low").unionByName(links.select("low"), True)
        node_stats = endpoints.groupBy("low").agg(
            F.min("parent").alias("parent"), F.count("*").alias("ends")
        )
        internal_nodes = node_stats.filter(
            F.col("parent").isNotNull() & (F.col("ends") > 1)
        ).drop("ends")
        internal_nodes, internal_count = materialize_and_count(internal_nodes)
        if not internal_count:
            return links.toDF("root", "node")
        shortcut_links = lookup(
            links, internal_nodes, ["low"], "left", spread_by=["high"]
        )
        shortcut_links = shortcut_links.select(
            F.coalesce("parent", "low").alias("low"), "high"
        )
        links, link_count = materialize_and_count(contract_edges(shortcut_links))
    return materialize(contract_edges(links.coalesce(1))).toDF("root", "node")


def merge_trees(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find over edges ``(src, dst)``, updating each node's lowest ``root`` in place.

    Returns the indices of the edges that merged two trees, which form a spanning forest.
    """
    edges = np.arange(len(src))
    forest_edges = [np.arange(0)]
    while len(edges := edges[root[src[edges]] != root[dst[edges]]]):
        endpoint_roots = root[src[edges]], root[dst[edges]]
        low = np.minimum(*endpoint_roots)
        high = np.maximum(*endpoint_roots)
        np.minimum.at(root, high, low)
        merge_indices = np.flatnonzero(root[high] == low)
        forest_edges.append(
            edges[merge_indices[np.unique(high[merge_indices], return_index=True)[1]]]
        )
        while (root != (grandparent := root[root])).any():
            root[:] = grandparent
    return np.concatenate(forest_edges)


def _link_to_local_roots(
    sweep: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract each batch of about ``sweep`` edges by linking each node to its batch-local root."""
    for edges in rebatch_by_key(batches, "high", sweep):
        endpoints = np.stack([edges["low"].to_numpy(), edges["high"].to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(nodes))
        merge_trees(root, *endpoints.reshape(2, -1))
        has_parent = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"low": nodes[root[has_parent]], "high": nodes[has_parent]}
        )


def greedy_leaders(
    nodes: DataFrame,
    edges: DataFrame,
    edge_count: int,
    edges_per_sweep: int = EDGES_PER_BATCH,
) -> DataFrame:
    """Select leaders greedily in ascending order: nodes not adjacent to a lower leader.

    This is the lexicographically first maximal independent set, computed in parallel following
    Blelloch, Fineman and Shun (SPAA 2012): a node with no lower neighbour becomes a leader and
    covers its neighbours, and covered nodes are removed from the graph.
    """
    nodes = nodes.toDF("node")
    while edge_count:
        blocked_nodes = edges.select(
            F.col("high").alias("low"), F.lit(True).alias("waits")
        ).distinct()
        covered = materialize(
            edges.join(blocked_nodes, "low", "left")
            .select("low", "high", F.col("waits").isNull().alias("low_leads"))
            .repartitionByRange(math.ceil(edge_count / edges_per_sweep), "high", "low")
            .mapInArrow(_find_covered_nodes, "node bigint")
        )
        nodes = materialize(nodes.join(covered, "node", "left_anti"))
        edges = edges.join(covered.toDF("low"), "low", "left_anti")
        edges = edges.join(covered.toDF("high"), "high", "left_anti")
        edges, edge_count = materialize_and_count(edges)
    return nodes


def _find_covered_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan one bounded range partition in node order and yield the nodes known to be covered."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches).sort_by("low")
    low, high, low_is_leader = (column.to_numpy() for column in edges.columns)
    nodes, endpoints = np.unique(np.concatenate([low, high]), return_inverse=True)
    low, high = endpoints.reshape(2, -1)
    # The first ``high`` node may have more edges in the previous partition; later ones do not.
    covered = np.zeros(len(nodes), bool)
    undecided = np.arange(len(nodes)) <= high.min()
    undecided[low[low_is_leader]] = False
    starts = run_starts(low)
    for node, neighbours in zip(low[starts], np.split(high, starts[1:])):
        if not covered[node]:
            (undecided if undecided[node] else covered)[neighbours] = True
    yield pa.record_batch({"node": nodes[covered]})
