"""Greedy leader clustering of similar films into overlapping groups.

Films are processed in order. An ungrouped film becomes the leader of a new group containing all
films similar to it, including those already grouped. A leader therefore never belongs to another
leader's group, but other members can belong to many.

At the default threshold a large fraction of all pairs is similar, so the pairs are never
materialized. Each pass selects leaders from a batch of the earliest ungrouped films, and the other
films probe an inverted index of those leaders. Few films remain ungrouped after the first pass.

At a high threshold most films are leaders, so each pass eliminates few films. The batch size then
quadruples on each pass, and leaders are selected by a distributed algorithm over the batch's
similarity graph.

When grouping within scopes, such as by director, scopes that fit in one batch need no iteration:
their films are shuffled once, and each scope is vectorized and grouped within its partition.
"""

from collections.abc import Collection, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from filmloom.functions.scores import SCORE_DECIMALS
from filmloom.scaling.graphs import greedy_leaders, to_undirected_edges
from filmloom.scaling.joins import get_broadcast_threshold, lookup
from filmloom.scaling.ranking import (
    first_per_group,
    rank_dense_integers,
    add_row_numbers,
    top_n_per_group,
)
from filmloom.session import estimate_num_partitions
from filmloom.similarity import tfidf
from filmloom.similarity.cosine_join import CosineJoin
from filmloom.similarity.leader_index import (
    find_members,
    group_whole_scopes,
    pick_leaders,
)
from filmloom.sources.scratch import materialize, materialize_and_count

GROUP_THRESHOLD = 0.3
# Maximum number of films per scope from which a single task selects leaders.
BATCH_ROWS = 20_000
_BATCH_GROWTH = 4
# Target number of films per task when processing small scopes.
_FILMS_PER_TASK = 50_000
# Maximum line-number buckets per batch, low enough for Spark to apply the group limit map-side.
_STRETCHES = 1_000
# A batch whose join needs more strips than this is skewed by near-duplicates and is retried smaller.
_MOST_STRIPS = 4
_STRIP_FILMS = 4_000
# Approximate index memory per leader term, across the Python worker and the JVM.
_INDEX_BYTES_PER_TERM = 128
_FILM = ["scope_key", "line_no"]
_VECTOR = ["terms", "weights"]
MEMBER_COLUMNS = (
    "group_id",
    "line_no",
    "id",
    "leader_line",
    "group_size",
    "similarity_score",
)


def similarity_groups(
    films: DataFrame,
    stop_words: Collection[str],
    threshold: float = GROUP_THRESHOLD,
    within: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Group cleaned films whose TF-IDF cosine to a leader is strictly above the threshold.

    Features are unigrams from title, genres, director and country. With ``within``, each value
    of that column is grouped separately, with its own vocabulary and ``group_id`` starting at 0.
    ``batch_rows`` sets the initial batch size and does not affect the result.
    """
    if threshold < 0:
        raise ValueError("The threshold must not be negative")
    scope = [within] if within else []
    text_columns = [name for name in tfidf.GROUP_COLUMNS if name in films.columns]
    passthrough_columns = ["line_no", "id", *scope]
    docs = tfidf.build_documents(
        films, stop_words, text_columns, bigrams=False, keep=passthrough_columns
    )
    docs, doc_count = materialize_and_count(docs)
    scope_key = {"scope_key": F.xxhash64(F.lit(0), *scope)}

    def group_iteratively(docs: DataFrame) -> DataFrame:
        vocabulary = tfidf.fit_vocabulary(docs, tfidf.MAX_TERMS, scope)
        vocabulary = materialize(vocabulary) if within else F.broadcast(vocabulary)
        vectors = tfidf.build_sparse_vectors(docs, vocabulary, scope).withColumns(
            scope_key
        )
        return _number_groups(_assign_members(vectors, threshold, batch_rows), scope)

    def group_in_single_pass(docs: DataFrame) -> DataFrame:
        num_partitions = estimate_num_partitions(
            films.sparkSession, doc_count, _FILMS_PER_TASK
        )
        vectors = tfidf.vectorize_small_groups(docs, scope, num_partitions).withColumns(
            scope_key
        )
        sorted_vectors = vectors.sortWithinPartitions(_FILM)
        members = sorted_vectors.mapInArrow(
            partial(group_whole_scopes, threshold), _member_schema(vectors)
        )
        return _number_groups(materialize(members), scope)

    if not within:
        return group_iteratively(docs)
    docs = docs.filter(F.col(within).isNotNull())
    scope_sizes = docs.groupBy(within).agg(F.count("*").alias("_films"))
    large_scopes, large_scope_count = materialize_and_count(
        scope_sizes.filter(F.col("_films") > batch_rows)
    )
    if not large_scope_count:
        return group_in_single_pass(docs)
    join_large_scopes = partial(
        lookup, docs, large_scopes, scope, spread_by=["line_no"], row_count="_films"
    )
    return group_in_single_pass(join_large_scopes("left_anti")).union(
        group_iteratively(join_large_scopes("left_semi"))
    )


def _member_schema(vectors: DataFrame) -> str:
    """Return the DDL schema with the vector columns replaced by leader and score columns."""
    return f"{vectors.drop(*_VECTOR).schema.toDDL()}, leader_line long, similarity_score double"


def _number_groups(members: DataFrame, scope: list[str]) -> DataFrame:
    """Add ``group_id`` and ``group_size`` to materialized members, dropping singleton groups."""
    group_keys = [*scope, "leader_line"]
    sizes = (
        members.groupBy(group_keys)
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    groups = materialize(rank_dense_integers(sizes, scope, "leader_line", "group_id"))
    numbered = lookup(
        members, groups, group_keys, spread_by=["line_no"], row_count="group_size"
    )
    return numbered.withColumn("group_id", F.col("group_id") - 1).select(
        *scope, *MEMBER_COLUMNS
    )


class _Leaders(NamedTuple):
    """Materialized leader vectors and their total term count."""

    vectors: DataFrame
    terms: int

    @classmethod
    def store(cls, leaders: DataFrame) -> "_Leaders":
        observation = Observation()
        term_count = F.zeroifnull(F.sum(F.size("terms"))).alias("terms")
        materialized = materialize(
            leaders.select(*_FILM, *_VECTOR).observe(observation, term_count)
        )
        return cls(materialized, observation.get["terms"])

    def union(self, other: "_Leaders") -> "_Leaders":
        return _Leaders(self.vectors.union(other.vectors), self.terms + other.terms)

    def members(self, films: DataFrame, threshold: float) -> DataFrame:
        """Return a row per film and leader scoring above the threshold, without vector columns.

        Ships the index to the executors if it is small enough; otherwise uses the cosine join.
        """
        if (
            0
            < self.terms * _INDEX_BYTES_PER_TERM
            <= get_broadcast_threshold(films.sparkSession)
        ):
            probe_index = partial(
                find_members, self.vectors.toArrow().combine_chunks(), threshold
            )
            return films.mapInArrow(probe_index, _member_schema(films))
        join_inputs = (
            df.withColumn("vector_id", F.col("line_no")) for df in (self.vectors, films)
        )
        pairs = (
            _build_cosine_join(threshold)
            .between(*join_inputs)
            .filter(F.col("similarity") > threshold)
        )
        pairs = pairs.toDF("scope_key", "leader_line", "line_no", "similarity_score")
        return films.drop(*_VECTOR).join(pairs, _FILM)


def _build_cosine_join(threshold: float) -> CosineJoin:
    return CosineJoin(max(threshold, 10**-SCORE_DECIMALS), ["scope_key"], _STRIP_FILMS)


def _take_earliest_films(films: DataFrame, size: int) -> tuple[DataFrame, bool]:
    """Return up to ``size`` of each scope's earliest films, and whether all films were included."""
    bucket = F.shiftright("line_no", max(size.bit_length() - 3, 0))
    counts = films.groupBy("scope_key", bucket.alias("stretch")).count()
    running_total = F.sum("count").over(
        Window.partitionBy("scope_key").orderBy("stretch")
    )
    cutoffs, truncated_scope_count = materialize_and_count(
        top_n_per_group(counts, ["scope_key"], ["stretch"], _STRETCHES, "place")
        .withColumn("so_far", running_total)
        .filter(f"place = {_STRETCHES} OR (place > 1 AND so_far > {size})")
        .groupBy("scope_key")
        .agg(F.min("stretch").alias("end"))
    )
    if not truncated_scope_count:
        return films, True
    with_cutoffs = lookup(films, cutoffs, ["scope_key"], "left", spread_by=["line_no"])
    return (
        with_cutoffs.filter(F.col("end").isNull() | (bucket < F.col("end")))[
            films.columns
        ],
        False,
    )


def _find_leaders_by_scope(batch: DataFrame, threshold: float) -> _Leaders:
    """Select leaders from a batch in which each scope fits in a single task."""
    sorted_batch = (
        batch.select(*_FILM, *_VECTOR)
        .repartition("scope_key")
        .sortWithinPartitions(_FILM)
    )
    return _Leaders.store(
        sorted_batch.mapInArrow(partial(pick_leaders, threshold), sorted_batch.schema)
    )


def _find_leaders_distributed(batch: DataFrame, threshold: float) -> _Leaders | None:
    """Select leaders from a batch of any size, or return None if it has too many similar pairs."""
    # Only the first of identical vectors can be a leader. line_no is not unique across scopes,
    # so it cannot serve as the vector id.
    deduplicated = first_per_group(batch, ["scope_key", *_VECTOR], ["line_no"])
    nodes = add_row_numbers(deduplicated, _FILM, "vector_id")
    cosine_join = _build_cosine_join(threshold)
    tiles = cosine_join.tiles_within(nodes)
    if not tiles.filter(F.col("column") >= _MOST_STRIPS).isEmpty():
        return None
    pairs = cosine_join.match(tiles).filter(F.col("similarity") > threshold)
    edges, edge_count = materialize_and_count(
        to_undirected_edges(pairs, "vector_a", "vector_b")
    )
    leader_ids = greedy_leaders(nodes[["vector_id"]], edges, edge_count).toDF(
        "vector_id"
    )
    return _Leaders.store(nodes.join(leader_ids, "vector_id"))


def _assign_members(vectors: DataFrame, threshold: float, batch_rows: int) -> DataFrame:
    """Return every leader's members, materialized. Later passes read only ungrouped films."""
    ungrouped, count = films, _ = materialize_and_count(vectors)
    members = None
    later_leaders = []
    size = batch_rows
    while True:
        batch, is_last_batch = (
            (ungrouped, True)
            if count <= size
            else _take_earliest_films(ungrouped, size)
        )
        find_leaders = (
            _find_leaders_by_scope
            if min(size, count) <= batch_rows
            else _find_leaders_distributed
        )
        if (leaders := find_leaders(batch, threshold)) is None:
            size //= _BATCH_GROWTH
            continue
        if members is None:
            members = materialize(leaders.members(films, threshold))
        else:
            later_leaders.append(leaders)
        if is_last_batch:
            break
        covered = leaders.members(ungrouped, threshold) if later_leaders else members
        remaining = ungrouped.join(
            covered[_FILM].union(batch[_FILM]).distinct(), _FILM, "left_anti"
        )
        previous_count, (ungrouped, count) = count, materialize_and_count(
            remaining[films.columns]
        )
        if not count:
            break
        if 2 * count > previous_count:
            size *= _BATCH_GROWTH
    if not later_leaders:
        return members
    combined_leaders = reduce(_Leaders.union, later_leaders)
    return members.unionByName(materialize(combined_leaders.members(films, threshold)))


def summarize_groups(members: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with its leader, size and mean member similarity."""
    is_leader = F.col("line_no") == F.col("leader_line")
    return members.groupBy(*scope, "group_id", "leader_line").agg(
        F.max(F.when(is_leader, F.col("id"))).alias("leader_id"),
        F.count("*").alias("group_size"),
        F.avg("similarity_score").alias("mean_similarity"),
    )


def build_groups_from_pairs(
    pairs: DataFrame, a: str = "id_a", b: str = "id_b"
) -> DataFrame:
    """Build leader groups from precomputed similar pairs, processing ids in ascending order."""
    edges, edge_count = materialize_and_count(
        to_undirected_edges(pairs, a, b).distinct()
    )
    neighbours = edges.union(edges.select("high", "low")).toDF("leader_id", "id")
    leaders = greedy_leaders(neighbours.select("id").distinct(), edges, edge_count)
    leaders = materialize(leaders.toDF("leader_id"))
    join_keys = ["leader_id"]
    members = lookup(neighbours, leaders, join_keys, spread_by=["id"]).union(
        leaders.select(join_keys * 2)
    )
    sizes = members.groupBy(join_keys).agg(F.count("*").alias("group_size"))
    groups = materialize(add_row_numbers(sizes, join_keys, "number"))
    numbered = lookup(
        members, groups, join_keys, spread_by=["id"], row_count="group_size"
    )
    return numbered.select(
        (F.col("number") - 1).alias("group_id"), "id", "leader_id", "group_size"
    )
