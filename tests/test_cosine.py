import os
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filmloom.operators.cleaning import fill_defaults
from filmloom.queries import similarity as queries
from filmloom.queries.inputs import load_films_with_defaults, film_vectors
from filmloom.similarity import approximate, groups, index, tfidf
from filmloom.similarity.cosine_join import CosineJoin
from filmloom.similarity.leader_index import LeaderIndex, pick_leaders
from filmloom.similarity.prefix_tree import PrefixTree
from filmloom.similarity.tiles import SparseVectors
from filmloom.sources.tables import load_stop_words
from tests.awkward_catalog import STOP_WORDS, write_tables
from tests.brute_force import cosine_matrix, leader_groups
from tests.comparing import assert_same_rows, collect_rows, collect_values
from tests.shuffles import shuffle_files

VECTORS_SCHEMA = "vector_id long, terms array<int>, weights array<double>"


@pytest.fixture(scope="module")
def awkward_films(spark, awkward_dir):
    return load_films_with_defaults(spark, awkward_dir)


@pytest.fixture(scope="module")
def vectors(awkward_films):
    return index.FilmVectors.fit(awkward_films, STOP_WORDS)


@pytest.fixture(scope="module")
def sample_vectors(spark, sample_dir):
    return film_vectors(spark, sample_dir)


def pairs_meeting_threshold(threshold, line_nos, cosines):
    pairs = np.argwhere(np.triu(cosines >= threshold, 1))
    return [(line_nos[a], line_nos[b], float(cosines[a, b])) for a, b in pairs]


def test_cosine_similarities_match_hand_computed_values(three_films):
    tfidf_vectors = index.FilmVectors.fit(three_films, tfidf.english_stop_words())
    pairs_df = index.similarity_index(tfidf_vectors, 0.01).withColumn(
        "cosine", F.round("similarity", 6)
    )
    assert collect_rows(pairs_df, "id_a", "id_b", "cosine") == [
        (1, 2, 0.268648),
        (1, 3, 0.429375),
        (2, 3, 0.339725),
    ]


@pytest.mark.parametrize("threshold", [0.05, 0.45, 1.0])
def test_pruned_index_matches_brute_force(awkward_films, vectors, threshold):
    actual = collect_rows(
        index.similarity_index(vectors, threshold), "line_a", "line_b", "similarity"
    )
    assert_same_rows(
        actual,
        pairs_meeting_threshold(threshold, *cosine_matrix(awkward_films, STOP_WORDS)),
    )


def test_index_rejects_zero_threshold(vectors):
    with pytest.raises(ValueError, match="above 0"):
        index.similarity_index(vectors, 0.0)


def test_duplicate_films_share_one_vector_and_expand_to_all_pairs(films):
    num_copies = 2 * index.COPIES_PER_STRIP + 1
    titles = ["Red Fox Run"] * num_copies + ["Red Fox", "Blue Whale Song Tale"]
    vectors = index.FilmVectors.fit(
        fill_defaults(films(*({"title": t} for t in titles))), []
    )
    assert vectors.vectors.count() == 3
    pairs_df = index.similarity_index(vectors, 0.3).filter("line_a < line_b")
    expected = (num_copies + 1) * num_copies // 2
    assert (
        pairs_df.agg(F.count("*"), F.count_distinct("line_a", "line_b")).first()
        == (expected,) * 2
    )


@pytest.mark.parametrize("strip", [12, 4_000])
def test_pairs_are_independent_of_tile_size(awkward_films, vectors, strip):
    distinct_df = vectors.vectors
    join = CosineJoin(0.4, strip=strip)
    ids = set(collect_values(distinct_df, "vector_id", "vector_id"))
    pairs = pairs_meeting_threshold(0.4, *cosine_matrix(awkward_films, STOP_WORDS))
    expected = [(a, b) for a, b, _ in pairs if {a, b} <= ids]
    self_join_pairs = collect_rows(join.within(distinct_df), "vector_a", "vector_b")
    assert sorted(tuple(sorted(pair)) for pair in self_join_pairs) == expected

    split_id = sorted(ids)[len(ids) // 3]
    is_left = F.col("vector_id") < split_id
    left_df = distinct_df.filter(is_left)
    right_df = distinct_df.filter(~is_left)
    left_right_pairs = collect_rows(
        join.between(left_df, right_df), "vector_a", "vector_b"
    )
    assert left_right_pairs == [(a, b) for a, b in expected if a < split_id <= b]


def test_vectors_with_low_shared_term_weight_are_pruned_before_shuffle(table):
    rows = [(n, [10 + n, 1], [0.5, 0.75**0.5]) for n in range(50)]
    vectors_df = table(rows, VECTORS_SCHEMA)
    assert CosineJoin(0.8).tiles_within(vectors_df).isEmpty()
    assert CosineJoin(0.75).within(vectors_df).count() == 50 * 49 // 2


def random_vectors(count, vocab_size, max_terms, seed=0):
    """Return random sparse unit vectors as both a matrix and (id, terms, weights) rows."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((count, vocab_size + 1))
    rows = []
    for vector_id, vector in enumerate(matrix):
        terms = np.unique(
            rng.integers(1, vocab_size + 1, rng.integers(1, max_terms + 1))
        )[::-1]
        vector[terms] = rng.integers(1, 4, len(terms))
        vector /= np.linalg.norm(vector)
        rows.append((vector_id, terms.tolist(), vector[terms].tolist()))
    return matrix, rows


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_deep_prefix_tree_emits_each_pair_once(table, threshold):
    matrix, rows = random_vectors(1_500, 24, 9)
    pairs = CosineJoin(threshold).within(table(rows, VECTORS_SCHEMA)).toArrow()
    actual = sorted(
        (min(a, b), max(a, b)) for a, b, _ in zip(*pairs.to_pydict().values())
    )
    expected = pairs_meeting_threshold(
        threshold, range(len(rows)), (matrix @ matrix.T).round(9)
    )
    assert actual == [pair[:2] for pair in expected]


def test_finds_nearest_neighbours_for_both_sides_of_a_pair(table):
    matrix, rows = random_vectors(600, 12, 5)
    cosines = (matrix @ matrix.T).round(9) - 2 * np.eye(len(rows))
    pairs = CosineJoin(0.6, strip=100).nearest(table(rows, VECTORS_SCHEMA), 3).collect()
    actual = {(a, b) for a, b, similarity in pairs if similarity == cosines[a, b]}
    nearest = np.argsort(-cosines, kind="stable")[:, :3]
    assert {
        (a, b) for a, top_k in enumerate(nearest) for b in top_k if cosines[a, b] >= 0.6
    } <= actual
    assert len(pairs) == len(actual) < (cosines >= 0.6).sum() / 2


def test_nearest_neighbours_shuffle_size_is_comparable_to_pair_search(
    spark, sample_vectors
):
    with shuffle_files(spark) as pair_shuffle_sizes:
        assert sample_vectors.similar_pairs(0.5).collect()
    with shuffle_files(spark) as neighbour_shuffle_sizes:
        assert index.find_nearest_neighbours(sample_vectors, 1, 0.5).collect()
    assert (
        sum(neighbour_shuffle_sizes.values()) / sum(pair_shuffle_sizes.values()) < 1.7
    )


def test_skewed_prefix_keys_are_extended_except_for_near_duplicates(table):
    dissimilar_rows = [
        (n, [90, 40 + n % 20, 1 + n // 20], [0.6, 0.64, 0.48]) for n in range(400)
    ]
    near_duplicate_rows = [
        (400 + n, [99, 98, 1 + n], [0.7, 0.7, 0.02**0.5]) for n in range(60)
    ]
    join = CosineJoin(0.8, strip=10)
    tiles_df = join.tiles_within(
        table(dissimilar_rows + near_duplicate_rows, VECTORS_SCHEMA)
    )
    depths_df = tiles_df.groupBy(F.col("vector_id") >= 400).agg(
        F.min("depth"), F.max("column")
    )
    assert sorted(depths_df.collect()) == [(False, 2, 1), (True, 1, 5)]
    assert join.match(tiles_df).count() == 60 * 59 // 2


def test_candidate_count_grows_less_than_15x_for_10x_input(spark):
    def count_candidates(scale):
        vectors_df = film_vectors(
            spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
        ).vectors
        tiles_df = CosineJoin(0.8).tiles_within(vectors_df)
        tiles = tiles_df.withColumn(
            "tile", F.xxhash64("key", "row", "column")
        ).toArrow()
        tree = PrefixTree(tiles, SparseVectors(tiles), 0.8)
        return sum(len(left.vector) for left, _ in tree.candidates())

    assert count_candidates("sf0.1") < 15 * count_candidates("sf0.01")


def test_leader_index_scores_few_leaders_per_film():
    matrix, rows = random_vectors(3_000, 400, 8)
    columns = ["line_no", "terms", "weights"]
    films = pa.table(dict(zip(columns, zip(*rows))) | {"scope_key": [7] * len(rows)})
    leaders = pa.Table.from_batches(pick_leaders(0.3, iter(films.to_batches())))
    leader_lines = leaders["line_no"].to_numpy()
    leader_index = LeaderIndex(leaders, 0.3)
    actual = np.hstack([np.stack(pairs[:2]) for pairs in leader_index.probe(films)]).T
    above_threshold = (matrix[leader_lines] @ matrix.T).round(9) > 0.3
    assert sorted(actual.tolist()) == np.argwhere(above_threshold).tolist()
    assert (
        above_threshold[:, leader_lines].sum() == len(leader_lines)
        and above_threshold.any(axis=0).all()
    )
    assert (leader_lines[above_threshold.argmax(axis=0)] <= np.arange(len(rows))).all()
    assert leader_index.scored < 0.05 * above_threshold.size


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "tiny blocks"])
def approximated(request, spark):
    """Return the exact cosine matrix with the approximate pairs and neighbour lists.

    The "tiny blocks" case requires multiple passes.
    """
    use_tiny_blocks = request.param == "tiny blocks"
    data_dir = request.getfixturevalue(
        "sample_dir" if use_tiny_blocks else request.param
    )
    matrix = cosine_matrix(
        load_films_with_defaults(spark, data_dir), load_stop_words(spark, data_dir)
    )
    if not use_tiny_blocks:
        pairs_df = queries.approx_similarity_index(spark, data_dir)
        return matrix, pairs_df, queries.approx_top_neighbours(spark, data_dir)
    tfidf_vectors = film_vectors(spark, data_dir)
    options = {"probes": 300, "block": 8}
    pairs_df = approximate.approx_similarity_index(tfidf_vectors, **options)
    return (
        matrix,
        pairs_df,
        approximate.approx_nearest_neighbours(tfidf_vectors, 10, 0.5, **options),
    )


def test_approximate_index_has_high_recall_and_no_false_positives(approximated):
    matrix, pairs_df, _ = approximated
    true_pairs = set(pairs_meeting_threshold(0.8, *matrix))
    actual = collect_rows(pairs_df, "line_a", "line_b", "similarity")
    assert len(actual) == len(set(actual)) >= 0.95 * len(true_pairs)
    assert {pair for pair in true_pairs if pair[2] == 1} <= set(actual) <= true_pairs


def test_approximate_index_shuffles_each_vector_once_per_tree(spark, sample_vectors):
    with shuffle_files(spark) as shuffle_sizes:
        assert approximate.approx_similarity_index(sample_vectors).collect()
    assert sum(shuffle_sizes.values()) / sample_vectors.vector_count < 1_100


def test_approximate_neighbours_have_high_recall(approximated):
    (line_nos, cosines), _, neighbours_df = approximated
    masked_cosines = cosines - 2 * np.eye(len(line_nos))
    top_scores = np.sort(masked_cosines)[:, -10:]
    line_to_idx = {line: idx for idx, line in enumerate(line_nos)}
    hits = 0
    rows = collect_rows(
        neighbours_df, "line_no", "match_rank", "similarity", "neighbour_line"
    )
    for line, entries in groupby(rows, key=lambda row: row[0]):
        _, ranks, similarities, neighbours = zip(*entries)
        assert ranks == tuple(range(1, 11))[: len(set(neighbours))]
        expected = sorted(
            (-masked_cosines[line_to_idx[line], line_to_idx[other]], other)
            for other in neighbours
        )
        assert expected == [
            (-score, other) for score, other in zip(similarities, neighbours)
        ]
        assert min(similarities) >= 0.5
        hits += sum(score >= top_scores[line_to_idx[line], 0] for score in similarities)
    assert hits >= 0.9 * (top_scores >= 0.5).sum()


def test_approximate_neighbours_shuffle_each_vector_once_per_tree(
    spark, sample_vectors
):
    with shuffle_files(spark) as shuffle_sizes:
        assert approximate.approx_nearest_neighbours(sample_vectors, 10, 0.5).collect()
    assert sum(shuffle_sizes.values()) / sample_vectors.vector_count < 1_300


@pytest.mark.parametrize(
    "threshold, batch_rows",
    [(0.0, 1_000), (0.3, 40), (0.5, 60), (0.8, 60), (1.0, 1_000)],
)
def test_batched_groups_match_sequential_leader_clustering(
    awkward_films, threshold, batch_rows
):
    expected = leader_groups(awkward_films, STOP_WORDS, threshold)
    groups_df = groups.similarity_groups(
        awkward_films, STOP_WORDS, threshold, batch_rows=batch_rows
    )
    assert_same_rows(collect_rows(groups_df.drop("id")), expected)


def test_groups_are_unchanged_when_leaders_exceed_broadcast_limit(
    awkward_films, no_broadcasts
):
    groups_df = groups.similarity_groups(awkward_films, STOP_WORDS)
    assert_same_rows(
        collect_rows(groups_df.drop("id")), leader_groups(awkward_films, STOP_WORDS)
    )


def test_batch_size_is_reduced_when_join_exceeds_strip_limit(
    awkward_films, monkeypatch
):
    monkeypatch.setattr(groups, "_MOST_STRIPS", 0)
    groups_df = groups.similarity_groups(awkward_films, STOP_WORDS, 0.8, batch_rows=127)
    assert_same_rows(
        collect_rows(groups_df.drop("id")),
        leader_groups(awkward_films, STOP_WORDS, 0.8),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_each_scope_is_grouped_independently(awkward_films, threshold):
    scopes_col = F.array(F.lit("all"), (F.col("line_no") % 2).cast("string"))
    films_df = awkward_films.withColumn("shelf", F.explode(scopes_col))
    expected = []
    for scope in ("all", "0", "1"):
        scope_groups = leader_groups(
            films_df.filter(F.col("shelf") == scope), STOP_WORDS, threshold
        )
        expected += [(scope, *member) for member in scope_groups]
    groups_df = groups.similarity_groups(
        films_df, STOP_WORDS, threshold, within="shelf", batch_rows=60
    )
    assert_same_rows(
        collect_rows(groups_df.filter("shelf != '-1'").drop("id")), expected
    )


def test_small_scopes_are_grouped_with_one_shuffle(spark, films, no_broadcasts):
    def make_film(n):
        title = " ".join(f"w{n * step % 97}" for step in range(1, 9))
        return {
            "title": title,
            "director": f"Director {n % 100}",
            "genres": f"Genre{n % 3}",
        }

    films_df = fill_defaults(films(*map(make_film, range(1_000))))
    with shuffle_files(spark) as shuffle_sizes:
        assert groups.similarity_groups(films_df, [], within="director").collect()
    assert sum(shuffle_sizes.values()) / 1_000 < 500


def test_groups_small_and_large_scopes_consistently_and_skips_null_scope(awkward_films):
    last_digit = F.pmod("line_no", F.lit(10))
    scope_col = F.when(last_digit > 2, "large").when(last_digit > 0, "small")
    films_df = awkward_films.withColumn("shelf", scope_col)
    expected = []
    for scope in ("large", "small"):
        scope_groups = leader_groups(
            films_df.filter(F.col("shelf") == scope), STOP_WORDS
        )
        expected += [(scope, *member) for member in scope_groups]
    small_scope_size = films_df.filter("shelf = 'small'").count()
    groups_df = groups.similarity_groups(
        films_df, STOP_WORDS, within="shelf", batch_rows=small_scope_size
    )
    assert_same_rows(collect_rows(groups_df.drop("id")), expected)


def test_groups_built_from_pairs_can_overlap(table):
    pairs_df = table(
        [(1, 2), (3, 2), (2, 1), (4, 4), (5, None)], "id_a bigint, id_b bigint"
    )
    assert collect_rows(groups.build_groups_from_pairs(pairs_df)) == [
        (0, 1, 1, 2),
        (0, 2, 1, 2),
        (1, 2, 3, 2),
        (1, 3, 3, 2),
    ]


def test_supports_large_stop_word_list(spark, tmp_path):
    stop_words = [{"word": f"w{n}"} for n in range(20_001)]
    film = {"line_no": 1, "title": "w0 fox w20000", "director": "", "genres": ""}
    data_dir = write_tables(tmp_path, {"stop_words": stop_words, "films": [film]})
    assert collect_rows(queries.text_terms(spark, data_dir), "term") == [("fox",)]
