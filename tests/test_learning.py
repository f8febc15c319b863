from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmloom.functions.scores import COMPONENT_WEIGHTS
from filmloom.learning import clusters, dense_vectors, genres, vector_search, verdicts
from filmloom.operators.cleaning import fill_defaults
from filmloom.queries import learning
from filmloom.queries.inputs import load_films_with_defaults
from filmloom.similarity.index import FilmVectors
from filmloom.sources.tables import load_stop_words, load_table
from tests.awkward_catalog import STOP_WORDS
from tests.brute_force import unit_vectors
from tests.comparing import collect_rows, collect_values
from tests.settings import broadcast_bytes
from tests.shuffles import shuffle_files


@pytest.fixture
def judged(table):
    """Return a factory for labeled pairs that score high for odd ids and low for even ids."""

    def make_pairs(labels):
        pairs = table(enumerate(labels), "pair_id bigint, judged_similar boolean")
        score = F.col("pair_id") % 2 * 0.5
        return pairs.withColumns(
            dict.fromkeys([*COMPONENT_WEIGHTS, "similarity_score"], score)
        )

    return make_pairs


def test_pair_model_beats_both_baselines_on_test_split(spark, sample_dir):
    pairs = learning.learned_pair_similarity(spark, sample_dir).toPandas()
    test = pairs[pairs.split == "test"]

    def brier_score(predicted):
        return ((predicted - test.judged_similar.astype(float)) ** 2).mean()

    base_rate = pairs[pairs.split == "train"].judged_similar.mean()
    assert brier_score(test.probability) < min(
        brier_score(test.similarity_score), brier_score(base_rate)
    )
    assert pairs.probability.between(0, 1).all()


def test_holdout_labels_do_not_leak_into_saved_model(judged, output):
    models = []
    for holdout_label in (True, False):
        labels = [holdout_label if n % 5 == 0 else n % 2 == 1 for n in range(50)]
        verdicts.learn_pair_similarity(judged(labels), output)
        models.append(verdicts.VerdictModel.load(output))
    assert models[0] == models[1]
    scored_df = judged([None, None]).withColumn("p", models[0].probability())
    assert collect_values(scored_df, "p", "pair_id") == pytest.approx([0, 1], abs=0.01)


@pytest.mark.parametrize(
    "verdict, expected", [(None, [0, 0.5]), (True, [1, 1]), (False, [0, 0])]
)
def test_pair_model_handles_unlabeled_or_single_class_input(
    judged, output, verdict, expected
):
    pairs = verdicts.learn_pair_similarity(judged([verdict] * 2), output)
    assert collect_values(pairs, "probability", "pair_id") == pytest.approx(
        expected, abs=0.01
    )


def test_genre_model_beats_majority_class_baseline_on_test_split(spark, sample_dir):
    rows = learning.missing_genre_prediction(spark, sample_dir).collect()
    train_counts = Counter(row.main_genre for row in rows if row.split == "train")
    test = [row for row in rows if row.split == "test"]
    baseline_errors = sum(
        row.main_genre != train_counts.most_common(1)[0][0] for row in test
    )
    assert (
        sum(row.main_genre != row.predicted_genre for row in test)
        <= 0.7 * baseline_errors
    )
    assert {row.predicted_genre for row in rows} <= set(train_counts)


def test_model_above_broadcast_threshold_is_not_shuffled_per_word(spark, table):
    rng = Random(0)
    words = [f"word{n}" for n in range(60)]
    rows = [
        (
            n,
            n,
            f"Genre {rng.randrange(30)}",
            " ".join([*rng.sample(words, 20), f"name{n}"]),
        )
        for n in range(1_500)
    ]
    films = table(rows, "line_no long, id long, genres string, description string")
    expected = collect_rows(genres.predict_genres(films, []))
    with broadcast_bytes(spark, 50_000), shuffle_files(spark) as shuffle_sizes:
        assert collect_rows(genres.predict_genres(films, [])) == expected
    assert sum(shuffle_sizes.values()) / len(rows) < 900


def test_genre_model_is_fit_on_training_rows_only(table):
    train = [
        (" War, Drama", "trench siege"),
        ("war", "siege"),
        (",Music", "piano ballad"),
    ] * 10
    rows = [(11 + 5 * n, *film) for n, film in enumerate(train)]
    rows += [
        (5, "Western", "piano piano"),
        (6, None, "The PIANO"),
        (7, " , ", "?"),
        (8, "War", ""),
    ]
    films = table(rows, "line_no bigint, genres string, description string")
    films = films.withColumn("id", F.col("line_no"))
    assert collect_rows(genres.predict_genres(films, STOP_WORDS).drop("id"))[:6] == [
        (5, "test", "western", "music"),
        (6, "missing", None, "music"),
        (7, "missing", None, "war"),
        (11, "train", "war", "war"),
        (16, "train", "war", "war"),
        (21, "train", "music", "music"),
    ]
    untrained_df = genres.predict_genres(films.where("line_no < 11"), STOP_WORDS)
    assert collect_values(untrained_df, "predicted_genre") == [None] * 3


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_clusters_are_compact_and_centroid_distances_are_correct(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = sorted(learning.film_text_clusters(spark, data_dir).collect())
    line_nos, vectors = unit_vectors(
        load_films_with_defaults(spark, data_dir), load_stop_words(spark, data_dir)
    )
    assert [row.line_no for row in rows] == line_nos
    assert [row.cluster_id is not None for row in rows] == vectors.any(axis=1).tolist()

    rows, vectors = [r for r in rows if r.cluster_id is not None], vectors[
        vectors.any(axis=1)
    ]
    labels = np.array([row.cluster_id for row in rows])
    assert list(dict.fromkeys(labels)) == list(range(20))
    centroids = [vectors[labels == label].mean(axis=0) for label in range(20)]
    distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_distances = distances[labels, np.arange(len(rows))]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-6)
    assert (assigned_distances <= distances.min(axis=0) + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum() <= 0.94 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_clusters_are_independent_of_input_partitioning(spark, awkward_dir):
    films = load_films_with_defaults(spark, awkward_dir)
    original, repartitioned = (
        collect_rows(clusters.cluster_films(df, FilmVectors.fit(df, STOP_WORDS), 5))
        for df in (films, films.repartition(7, "title"))
    )
    assert original == repartitioned


@pytest.mark.parametrize("distinct", [3, 21])
def test_no_empty_clusters_with_few_distinct_vectors(films, distinct):
    titles = ["t0"] * 200 + [f"t{n}" for n in range(distinct)]
    df = fill_defaults(films(*({"title": title} for title in titles)))
    labels = collect_values(
        clusters.cluster_films(df, FilmVectors.fit(df, [])), "cluster_id"
    )
    assert list(dict.fromkeys(labels)) == list(range(min(distinct, 20)))


def test_embeddings_relate_films_without_shared_words(table):
    rng = Random(3)
    topics = [[f"{topic}{n}" for n in range(12)] for topic in ("sea", "war", "song")]
    texts = ["sea0 sea1", "sea2 sea3", "war0 war1", None, "?"]
    texts += [" ".join(rng.sample(topics[n % 3], 4)) for n in range(150)]
    rows = [(n, n, None, text, None) for n, text in enumerate(texts)]
    films = table(
        rows, "line_no long, id long, title string, description string, genres string"
    )
    embeddings = dense_vectors.learn_film_vectors(films, STOP_WORDS, dimensions=3)

    sea, other_sea, war, *empty = collect_values(embeddings, "vector")[:5]
    assert np.dot(sea, sea) == pytest.approx(1, abs=1e-4)
    assert np.dot(sea, other_sea) > 0.9 and abs(np.dot(sea, war)) < 0.1
    assert empty == [None, None]
    nearest = collect_values(
        dense_vectors.find_related_films(embeddings, film_id=0, top_n=51), "id"
    )
    assert nearest == [1, *range(5, 155, 3)]


def test_exact_search_returns_nearest_neighbors_for_every_twentieth_id(spark, table):
    rng = np.random.default_rng(0)
    # Use few distinct vectors to force tie-breaking across blocks.
    distinct_vectors = (rng.integers(-4, 5, size=(12, 3)) / 8).tolist()
    ids = [*range(70), 20, None, -40, 20 * 2**55, 20 * 2**55 + 1]
    rows = [
        (line_no, key, distinct_vectors[line_no % 12])
        for line_no, key in enumerate(ids)
    ]
    vectors = table(
        [*rows, (99, 80, None)], "line_no long, id long, vector array<double>"
    )
    expected = []
    for line_no, key, query in rows:
        if key is not None and key % 20 == 0:
            top_k = sorted(
                (-np.dot(query, v), n, other) for n, other, v in rows if other != key
            )[:10]
            expected += [
                (line_no, key, rank, n, i, -s)
                for rank, (s, n, i) in enumerate(top_k, 1)
            ]

    single_block_df = learning.learned_vector_search(spark, "", vectors)
    assert sorted(map(tuple, single_block_df.collect())) == expected
    multi_block_df = vector_search.exact_search(
        vectors, F.col("id") % 20 == 0, block_rows=3
    )
    assert sorted(map(tuple, multi_block_df.collect())) == expected


def test_indexed_search_has_at_least_90_percent_recall(spark, sample_dir):
    vectors = learning.learned_film_vectors(spark, sample_dir)
    is_query = F.col("id") % 2 == 0
    exact, approx = (
        set(
            collect_rows(
                search(vectors, is_query), "query_line", "line_no", "similarity"
            )
        )
        for search in (vector_search.exact_search, vector_search.indexed_search)
    )
    assert len(approx) == len(exact) and 0.9 * len(exact) <= len(approx & exact) < len(
        exact
    )


def test_nearest_embeddings_share_held_out_genre(spark, sample_dir):
    films = load_table(spark, sample_dir, "films").dropna(
        subset=["genres", "description"]
    )
    masked_df = films.withColumn("genres", F.lit(""))
    embeddings = dense_vectors.learn_film_vectors(
        masked_df, load_stop_words(spark, sample_dir)
    )
    rows = embeddings.dropna(subset="vector").join(films, "line_no").collect()
    vectors = np.array([row.vector for row in rows])
    labels = np.array([row.genres.split(",")[0] for row in rows])
    nearest = (vectors @ vectors.T - 2 * np.eye(len(rows))).argmax(axis=1)
    assert (labels == labels[nearest]).mean() > 3 * np.equal.outer(
        labels, labels
    ).mean()


@pytest.mark.parametrize(
    "query",
    [
        learning.learned_pair_similarity,
        learning.missing_genre_prediction,
        learning.film_text_clusters,
        learning.learned_vector_search,
    ],
)
def test_empty_catalog_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_film_with_only_rare_words_gets_embedding(table):
    common_text = " ".join(f"word{n}" for n in range(5_000))
    rows = [
        (n, n, None, text, None)
        for n, text in enumerate(["zzyzx", common_text, common_text])
    ]
    films = table(
        rows, "line_no long, id long, title string, description string, genres string"
    )
    rare_vector, *_ = collect_values(
        dense_vectors.learn_film_vectors(films, []), "vector"
    )
    assert np.dot(rare_vector, rare_vector) == pytest.approx(1, abs=1e-4)
