from random import Random

import pytest
from pyspark.sql import functions as F

from filmloom.functions.scores import COMPONENT_WEIGHTS
from filmloom.queries import similarity
from filmloom.queries.inputs import load_films_with_defaults
from filmloom.similarity import weighted, weighted_lists
from tests.awkward_catalog import STOP_WORDS
from tests.comparing import collect_rows, collect_values


@pytest.fixture
def compare(films, table):
    """Return a function that computes one score component for film pairs differing in one column."""

    def score_component(column, component, value_pairs):
        films_df = films(*({column: value} for pair in value_pairs for value in pair))
        pairs_df = table(
            [(2 * n + 1, 2 * n + 2) for n in range(len(value_pairs))],
            "id_a long, id_b long",
        )
        return collect_values(
            weighted.score_pairs(pairs_df, films_df, STOP_WORDS),
            component,
            order="id_a",
        )

    return score_component


def test_scores_match_hand_computed_values(three_films, table):
    scored_df = weighted.score_pairs(
        table([(1, 2), (1, 3)], "id_a long, id_b long"), three_films, []
    )
    assert collect_rows(scored_df) == [
        pytest.approx((1, 2, 0.201993, 0, 0, 0.951229, 0.175920), abs=1e-6),
        pytest.approx((1, 3, 0.201993, 0.5, 1, 0.904837, 0.521281), abs=1e-6),
    ]


def test_titles_without_terms_match_only_if_equal(compare):
    pairs = [("It", "it"), ("It", " It"), ("It", "Memento"), ("", ""), (None, None)]
    assert compare("title", "title_similarity", pairs) == [1, 0, 0, 0, 0]


def test_genres_are_compared_as_lowercased_sets(compare):
    pairs = [("Action, Drama", "drama,DRAMA"), (",", ","), (None, "War")]
    assert compare("genres", "genre_similarity", pairs) == [0.5, 0, 0]


def test_year_zero_scores_zero_and_null_year_scores_null(compare):
    pairs = [(1999, 1999), (0, 0), (0, None), (1999, None), (2**31 - 1, -(2**31))]
    assert compare("release_year", "year_similarity", pairs) == [1, 0, 0, None, 0]


def test_search_threshold_is_inclusive(three_films):
    negated_keys = {"id": -F.col("id"), "line_no": -F.col("line_no")}
    duplicated_df = three_films.union(three_films.withColumns(negated_keys))
    assert collect_rows(
        weighted.score_against_target(duplicated_df, [], 1, 1.0), "id", "rating"
    ) == [(-1, 0)]


def test_search_applies_optional_limit_and_is_empty_for_unknown_film(three_films):
    scored_df = weighted.score_against_target(three_films, [], film_id=1, threshold=0)
    assert collect_values(weighted.top_similar(scored_df, 1), "id", "match_rank") == [3]
    assert collect_values(
        weighted.top_similar(scored_df, None), "id", "match_rank"
    ) == [3, 2]
    assert weighted.score_against_target(
        three_films, [], film_id=9, threshold=0
    ).isEmpty()


@pytest.fixture(scope="module")
def all_scores(spark, awkward_dir):
    """Return all candidates for each film in the edge-case catalog, ordered by rank."""
    films = load_films_with_defaults(spark, awkward_dir)
    request_values = (
        films.select("id")
        .dropna()
        .distinct()
        .select("id", "id", F.lit(0.0), F.lit(1_000))
    )
    requests = request_values.toDF(
        "request_id", "film_id", "similarity_threshold", "top_n"
    )
    return collect_rows(
        weighted.run_search_requests(requests, films, STOP_WORDS).drop("title")
    )


@pytest.mark.parametrize(
    "threshold, top_n", [(0.0, 400), (0.5, 3), (0.61, 400), (0.9, 2)]
)
def test_similar_films_for_all_matches_unpruned_search(
    spark, awkward_dir, all_scores, threshold, top_n
):
    films = load_films_with_defaults(spark, awkward_dir)
    result_df = weighted_lists.similar_films_for_all(
        films, STOP_WORDS, threshold, top_n
    )
    assert collect_rows(result_df) == [
        row for row in all_scores if row[1] <= top_n and row[4] >= threshold
    ]


def test_pruning_handles_long_titles_repeated_words_and_arbitrary_genres(films):
    rng = Random(0)
    words = [f"w{n}" for n in range(150)]
    base_titles = [
        rng.choices(words[:size], k=size) for size in (1, 2, 3, 5, 12, 25, 30, 60, 120)
    ]
    base_titles.append(words[:70] + words[:2] * 8)

    def make_random_film():
        base_title = rng.choice(base_titles)
        title_words = base_title[rng.randrange(len(base_title) // 2 + 1) :]
        return {
            "title": " ".join(
                title_words + rng.sample(words, rng.choice([0, 0, 1, 20]))
            ),
            "genres": ",".join(rng.sample("ABCDE", rng.randrange(6))),
            "director": rng.choice("XXY"),
            "release_year": rng.choice([2000, 2001]),
        }

    catalog = films(*(make_random_film() for _ in range(120)))
    request_values = catalog.select("id", "id", F.lit(0.7), F.lit(120))
    requests = request_values.toDF(
        "request_id", "film_id", "similarity_threshold", "top_n"
    )
    expected = collect_rows(
        weighted.run_search_requests(requests, catalog, []).drop("title")
    )
    assert len(expected) > 50
    assert (
        collect_rows(weighted_lists.similar_films_for_all(catalog, [], 0.7, 120))
        == expected
    )


def test_same_director_pairs_sharing_one_title_word_are_pruned(films, monkeypatch):
    titles = [f"first{a} second{b}" for a in range(20) for b in range(20)]
    titles += [
        " ".join(f"first{n % 20} own{a}x{n}" for n in range(30)) for a in range(5)
    ]
    shared_fields = {"director": "Ann", "genres": "Drama", "release_year": 2000}
    original_title_candidates = weighted_lists._title_candidates
    candidate_counts = []

    def spy_title_candidates(profiles):
        candidate_counts.append(
            (pairs := original_title_candidates(profiles))
            .filter("kind_a != kind_b")
            .count()
        )
        return pairs

    monkeypatch.setattr(weighted_lists, "_title_candidates", spy_title_candidates)
    weighted_lists.similar_films_for_all(
        films(*({"title": t, **shared_fields} for t in titles)), []
    )
    assert candidate_counts[0] < len(titles)


def test_only_films_with_similar_profile_are_ranked(films, monkeypatch):
    shared_fields = {"director": "Ann", "genres": "Drama", "release_year": 2000}
    titles = ["Red River", "Red River", *(f"alone{n}" for n in range(50))]
    original_shared_lists = weighted_lists._shared_lists
    ranked_ids = set()

    def spy_shared_lists(targets, profile_pairs, candidates, *limits):
        ranked_ids.update(
            collect_rows(targets, "film_id"), collect_rows(candidates, "id")
        )
        return original_shared_lists(targets, profile_pairs, candidates, *limits)

    monkeypatch.setattr(weighted_lists, "_shared_lists", spy_shared_lists)
    weighted_lists.similar_films_for_all(
        films(*({"title": t, **shared_fields} for t in titles)), []
    )
    assert ranked_ids == {(1,), (2,)}


def test_edge_case_rows_are_matched_with_reused_profile_shuffle(
    films, no_broadcasts, monkeypatch
):
    base_film = {
        "title": "Red River",
        "director": "Ann",
        "genres": "Drama",
        "release_year": 2000,
    }
    edge_cases = [
        {"title": "Alone"},
        {"id": 1},
        {"id": None},
        {},
        {"release_year": None},
        {"title": None},
    ]
    original_similar_kinds = weighted_lists._similar_kinds
    plans = []

    def spy_similar_kinds(*args):
        (pairs := original_similar_kinds(*args)).collect()
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return pairs

    monkeypatch.setattr(weighted_lists, "_similar_kinds", spy_similar_kinds)
    films_df = films(
        *(
            {**base_film, **overrides}
            for overrides in [*edge_cases, {"title": "Red River Blues"}]
        )
    )
    assert collect_rows(
        weighted_lists.similar_films_for_all(films_df, []), "film_id", "line_no"
    ) == [
        (4, 2),
        (4, 3),
        (4, 7),
        (7, 2),
        (7, 3),
        (7, 4),
    ]
    assert any(
        "ReusedExchange" in line and "kind_b" in line for line in plans[0].splitlines()
    )


def test_scores_are_between_0_and_1_without_tolerance(spark, sample_dir):
    scored_df = similarity.weighted_similarity(spark, sample_dir)
    rows = collect_rows(scored_df, *COMPONENT_WEIGHTS, "similarity_score")
    scores = {value for row in rows for value in row} - {None}
    assert (min(scores), max(scores)) == (0.0, 1.0)
