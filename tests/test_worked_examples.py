"""Test queries on a small synthetic catalog against hand-computed or brute-force results."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmloom.queries import analysis, catalog, recommending, similarity
from filmloom.queries.inputs import load_films_with_defaults
from tests.awkward_catalog import write_tables
from tests.brute_force import cosine_matrix, leader_groups
from tests.comparing import assert_same_rows, collect_rows

COLUMNS = "line_no id title director genres release_year rating description".split()
FILMS = [
    (1, 1, "Red Fox", "Ann", "War, Drama", 1990, 8.0, "a fox flees the hunt"),
    (2, 2, " red fox", "Ann", "Drama,War", 1990, 12.0, "the hunt"),
    (3, 3, "Blue Sea", "Ann", "War, Drama", 2004, None, "waves"),
    (4, 4, "Blue Sea", "Bo", "drama, war", 2004, 5.0, "a fox at sea"),
    (5, 1, "Green Hill", "Bo", "War, Drama, Musical", 1975, 9.0, None),
    (6, None, "Night", "Cy", "Music", 1911, 3.0, "dark"),
    (7, 7, "Day", "Cy", "Musical", 1925, 4.0, "light"),
    (8, 8, "Dusk", None, None, 1935, 6.0, "dim"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    films = [dict(zip(COLUMNS, film)) for film in FILMS]
    timestamp = datetime(2024, 1, 1)
    change = {
        **films[0],
        "published_at": timestamp,
        "changed_at": timestamp,
        "withdrawn": False,
    }
    feed = [
        {**change, "change_id": n, "id": film_id}
        for n, film_id in enumerate([1, 20, 21, 21])
    ]
    feed[-1]["withdrawn"] = True
    pairs = [
        (1, 2, True),
        (2, 1, False),
        (1, 7, True),
        (1, 1, True),
        (1, 3, None),
        (1, 99, True),
    ]
    tables = {
        "films": films,
        "film_feed": feed,
        "film_pairs": [
            {"pair_id": n, "id_a": a, "id_b": b, "judged_similar": label}
            for n, (a, b, label) in enumerate(pairs)
        ],
        "similar_requests": [
            {"request_id": 0, "film_id": 1, "similarity_threshold": 0.2}
        ],
        "user_preferences": [
            {
                "user_id": 1,
                "preferred_directors": ["Bo", "Ann", "Bo"],
                "num_recommendations": 3,
            },
            {"user_id": 2, "preferred_directors": ["ann"]},
        ],
        "stop_words": [{"word": "the"}],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture
def run(spark, data_dir):
    def run_query(query, *columns, where="true"):
        return collect_rows(query(spark, data_dir).filter(where), *columns)

    return run_query


@pytest.fixture(scope="module")
def cleaned(spark, data_dir):
    return load_films_with_defaults(spark, data_dir).fillna({"description": ""})


@pytest.fixture(scope="module")
def cosines(cleaned):
    return cosine_matrix(cleaned, ["the"])[1]


def test_cosine_search(run, cosines):
    expected = [
        (f[0], float(c)) for f, c in zip(FILMS, cosines[0]) if f[1] != 1 and c >= 0.2
    ]
    assert len(expected) == 2
    assert_same_rows(run(similarity.cosine_search, "line_no", "similarity"), expected)


def test_description_similar_films(run, cleaned):
    _, matrix = cosine_matrix(
        cleaned, ["the"], columns=("title", "description"), bigrams=False
    )
    actual = run(
        similarity.description_similar_films, "match_rank", "line_no", "similarity"
    )
    assert_same_rows(actual, [(1, 2, float(matrix[0, 1])), (2, 4, float(matrix[0, 3]))])


def test_decade_similarity_trend(run, cosines):
    scores_by_decades = defaultdict(list)
    for a, b in combinations(range(len(FILMS)), 2):
        scores_by_decades[tuple(sorted(FILMS[n][5] // 10 * 10 for n in (a, b)))].append(
            cosines[a, b]
        )
    assert run(similarity.decade_similarity_trend) == [
        (*decades, len(scores), pytest.approx(np.mean(scores), abs=1e-9))
        for decades, scores in sorted(scores_by_decades.items())
    ]


def test_similarity_score_distribution(run):
    # Scores: film 2 = 1, film 3 = 0.5 + 0.1 / e ** 0.7, film 4 = film 3 - 0.2, all others < 0.01.
    expected = [(1, 0, 3, 6), (1, 3, 1, 3), (1, 5, 1, 2), (1, 9, 1, 1)]
    assert run(similarity.similarity_score_distribution) == expected


def test_similarity_threshold_evaluation(run):
    predicate = "measure = 'weighted' AND threshold_pct IN (0, 1, 100)"
    assert run(similarity.similarity_threshold_evaluation, where=predicate) == [
        ("weighted", 0, 2, 1, 0, 0, 2 / 3, 1.0),
        ("weighted", 1, 1, 1, 1, 0, 0.5, 0.5),
        ("weighted", 100, 1, 1, 1, 0, 0.5, 0.5),
    ]


def test_index_new_films(run, cosines):
    expected = [
        (20, f[0], f[1], float(c)) for f, c in zip(FILMS, cosines[0]) if c >= 0.8
    ]
    assert_same_rows(run(similarity.index_new_films), expected)


def test_groups_for_every_director(run, cleaned):
    expected = [
        (director, *member)
        for director in ("Ann", "Bo", "Cy")
        for member in leader_groups(
            cleaned.filter(F.col("director") == director), ["the"]
        )
    ]
    columns = (
        "director group_id line_no leader_line group_size similarity_score".split()
    )
    assert expected
    assert_same_rows(run(similarity.groups_for_every_director, *columns), expected)


def test_groups_for_every_genre(run, cleaned):
    mean_scores = Counter()
    for genre in ("War", "Drama", "war", "drama", "Music", "Musical", "Unknown"):
        members = leader_groups(
            cleaned.filter(F.col("genres").contains(genre)), ["the"]
        )
        for group_id, _, leader_line, size, score in members:
            mean_scores[
                genre, group_id, leader_line, FILMS[leader_line - 1][1], size
            ] += (float(score) / size)
    assert mean_scores
    assert_same_rows(
        run(similarity.groups_for_every_genre),
        [(*k, v) for k, v in mean_scores.items()],
    )


def test_director_filmography(run):
    assert run(analysis.director_filmography) == [
        (1, "Ann", 1990, 1, None, 3, 9.0),
        (2, "Ann", 1990, 2, 0, 3, 9.0),
        (3, "Ann", 2004, 3, 14, 3, 9.0),
        (4, "Bo", 2004, 1, None, 1, 5.0),
        (7, "Cy", 1925, 1, None, 1, 4.0),
        (8, "Unknown Director", 1935, 1, None, 1, 6.0),
    ]


def test_genre_trends_by_decade(run):
    assert run(analysis.genre_trends_by_decade, where="lower(genre) = 'war'") == [
        (1970, "War", 1, 1.0, None),
        (1990, "War", 2, 1.0, None),
        (2000, "War", 1, 0.5, 1.0),
        (2000, "war", 1, 0.5, 0.0),
    ]


def test_frequent_genre_sets(run):
    assert run(analysis.frequent_genre_sets) == [("drama,war", 2, 5, 5 / 8)]


def test_duplicate_titles(run):
    assert run(catalog.duplicate_titles) == [("red fox", "Ann", 1990, 2, 2, 1, [1, 2])]


def test_genre_analysis_every_genre(run):
    assert run(analysis.genre_analysis_every_genre, where="genre_filter = 'Music'") == [
        ("Music", "Drama", 1, 3, 3),
        ("Music", "Music", 1, 4, 3),
        ("Music", "Musical", 2, 1, 3),
        ("Music", "War", 1, 2, 3),
    ]


def test_top_rated_by_preferred_directors(run):
    expected = [(1, 1, 2, "Ann", 10.0), (1, 2, 1, "Ann", 8.0), (1, 3, 4, "Bo", 5.0)]
    assert run(recommending.top_rated_by_preferred_directors) == expected


def test_prolific_directors(run):
    assert run(analysis.prolific_directors) == [
        ("Ann", 3, 1990, 2004),
        ("Bo", 2, 1975, 2004),
    ]


def test_top_decades(run):
    # The only row from the 1910s has a null id, so it is excluded from the film count.
    expected = [(1, 1990, 2), (2, 2000, 2), (3, 1920, 1), (4, 1930, 1), (5, 1970, 1)]
    assert run(analysis.top_decades, "top_rank", "decade", "film_count") == expected
