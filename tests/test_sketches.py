from collections import Counter, defaultdict

import pytest

from filmloom.operators import sketches
from filmloom.queries import analysis
from filmloom.queries.inputs import load_main_films
from filmloom.sources.tables import load_stop_words, load_table
from tests.brute_force import extract_terms


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_summary_is_within_tolerance_of_exact_values(spark, data_dir):
    films_by_scope = defaultdict(list, all=load_main_films(spark, data_dir).collect())
    for film in films_by_scope["all"]:
        films_by_scope["unknown" if film.decade is None else str(film.decade)].append(
            film
        )
    summary = analysis.approx_dataset_summary(spark, data_dir).collect()
    assert sorted(row.scope for row in summary) == sorted(films_by_scope)
    for scope, total, *estimates, median in summary:
        films = films_by_scope[scope]
        assert total == len(films)
        for column, estimate in zip(("id", "director", "clean_title"), estimates):
            exact_count = len({film[column] for film in films} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.03)
        durations = [
            film.duration_mins for film in films if film.duration_mins is not None
        ]
        assert median in (durations or [None])
        below = sum(d < median for d in durations)
        above = sum(d > median for d in durations)
        assert max(below, above) <= 0.51 * len(durations)


def assert_within_bounds(result, films, stop_words, inverse_support):
    texts = (film.description or "" for film in films.collect())
    exact_counts = Counter(
        term for text in texts for term in extract_terms(text, stop_words)
    )
    threshold = exact_counts.total() / inverse_support
    rows = result.collect()
    assert {row.term for row in rows} >= {
        term for term, count in exact_counts.items() if count >= threshold
    }
    for term, estimate, total in rows:
        assert total == exact_counts.total()
        assert exact_counts[term] >= threshold / 2
        assert abs(estimate - exact_counts[term]) <= threshold / 2


def test_approx_vocabulary_includes_all_frequent_terms(spark, data_dir):
    films = load_table(spark, data_dir, "films")
    stop_words = load_stop_words(spark, data_dir)
    assert_within_bounds(
        analysis.approx_vocabulary(spark, data_dir), films, stop_words, 5_000
    )


def test_error_bounds_hold_when_rare_terms_exceed_sketch_capacity(table):
    texts = [f"often{n % 7} rare{n} seldom{n % 40} unique{n}" for n in range(5_000)]
    films = table(enumerate(texts), "line_no bigint, description string")
    assert_within_bounds(
        sketches.approx_frequent_terms(films, [], one_in=50), films, [], 50
    )
