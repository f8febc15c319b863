from random import Random

from filmloom.operators import user_picks, user_totals
from filmloom.operators.recommendations import (
    recommendation_candidates,
    top_recommendations,
)
from filmloom.sources.tables import SCHEMAS
from tests.comparing import collect_rows
from tests.shuffles import shuffle_files


def collect_recommendations(films, **preferences):
    top_df = top_recommendations(films, recommendation_candidates(films, preferences))
    return [row[1:] for row in collect_rows(top_df, "pick_rank", "line_no", "score")]


def test_score_ties_are_broken_by_rule_then_line_number(films):
    df = films(
        {"genres": "Drama"},
        {"genres": "Action"},
        {"genres": "War"},
        {"release_year": 2010},
    )
    assert collect_recommendations(df) == [(4, 0.5), (2, 0.4), (1, 0.4)]


def test_film_gets_max_score_and_tie_breaks_on_first_matching_rule(films):
    df = films(
        {"genres": "War", "director": "Ann"},
        {"genres": "Thriller", "director": "Ann"},
        {"genres": "War", "director": "Ann Lee", "release_year": 1950},
        {"genres": "Music", "release_year": 1950},
    )
    assert collect_recommendations(
        df,
        preferred_genres=["War"],
        preferred_directors=["Ann"],
        preferred_years=[1940, 1950],
    ) == [(2, 0.7), (1, 0.7), (3, 0.6), (4, 0.5)]


def test_duplicate_id_keeps_highest_scoring_row(films):
    df = films({"id": 7, "genres": "Drama"}, {"id": 7, "director": "Ann"}, {"id": None})
    assert collect_recommendations(df, preferred_directors=["Ann"]) == [(2, 0.7)]


def test_empty_genre_list_matches_all_and_empty_director_list_matches_none(films):
    df = films({"genres": "War", "director": "Ann"})
    assert collect_recommendations(df, preferred_genres=[], preferred_directors=[]) == [
        (1, 0.6)
    ]


def test_preferred_genre_boosts_low_ranked_film_by_preferred_director(films, table):
    genres = ["Music", "Music", "Music", "War", "War"]
    df = films(*({"genres": g, "director": d} for g, d in zip(genres, "AAABA")))
    users = [(1, ["War"], ["A"], None, 1), (2, None, ["A"], None, 1)]
    result = user_picks.recommend_for_users(
        table(users, SCHEMAS["user_preferences"]), df
    )
    assert collect_rows(result, "user_id", "id") == [(1, 5), (2, 1)]


def test_max_user_limit_returns_entire_catalog(films, table):
    df = films(*({"genres": "Drama", "director": "A"} for _ in range(1_100)))
    users = [(1, None, None, None, 2**31 - 1), (2, None, None, None, 2)]
    result = user_picks.recommend_for_users(
        table(users, SCHEMAS["user_preferences"]), df
    )
    all_films = [(1, n, n) for n in range(1, 1_101)]
    assert collect_rows(result, "user_id", "pick_rank", "id") == [
        *all_films,
        (2, 1, 1),
        (2, 2, 2),
    ]


def test_film_matching_multiple_preferred_directors_is_counted_once(films, table):
    df = films(*({"id": 7, "genres": "War", "director": name} for name in "ABC"))
    users = [
        (n, None, list(names), None, None)
        for n, names in enumerate(["ABC", "BC", "A", "Z"])
    ]
    totals = user_totals.candidate_totals(table(users, SCHEMAS["user_preferences"]), df)
    assert collect_rows(totals) == [(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 0)]


def test_totals_handle_edge_cases_and_shuffle_only_ids_of_general_candidates(
    spark, films, table, no_broadcasts
):
    general_candidates = [
        {"genres": "War, Drama", "director": Random(n).randbytes(200).hex()}
        for n in range(1_000)
    ]
    edge_cases = [
        {"id": 1, "genres": "War", "director": "Ann"},
        {"id": None, "genres": "War"},
        {"id": -1, "genres": "War", "director": "Ann", "release_year": 1950},
        {"id": -1, "genres": "Music", "director": "Bo", "release_year": 1980},
        {"id": -2, "genres": "War", "release_year": 1965},
        {"id": -3, "genres": "War", "release_year": 2000},
        {"id": -4, "genres": "War"},
        {"id": -5, "director": "Bo"},
    ]
    preference_cases = [
        (["War"], None, (1940, 1955), 4),
        (["War", "Drama"], None, (1975, 1985), 4),
        (["War", None], ["Bo"], None, 5),
        (["Music"], None, (1960, 1970), 2),
        (["Music"], None, (1990, None), 1),
        (["War, Drama"], ["Ann", "Bo"], None, 2),
        (["Drama"], [], None, 0),
        ([], None, None, 4),
        (None, None, None, 0),
    ]
    users = [
        (n, *preferences, None) for n, (*preferences, _) in enumerate(preference_cases)
    ]
    users = table(users, SCHEMAS["user_preferences"])
    with shuffle_files(spark) as shuffle_sizes:
        totals = collect_rows(
            user_totals.candidate_totals(users, films(*general_candidates, *edge_cases))
        )
    assert totals == [
        (n, 1_000 + added, added) for n, (*_, added) in enumerate(preference_cases)
    ]
    assert sum(shuffle_sizes.values()) / len(general_candidates) < 150
