from filmloom.operators import statistics, trends
from filmloom.operators.genre_membership import folder_membership
from tests.comparing import collect_rows, collect_values


def test_tied_genres_rank_by_first_appearance(films):
    texts = ["Action, Sci-Fi", "Action, Sci-Fi, Thriller", "Adventure, Drama, Sci-Fi"]
    texts += ["Action, Crime, Drama", "Mystery, Thriller"]
    df = films(*({"genres": text} for text in texts)).repartition(4)
    top_df = statistics.top_genres(statistics.genre_distribution(df), limit=6)
    assert collect_values(top_df, "genre", "top_rank") == [
        "Action",
        "Sci-Fi",
        "Thriller",
        "Drama",
        "Adventure",
        "Crime",
    ]


def test_duplicate_genre_cooccurs_with_itself(films):
    pairs = statistics.genre_cooccurrence(films({"genres": "Drama, Action, Drama"}, {}))
    assert collect_rows(statistics.top_genre_pairs(pairs), "label", "pair_count") == [
        ("Action & Drama", 2),
        ("Drama & Drama", 1),
    ]


def test_summaries_use_raw_genre_tokens_unless_stripped(films):
    df = films(
        {"genres": "Drama", "release_year": 1990},
        {"genres": "Action, Drama,", "release_year": 1999, "id": None},
    )
    assert collect_rows(statistics.dataset_summary(df)) == [(2, 4, 2, 0, 1990, 1999)]
    tokens = ["", " Drama", "Action", "Drama"]
    assert collect_rows(statistics.decade_statistics(df)) == [(1990, 1, tokens)]
    assert collect_rows(statistics.decade_statistics(df, strip=True)) == [
        (1990, 1, tokens[2:])
    ]


def test_statistics_match_for_preaggregated_and_raw_input(three_films):
    counts_df = statistics.aggregate_counts(
        three_films, "genres", "director", "release_year"
    )
    for statistic in (
        statistics.total_films,
        statistics.genre_distribution,
        statistics.director_statistics,
        statistics.films_per_year,
    ):
        assert collect_rows(statistic(counts_df)) == collect_rows(
            statistic(three_films)
        )


def test_musical_matches_music_by_substring_but_not_by_token(films):
    df = films({"genres": "Music"}, {"genres": "Musical, A & B, A and B"})
    token_matches = [("A_and_B", 2), ("Music", 1), ("Musical", 2)]
    assert collect_rows(folder_membership(df, "token"), "genre", "id") == token_matches
    assert collect_rows(folder_membership(df), "genre", "id") == sorted(
        [*token_matches, ("Music", 2)]
    )


def test_median_is_exact_within_and_across_buckets(table):
    ratings = {
        "near": [1.0, 7.0001, 7.0003, 9.0],
        "far": [2.0, 20.0],
        "odd": [1.0, 1.0, 5.0],
    }
    rows = [(genre, rating) for genre, values in ratings.items() for rating in values]
    result = trends.genre_rating_statistics(
        table([*rows, ("none", None)], "genres string, rating double")
    )
    medians = {"near": (7.0001 + 7.0003) / 2, "far": 6.0, "odd": 1.0, "none": None}
    assert dict(collect_rows(result, "genre", "median_rating")) == medians
