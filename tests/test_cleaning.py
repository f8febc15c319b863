import math
from datetime import date, datetime

import pytest

from filmloom.operators import cleaning
from tests.comparing import collect_rows, collect_values


def make_single_column_df(table, column_ddl, values):
    return table(enumerate(values), f"line_no bigint, {column_ddl}")


def test_defaults_replace_nulls_but_not_empty_strings(films):
    filled_df = cleaning.fill_defaults(
        films({}, {"title": "", "director": " ", "genres": ""})
    )
    assert collect_rows(
        filled_df, "line_no", "title", "director", "genres", "country"
    ) == [
        (1, "Unknown Title", "Unknown Director", "Unknown", "Unknown"),
        (2, "", " ", "", "Unknown"),
    ]


def test_error_lists_missing_required_columns(films):
    with pytest.raises(ValueError, match="director, country"):
        cleaning.clean_films(films({}).drop("country", "director"))


def test_allows_missing_optional_columns(films):
    main_df = cleaning.main_dataset(films({}).drop("release_year"))
    assert not {"rating", "release_year", "decade"} & set(main_df.columns)
    assert main_df.count() == 1


def test_generates_ids_in_line_order_only_if_column_is_missing(films):
    df = films(
        {"line_no": 90, "id": None}, {"line_no": -5}, {"line_no": 7}
    ).repartition(3)
    assert collect_values(cleaning.generate_id(df), "id") == [2, 3, None]
    assert collect_values(cleaning.generate_id(df.drop("id")), "id") == [1, 2, 3]


def test_parses_release_year_from_date_or_falls_back_to_default(table):
    expected = {
        "1999-03-31": 1999,
        " 1987-01-02 ": 1987,
        "1950-06-01T12:00": 1950,
        "0001-01-01": 1,
        "1999-02-30": 2000,
        "0000-01-01": 2000,
        "1999": 2000,
        "14/06/1999": 2000,
        None: 2000,
    }
    dates_df = make_single_column_df(table, "release_date string", expected)
    years = collect_values(cleaning.release_year_from_date(dates_df), "release_year")
    assert years == list(expected.values())


def test_accepts_additional_date_formats(table):
    dates_df = make_single_column_df(
        table, "release_date string", ["14/06/1999", "1987-01-02", "31/02/1999"]
    )
    years_df = cleaning.release_year_from_date(dates_df, ["dd/MM/yyyy"])
    assert collect_values(years_df, "release_year") == [1999, 1987, 2000]


@pytest.mark.parametrize(
    ("data_type", "values", "years"),
    [
        ("bigint", [1999, None, 2**40], [1999, None, None]),
        ("double", [1999.0, math.nan], [1999, None]),
        ("date", [date(1999, 3, 31)], [1999]),
        ("timestamp_ntz", [datetime(1999, 12, 31, 23)], [1999]),
        ("string", ["c. 1999", "14/06/1999", "199", "TBA"], [1999, 1999, None, None]),
    ],
)
def test_normalizes_year_of_any_type_to_integer(table, data_type, values, years):
    normalized_df = cleaning.normalize_year(
        make_single_column_df(table, f"release_year {data_type}", values)
    )
    assert collect_values(normalized_df, "release_year") == years


def test_ratings_are_parsed_strictly_and_clamped(table):
    expected = {
        "-1": 0,
        "11": 10,
        " 7.5 ": 7.5,
        "7e0": 7,
        "8d": 0,
        "7,5": 0,
        "nan": 0,
        None: 0,
    }
    ratings_df = cleaning.clean_rating(
        make_single_column_df(table, "rating string", expected)
    )
    assert collect_values(ratings_df, "rating") == list(expected.values())


def test_derived_columns(films):
    main_df = cleaning.main_dataset(
        films(
            {"title": "\t ÉTÉ  Noir\xa0", "genres": "Drama,", "release_year": -1},
            {"genres": "", "release_year": 1999},
            {"title": "X", "genres": "Action, Sci-Fi, Thriller"},
        )
    )
    assert collect_rows(main_df, "line_no", "decade", "genre_count", "clean_title") == [
        (1, -10, 2, "été  noir"),
        (2, 1990, 1, "unknown title"),
        (3, None, 3, "x"),
    ]
    assert collect_rows(cleaning.main_dataset(main_df)) == collect_rows(main_df)
