from datetime import datetime

import pytest

from filmloom.operators.history import VERSION_COLUMNS, film_history, films_as_of
from filmloom.plans import reports
from filmloom.sources.scratch import materialize
from filmloom.sources.tables import load_table
from tests.awkward_catalog import write_tables
from tests.comparing import collect_rows

MARCH, APRIL, MAY = (datetime(2024, month, 1) for month in (3, 4, 5))


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    def make_change(change_id, film_id, changed_at, title=None):
        film = {
            "id": film_id,
            "title": title,
            "genres": "War",
            "withdrawn": title is None,
        }
        return {
            "change_id": change_id,
            "changed_at": changed_at,
            "published_at": MAY,
            **film,
        }

    films = [{"line_no": n, "id": n % 2 + 1, "title": f"Line {n}"} for n in range(3)]
    # Out-of-order change feed with a duplicate event, a timestamp tie, a delete and a null film id.
    feed = [
        make_change(5, 1, APRIL),
        make_change(9, 1, MARCH, "Final"),
        make_change(8, 1, MARCH, "Draft"),
    ]
    feed += [
        feed[1],
        make_change(6, 3, APRIL, "New"),
        make_change(7, None, MARCH, "Stray"),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("history"), {"films": films, "film_feed": feed}
    )
    tables = (load_table(spark, data_dir, name) for name in ("films", "film_feed"))
    return materialize(film_history(*tables))


def test_versions_follow_change_order_with_contiguous_validity_periods(history):
    assert collect_rows(history, *VERSION_COLUMNS, "title") == [
        (1, 0, None, False, None, MARCH, "Line 0"),
        (1, 1, 8, False, MARCH, MARCH, "Draft"),
        (1, 2, 9, False, MARCH, APRIL, "Final"),
        (1, 3, 5, True, APRIL, None, None),
        (2, 0, None, False, None, None, "Line 1"),
        (3, 1, 6, False, APRIL, None, "New"),
    ]


@pytest.mark.parametrize(
    "moment, titles",
    [
        (datetime(2020, 1, 1), [(1, "Line 0"), (2, "Line 1")]),
        (MARCH, [(1, "Final"), (2, "Line 1")]),
        (APRIL, [(2, "Line 1"), (3, "New")]),
    ],
)
def test_films_as_of_returns_point_in_time_snapshot(history, moment, titles):
    assert collect_rows(films_as_of(history, moment), "id", "title") == titles


def test_reports_run_on_historical_snapshot(history):
    genres_df = reports.genre_report(films_as_of(history, MARCH))["top_genres"]
    assert collect_rows(genres_df, "top_rank", "genre") == [(1, "War"), (2, "Unknown")]
