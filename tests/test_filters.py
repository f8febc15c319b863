import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from filmloom.operators import filters, saved_queries
from filmloom.operators.cleaning import main_dataset
from filmloom.operators.saved_queries import count_saved_query_matches
from filmloom.queries import analysis
from filmloom.queries.analysis_sql import BATCH_CUSTOM_QUERIES
from filmloom.queries.inputs import load_main_films
from filmloom.sources.outputs import write_table
from filmloom.sources.tables import SCHEMAS, load_table
from tests.comparing import assert_matches_sql, collect_values


@pytest.fixture
def matching(table):
    df = table(
        [
            (1, "The Été", 1999, True, date(1999, 1, 1)),
            (2, "the end\r", 2000, False, date(2000, 1, 1)),
            (3, None, None, None, None),
        ],
        "line_no bigint, title string, year int, adult boolean, day date",
    )

    def get_matching_lines(*conditions):
        condition_dicts = [
            dict(zip(("column", "operator", "value"), entry)) for entry in conditions
        ]
        return collect_values(filters.filter_conditions(df, condition_dicts), "line_no")

    return get_matching_lines


@pytest.mark.parametrize(
    ("condition", "lines"),
    [
        (("year", "equals", 1999), [1]),
        (("year", "equals", "1999"), []),
        (("title", "equals", None), []),
        (("adult", "in", [False, None]), [2, 3]),
        (("year", "in", ["x", 2000.0]), [2]),
        (("year", "in", []), []),
        (("year", "between", (1999, 2000)), [1, 2]),
        (("year", "between", [2000, 1999]), []),
        (("year", "greater_than", 1999), [2]),
        (("year", "less_than", 1999.5), [1]),
        (("day", "less_than", date(2000, 1, 1)), [1]),
        (("title", "contains", "The"), [1]),
        (("title", "contains", r"^\w+ \w+$"), [1]),
        (("title", "not_contains", "The"), [2, 3]),
    ],
)
def test_operators(matching, condition, lines):
    assert matching(condition) == lines


def test_conditions_are_anded_and_empty_list_keeps_all_rows(matching):
    assert matching(("year", "less_than", 2001), ("adult", "equals", True)) == [1]
    assert matching() == [1, 2, 3]


@pytest.mark.parametrize(
    "condition",
    [
        ("year", "greater_than", "high"),
        ("year", "between", [1990]),
        ("title", "in", "The"),
        ("year", "contains", "9"),
        ("title", "contains", "(open"),
    ],
)
def test_rejects_invalid_operands(matching, condition):
    with pytest.raises(filters.InvalidCondition):
        matching(condition)


def test_unknown_columns_and_operators_are_skipped_with_a_warning(matching, caplog):
    assert matching(("Year", "equals", 1), ("year", "like", 1)) == [1, 2, 3]
    assert "'Year'" in caplog.messages[0] and "'like'" in caplog.messages[1]


def test_genre_and_director_filters_use_regex_search(films):
    df = films({"genres": "Musical", "director": "Ann Lee"}, {"genres": "War"}, {})
    assert collect_values(filters.filter_genre(df, "Music|Western"), "id") == [1]
    assert collect_values(filters.filter_director(df, "Lee"), "id") == [1]
    assert collect_values(filters.filter_genre(df, ""), "id") == [1, 2, 3]


def test_predicate_pushdown_and_column_pruning(three_films, output, capsys):
    conditions = [
        {"column": "director", "operator": "in", "value": ["Ann", "Bo"]},
        {"column": "genres", "operator": "contains", "value": "War|^Noir"},
        {"column": "release_year", "operator": "greater_than", "value": 1979},
    ]
    stored_df = write_table(main_dataset(three_films), output)
    filters.filter_conditions(stored_df, conditions).select("id").explain("formatted")
    plan_fields = dict(
        line.partition(": ")[::2] for line in capsys.readouterr().out.splitlines()
    )
    for predicate in (
        "In(director",
        "StringContains(genres,War)",
        "GreaterThan(release_year,1979)",
    ):
        assert predicate in plan_fields["PushedFilters"]
    assert "title" not in plan_fields["ReadSchema"]


def test_saved_query_counts_match_sql_across_multiple_scans(spark, awkward_dir):
    queries_df = load_table(spark, awkward_dir, "saved_queries")
    films_df = main_dataset(load_table(spark, awkward_dir, "films"))
    counts_df = count_saved_query_matches(queries_df, films_df, queries_per_scan=50)
    assert_matches_sql(counts_df, BATCH_CUSTOM_QUERIES, awkward_dir)


@pytest.fixture(params=[500, 2], ids=["inline", "indexed"])
def totals(request, table):
    """Return a function that runs each condition as a saved query and counts its matches."""

    def count_matches(films_df, *conditions):
        queries_df = table(
            [(n, [condition]) for n, condition in enumerate(conditions)],
            SCHEMAS["saved_queries"],
        )
        counts_df = count_saved_query_matches(
            queries_df, films_df, queries_per_scan=request.param
        )
        return collect_values(counts_df, "total_films_found", "query_id")

    return count_matches


def test_regex_with_repeated_group_matches_to_end_of_long_text(table, totals):
    texts = ["a line\n" * 6_000 + "ransom", "a line\n" * 6_000, None]
    films_df = table(enumerate(texts), "line_no long, description string")
    regex_conditions = [
        ("description", op, [r"^(.|\n)*ransom"]) for op in ("contains", "not_contains")
    ]
    assert totals(
        films_df, *regex_conditions, ("description", "contains", ["line"])
    ) == [1, 2, 2]


def test_decimal_operands_compare_exactly_with_large_integers(table, totals):
    films_df = table(
        enumerate([2**53, 2**53 + 1, 2**63 - 1, -(2**63)]), "line_no long, id long"
    )
    expected = {
        ("equals", "9007199254740993.0"): 1,
        ("in", "9007199254740992.5", "90071992547409930e-1"): 1,
        ("greater_than", "9007199254740992.5"): 2,
        ("between", "9007199254740992.000001", "9223372036854775806.9"): 1,
        ("less_than", "9223372036854775808"): 4,
        ("greater_than", "-1e999999999999999999999"): 4,
    }
    conditions = [("id", op, operands) for op, *operands in expected]
    assert totals(films_df, *conditions) == list(expected.values())


def test_saved_conditions_handle_numeric_and_string_edge_cases(table, totals):
    rows = [
        (math.nan, "abcdefg"),
        (-0.0, "abcd"),
        (math.inf, "é\n🎬"),
        (-7.5, ""),
        (None, None),
    ]
    films_df = table(
        [(n, *row) for n, row in enumerate(rows)], "line_no long, x double, t string"
    )
    expected = {
        ("x", "in", "0", "-0", "NaN", None): 2,
        ("x", "greater_than", "-7.5"): 2,
        ("x", "between", "-1e999", "1e999"): 3,
        ("x", "between", "1", "-8"): 0,
        ("x", "less_than", "low"): None,
        ("t", "greater_than", "abcde"): 2,
        ("t", "between", "", "abcd"): 2,
        ("t", "contains", ""): 4,
        ("t", "contains", "\n🎬"): 1,
        ("t", "contains", "abcdeg"): 0,
        ("t", "not_contains", "cd"): 3,
        ("t", "contains", "^bc|fg|^é|ef"): 2,
        ("t", "contains", "^abcde"): 1,
        ("t", "not_contains", "x|"): 1,
        ("t", "contains", "b^|d$"): 1,
    }
    conditions = [(column, op, operands) for column, op, *operands in expected]
    assert totals(films_df, *conditions) == list(expected.values())


def test_matches_thousands_of_saved_queries_without_per_query_binding(
    spark, table, monkeypatch
):
    monkeypatch.delattr(saved_queries, "bind_saved_query")
    title = F.format_string("part %d", F.col("id") % 2).alias("title")
    films_df = spark.range(20_000).select(F.col("id").alias("line_no"), "id", title)
    conditions = (
        [
            ("id", "between", [str(4 * n), str(4 * n + n % 4)]),
            ("title", "not_contains", ["t 0"]),
        ]
        for n in range(5_000)
    )
    queries_df = table(enumerate(conditions), SCHEMAS["saved_queries"])
    counts_df = count_saved_query_matches(queries_df, films_df)
    assert (
        collect_values(counts_df, "total_films_found", "query_id")
        == [0, 1, 1, 2] * 1_250
    )


def test_nan_is_not_greater_than_any_number(table):
    df = table(enumerate([math.nan, 9.0, math.inf]), "line_no long, rating double")
    condition = {"column": "rating", "operator": "greater_than", "value": 8}
    assert collect_values(filters.filter_conditions(df, [condition]), "line_no") == [
        1,
        2,
    ]


@pytest.mark.parametrize(
    "condition",
    [
        ("country", "equals", "Unknown"),
        ("director", "not_contains", "Unknown"),
        ("genres", "in", [None, "Unknown"]),
        ("rating", "equals", 10),
        ("rating", "between", [0, 0.5]),
    ],
)
def test_prefilter_keeps_films_that_match_only_after_cleaning(
    spark, sample_dir, condition
):
    conditions = [dict(zip(("column", "operator", "value"), condition))]
    full_df = load_main_films(spark, sample_dir)
    prefiltered_df = load_main_films(spark, sample_dir, conditions)
    expected = filters.filter_conditions(full_df, conditions).count()
    assert 0 < expected == filters.filter_conditions(prefiltered_df, conditions).count()


@pytest.mark.parametrize(
    "query, pushed",
    [
        (analysis.custom_query, "GreaterThan(rating,8.0)"),
        (analysis.custom_query_directors, "In(director"),
        (
            analysis.custom_query_skipped_conditions,
            "Or(EqualTo(country,Unknown),IsNull(country))",
        ),
        (
            lambda *args: load_main_films(
                *args, filters.pattern_conditions("genres", "War")
            ),
            "Contains(genres",
        ),
    ],
)
def test_conditions_on_cleaned_columns_are_pushed_down(
    spark, sample_dir, capsys, query, pushed
):
    query(spark, sample_dir).explain("formatted")
    assert (
        pushed
        in capsys.readouterr().out.partition("PushedFilters: ")[2].splitlines()[0]
    )
