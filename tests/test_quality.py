import math

from pyspark.sql import functions as F

from filmloom.operators import quality
from tests.comparing import collect_rows


def failures(films):
    return collect_rows(
        quality.run_checks(films).filter("status = 'FAIL'"), "check_name", "message"
    )


def test_valid_table_passes_all_nine_checks(three_films):
    summary = quality.quality_report(three_films.drop("country"))["summary"].first()
    assert summary.asDict() == {
        "total_checks": 9,
        "passed_checks": 9,
        "failed_checks": 0,
        "total_rows": 3,
        "total_columns": 5,
        "duplicate_rows": 0,
    }


def test_counts_null_and_out_of_range_values(films):
    years = [1899, 1900, 2030, 2031, None]
    df = films(*({"release_year": year, "id": year} for year in years))
    assert failures(df) == [
        ("no_nulls_id", "1 null values found in id"),
        ("no_nulls_title", "5 null values found in title"),
        ("year_range", "3 years outside valid range (1900-2030)"),
    ]


def test_skips_value_checks_for_missing_column(three_films):
    df = three_films.drop("release_year").withColumn("id", F.col("id").cast("string"))
    assert quality.run_checks(df).count() == 8
    assert failures(df) == [
        ("column_exists_release_year", "Column release_year missing"),
        ("id_data_type", "ID column has incorrect type: string"),
    ]


def test_duplicates_are_detected_by_value_not_concatenated_text(table):
    values = [
        ("a", None, math.nan),
        (None, "a", math.nan),
        ("a", "", math.nan),
        ("a", "null", math.nan),
        ("a", None, math.nan),
        ("a", "b", 0.0),
        ("a", "b", -0.0),
        ('a","b', None, 0.0),
    ]
    df = table(
        [(line_no, *row) for line_no, row in enumerate(values)],
        "line_no bigint, x string, y string, rating double",
    )
    assert collect_rows(quality.duplicate_rows(df), "line_no", "first_line") == [
        (4, 0),
        (6, 5),
    ]
