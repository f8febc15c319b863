"""Data quality: schema and row checks, duplicate detection and quarantine reasons."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from filmloom.functions.films import (
    FIRST_YEAR,
    LAST_YEAR,
    clean_title,
    is_implausible_year,
    row_digest,
    extract_year,
)
from filmloom.sources.reports import Report
from filmloom.scaling.joins import lookup
from filmloom.sources.scratch import materialize

REQUIRED_COLUMNS = ("id", "title", "release_year", "genres", "director")
NON_NULL_COLUMNS = ("id", "title")


@dataclass(frozen=True)
class RowCheck:
    """A row-level validation rule with its pass and fail messages."""

    name: str
    is_bad: Column
    passed: str
    failed: str


def status(passed: Column) -> Column:
    """Map a boolean column to ``PASS`` or ``FAIL``."""
    return F.when(passed, "PASS").otherwise("FAIL")


def schema_checks(films: DataFrame) -> list[tuple[str, bool, str]]:
    """Check the required columns and the id type, returning ``(name, passed, message)`` tuples."""
    checks = []
    for name in REQUIRED_COLUMNS:
        exists = name in films.columns
        message = f"Column {name} {'exists' if exists else 'missing'}"
        checks.append((f"column_exists_{name}", exists, message))
    if "id" in films.columns:
        id_type = films.schema["id"].dataType
        is_integral = isinstance(id_type, IntegralType)
        detail = (
            "correct integer type"
            if is_integral
            else f"incorrect type: {id_type.simpleString()}"
        )
        checks.append(("id_data_type", is_integral, f"ID column has {detail}"))
    return checks


def row_checks(films: DataFrame) -> list[RowCheck]:
    """Build the row-level checks. Checks on missing columns are skipped, not failed."""
    checks = [
        RowCheck(
            f"no_nulls_{name}",
            F.col(name).isNull(),
            passed=f"No null values in {name}",
            failed=f"%d null values found in {name}",
        )
        for name in NON_NULL_COLUMNS
        if name in films.columns
    ]
    if "release_year" in films.columns:
        year = extract_year(
            F.col("release_year"), films.schema["release_year"].dataType
        )
        range_label = f"valid range ({FIRST_YEAR}-{LAST_YEAR})"
        pass_message = f"All years are within {range_label}"
        fail_message = f"%d years outside {range_label}"
        checks.append(
            RowCheck(
                "year_range", is_implausible_year(year), pass_message, fail_message
            )
        )
    return checks


def _check_results(films: DataFrame) -> Column:
    """Build the array of check results. Expects a failure count column named for each row check."""

    def build_result(
        name: str, passed: Column, bad_rows: Column, message: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            status(passed).alias("status"),
            bad_rows.cast("bigint").alias("bad_rows"),
            message.alias("message"),
        )

    results = [
        build_result(name, F.lit(passed), F.lit(None), F.lit(message))
        for name, passed, message in schema_checks(films)
    ]
    for check in row_checks(films):
        bad_rows = F.col(check.name)
        message = F.when(bad_rows == 0, check.passed).otherwise(
            F.format_string(check.failed, bad_rows)
        )
        results.append(build_result(check.name, bad_rows == 0, bad_rows, message))
    return F.array(*results)


def _content_fields(films: DataFrame) -> list[StructField]:
    return [field for field in films.schema if field.name != "line_no"]


def run_checks(films: DataFrame) -> DataFrame:
    """Run all checks in one scan, returning a row per check. Failures are reported, not raised."""
    counts = [F.count_if(check.is_bad).alias(check.name) for check in row_checks(films)]
    return films.agg(F.count("*"), *counts).select(F.inline(_check_results(films)))


def quality_report(films: DataFrame) -> Report:
    """Report check results and totals, table shape and duplicate row count in one scan."""
    checks = row_checks(films)
    flags = [check.is_bad.alias(check.name) for check in checks]
    row_count = F.col("count")

    def sum_or_zero(counts: Column, name: str) -> Column:
        return F.coalesce(F.sum(counts), F.lit(0)).alias(name)

    metrics_df = materialize(
        films.groupBy(row_digest(_content_fields(films)), *flags)
        .count()
        .agg(
            sum_or_zero(row_count, "total_rows"),
            sum_or_zero(row_count - 1, "duplicate_rows"),
            *(
                sum_or_zero(F.when(F.col(check.name), row_count), check.name)
                for check in checks
            ),
        )
        .withColumn("results", _check_results(films))
    )
    failed_count = F.size(F.array_remove("results.status", "PASS"))
    summary_df = metrics_df.select(
        F.size("results").alias("total_checks"),
        "total_rows",
        F.lit(len(_content_fields(films))).alias("total_columns"),
        (F.size("results") - failed_count).alias("passed_checks"),
        failed_count.alias("failed_checks"),
        "duplicate_rows",
    )
    results_df = metrics_df.select(F.inline("results")).withColumnRenamed(
        "check_name", "check"
    )
    return {"summary": summary_df, "validation_results": results_df}


def with_duplicate_info(films: DataFrame) -> DataFrame:
    """Add ``first_line`` and ``copies`` columns, which are null for rows with no duplicates.

    Duplicates are equal in every column except ``line_no``. Only duplicated row digests are joined
    back.
    """
    hashed_df = films.withColumn("_digest", row_digest(_content_fields(films)))
    duplicates_df = materialize(
        hashed_df.groupBy("_digest")
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return lookup(
        hashed_df, duplicates_df, ["_digest"], "left", ["line_no"], "copies"
    ).drop("_digest")


def duplicate_rows(films: DataFrame) -> DataFrame:
    """Return the rows that duplicate an earlier row, with ``first_line`` and ``copies``."""
    return with_duplicate_info(films).filter(F.col("line_no") > F.col("first_line"))


def with_quarantine_reasons(films: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the row's failed checks, or null if all pass."""
    reasons = [F.when(check.is_bad, check.name) for check in row_checks(films)]
    reasons.append(F.when(F.col("line_no") > F.col("first_line"), "duplicate_row"))
    reasons_col = F.nullif(F.concat_ws(",", *reasons), F.lit(""))
    return (
        with_duplicate_info(films)
        .withColumn("reasons", reasons_col)
        .drop("first_line", "copies")
    )


def duplicate_titles(films: DataFrame) -> DataFrame:
    """Find films with multiple ids, matching on non-missing cleaned title, director and year."""
    key_cols = ["clean_title", "director", "release_year"]
    return (
        films.dropna(subset=["id", "title", "director", "release_year"])
        .withColumn("clean_title", clean_title(F.col("title")))
        .filter(F.col("clean_title") != "")
        .groupBy(*key_cols, "id")
        .agg(F.count("*").alias("rows"), F.min("line_no").alias("first_line"))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("id_count"),
            F.sum("rows").alias("row_count"),
            F.min_by("id", "first_line").alias("first_id"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .filter(F.col("id_count") > 1)
    )
