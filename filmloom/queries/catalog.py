"""Queries that load, validate, publish and update the catalog."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.functions.films import decade
from filmloom.operators import cleaning, conversion, history, quality
from filmloom.operators.genre_membership import GenreMatch, folder_membership
from filmloom.plans import catalog, digests, loading
from filmloom.queries.inputs import (
    DELIVERY_COLUMNS,
    load_main_films,
    create_scratch_output,
)
from filmloom.scaling.joins import with_totals
from filmloom.sources.csv import parse_records
from filmloom.sources.genre_folders import GenreFolders
from filmloom.sources.outputs import write_table
from filmloom.sources.reports import write_report
from filmloom.sources.tables import load_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered CSV record into a status and fields, and write out malformed records."""
    records = load_table(spark, data_dir, "delivery_lines")
    return loading.scan_csv_records(
        records, DELIVERY_COLUMNS, create_scratch_output(spark, "deliveries")
    )


def load_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and store the valid CSV records as films, assigning sequential ids in file order."""
    records = load_table(spark, data_dir, "delivery_lines")
    films = loading.load_csv_records(
        records, DELIVERY_COLUMNS, create_scratch_output(spark, "deliveries")
    )
    return films.select("id", "line_no", "title", "director", "country", "genres")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each exported column and count its values by type."""
    exports = conversion.replace_null_markers(
        load_table(spark, data_dir, "film_exports")
    )
    return conversion.profile_types(exports)


def normalize_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw exported year value with its parsed year and decade."""
    exports = load_table(spark, data_dir, "film_exports")
    years = exports.select(
        "line_no", F.col("release_year").alias("year_text"), "release_year"
    )
    return cleaning.normalize_year(years).withColumn(
        "decade", decade(F.col("release_year"))
    )


def main_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned and enriched films for downstream jobs and return the stored table."""
    return write_table(
        load_main_films(spark, data_dir), create_scratch_output(spark, "main_dataset")
    )


def _publish_and_read_genres(
    spark: SparkSession, data_dir: str, match: GenreMatch
) -> DataFrame:
    folders = GenreFolders(create_scratch_output(spark, "genres"))
    folders.publish(folder_membership(load_main_films(spark, data_dir), match))
    return folders.read().select("genre", "line_no", "id", "title", "genres")


def genre_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the genre folders, matching each film's genres by substring."""
    return _publish_and_read_genres(spark, data_dir, "substring")


def genre_datasets_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the genre folders, matching each film's genres by exact token."""
    return _publish_and_read_genres(spark, data_dir, "token")


def genre_datasets_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the genre folders, refresh them from the change feed and read them back."""
    folders = GenreFolders(create_scratch_output(spark, "genres"))
    catalog.publish_genre_folders(load_table(spark, data_dir, "films"), folders)
    catalog.refresh_genre_folders(load_table(spark, data_dir, "film_feed"), folders)
    return folders.read().select("genre", "id", "title", "genres", "change_id")


def catalog_releases(
    spark: SparkSession, data_dir: str, delayed: str = "2024-02"
) -> DataFrame:
    """Summarize the data in the manifest after the initial release and three incremental batches.

    The batches hold the changes published before, after and during the ``delayed`` month, in that
    order, so the last one is late-arriving data.
    """
    folders = GenreFolders(create_scratch_output(spark, "releases"))
    feed = load_table(spark, data_dir, "film_feed")
    month_start = F.lit(delayed).cast("timestamp_ntz")
    before_month = F.col("published_at") < month_start
    after_month = F.col("published_at") >= month_start + F.expr("INTERVAL 1 MONTH")

    def summarize_release(release_no: int) -> DataFrame:
        summary = digests.release_contents(folders.output)
        return summary.select(F.lit(release_no).alias("release_no"), "*")

    films = load_table(spark, data_dir, "films")
    catalog.publish_genre_folders(films, folders, with_main_dataset=True)
    releases = [summarize_release(0)]
    for release_no, batch_filter in enumerate(
        (before_month, after_month, ~before_month & ~after_month), 1
    ):
        catalog.refresh_genre_folders(feed.filter(batch_filter), folders)
        releases.append(summarize_release(release_no))
    return reduce(DataFrame.union, releases)


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the catalog and return the stored result."""
    films = load_table(spark, data_dir, "films")
    feed = load_table(spark, data_dir, "film_feed")
    return catalog.upsert_catalog(films, feed, create_scratch_output(spark, "catalog"))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history and return every film version with its validity interval."""
    films = load_table(spark, data_dir, "films")
    feed = load_table(spark, data_dir, "film_feed")
    versions = write_table(
        history.film_history(films, feed), create_scratch_output(spark, "history")
    )
    attribute_columns = "title", "director", "genres", "release_year", "rating"
    return versions.select(*history.VERSION_COLUMNS, *attribute_columns)


def catalog_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Return a snapshot of the main dataset as of ``moment``, read from the stored history."""
    films = load_table(spark, data_dir, "films")
    feed = load_table(spark, data_dir, "film_feed")
    versions = write_table(
        history.film_history(films, feed), create_scratch_output(spark, "history")
    )
    return history.films_as_of(versions, moment).drop("line_no")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main dataset's quality report and return its nine checks with summary totals."""
    report = quality.quality_report(load_main_films(spark, data_dir))
    write_report(report, create_scratch_output(spark, "quality_report"))
    checks = report["validation_results"].withColumnRenamed("check", "check_name")
    return with_totals(checks, report["summary"].drop("total_checks"))


def quality_report_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on the raw export and deliveries, before any cleaning."""
    exports = conversion.replace_null_markers(
        load_table(spark, data_dir, "film_exports")
    )
    records = parse_records(
        load_table(spark, data_dir, "delivery_lines"), DELIVERY_COLUMNS
    )

    def check_dataset(dataset_name: str, df: DataFrame) -> DataFrame:
        results = quality.run_checks(df)
        return results.select(
            F.lit(dataset_name).alias("dataset"), "check_name", "status", "bad_rows"
        )

    valid_records = records.filter(F.col("status") == "ok")
    return check_dataset("film_exports", exports).union(
        check_dataset("delivery_lines", valid_records)
    )


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined input rows with their rejection reasons."""
    films = load_table(spark, data_dir, "films")
    quarantined = loading.quarantine(films, create_scratch_output(spark, "intake"))[
        "quarantined"
    ]
    return quarantined.select("line_no", "id", "title", "release_year", "reasons")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate rows after cleaning, each with its first occurrence's line number."""
    films = cleaning.clean_films(load_table(spark, data_dir, "films"))
    return quality.duplicate_rows(films).select("line_no", "id", "first_line", "copies")


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that are listed under more than one id."""
    return quality.duplicate_titles(load_table(spark, data_dir, "films"))
