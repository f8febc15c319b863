"""Clean a film table and derive the main dataset used by all reports.

Every film table has a ``line_no`` column, a unique number giving the row's position in its source.
It defines row order wherever order matters, such as for tie-breaking and id generation. Use
:func:`with_line_numbers` to add it to a table produced by another tool.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.functions import films as rules
from filmloom.functions.base import column
from filmloom.functions.genres import genre_count
from filmloom.scaling.ranking import first_per_group, add_row_numbers

# Default values for nulls. These four columns are required in every catalog.
DEFAULTS = {
    "title": "Unknown Title",
    "director": "Unknown Director",
    "genres": "Unknown",
    "country": "Unknown",
}
_DEFAULT_SORT_COLUMNS = ("id", "title", "director", "genres", "release_year")


def fill_defaults(films: DataFrame) -> DataFrame:
    """Fill null titles, directors, genres and countries. Empty strings are left unchanged."""
    missing = [name for name in DEFAULTS if name not in films.columns]
    if missing:
        raise ValueError(f"The catalog lacks required columns: {', '.join(missing)}")
    return films.fillna(DEFAULTS)


def with_line_numbers(films: DataFrame) -> DataFrame:
    """Add ``line_no`` if it is missing, independently of partitioning and physical row order.

    Rows are ordered by id, title, director, genres and year, with nulls last, and then by a hash of
    the whole row.
    """
    if "line_no" in films.columns:
        return films
    sort_keys = [
        F.asc_nulls_last(name)
        for name in _DEFAULT_SORT_COLUMNS
        if name in films.columns
    ]
    # The source partition id is the only key that can spread identical rows across sort tasks.
    with_partition_id = films.withColumn("_origin", F.spark_partition_id())
    row_hash = F.xxhash64(F.struct(*map(column, films.columns)).cast("string"))
    numbered = add_row_numbers(
        with_partition_id, [*sort_keys, row_hash, "_origin"], "line_no"
    )
    return numbered.select("line_no", *map(column, films.columns))


def generate_id(films: DataFrame) -> DataFrame:
    """Add ids 1..N in line order if there is no ``id`` column. Existing null ids are not filled."""
    if "id" in films.columns:
        return films
    min_line, max_line, row_count = films.agg(
        F.min("line_no"), F.max("line_no"), F.count("*")
    ).first()
    if (min_line, max_line) == (1, row_count):
        # Contiguous line numbers, as produced by the CSV reader, can be reused without a sort.
        return films.withColumn("id", F.col("line_no"))
    return add_row_numbers(films, ["line_no"], "id")


def release_year_from_date(
    films: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Derive ``release_year`` from ``release_date``, if that column exists."""
    if "release_date" not in films.columns:
        return films
    year = rules.parse_release_year(F.col("release_date"), date_formats)
    return films.withColumn("release_year", year)


def normalize_year(films: DataFrame) -> DataFrame:
    """Convert ``release_year`` to an integer from a numeric, date, timestamp or string column."""
    if "release_year" not in films.columns:
        return films
    year = rules.extract_year(
        F.col("release_year"), films.schema["release_year"].dataType
    )
    return films.withColumn("release_year", year)


def clean_rating(films: DataFrame) -> DataFrame:
    """Convert ``rating`` to a number within the rating scale, if that column exists."""
    if "rating" not in films.columns:
        return films
    rating = rules.clean_rating(F.col("rating"), films.schema["rating"].dataType)
    return films.withColumn("rating", rating)


def clean_films(films: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Apply all cleaning rules. This is idempotent and drops no rows."""
    return (
        films.transform(fill_defaults)
        .transform(generate_id)
        .transform(release_year_from_date, date_formats)
        .transform(normalize_year)
        .transform(clean_rating)
    )


def add_derived_columns(films: DataFrame) -> DataFrame:
    """Add ``genre_count``, ``clean_title`` and, given a year column, ``decade`` to cleaned films."""
    derived_cols = {
        "decade": rules.decade(F.col("release_year")),
        "genre_count": genre_count(F.col("genres")),
        "clean_title": rules.clean_title(F.col("title")),
    }
    if "release_year" not in films.columns:
        del derived_cols["decade"]
    return films.withColumns(derived_cols)


def main_dataset(films: DataFrame) -> DataFrame:
    """Clean typed films and add derived columns. Supports streaming input with an ``id`` column."""
    return add_derived_columns(clean_films(films))


def deduplicate_films(films: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``line_no`` for each non-null id."""
    return first_per_group(films.filter(F.col("id").isNotNull()), ["id"], ["line_no"])
