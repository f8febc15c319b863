"""Parsing and cleaning expressions for film fields: year, rating, title and descriptive text."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from filmloom.functions.base import column
from filmloom.functions.cells import try_cast_cell
from filmloom.functions.text import strip

# Fallback year for missing or unparseable release dates, and the valid year and rating ranges.
DEFAULT_YEAR = 2000
FIRST_YEAR, LAST_YEAR = 1900, 2030
LOWEST_RATING, HIGHEST_RATING = 0.0, 10.0


def extract_year(value: Column, data_type: DataType) -> Column:
    """Extract the year from a number, date, timestamp or string (first four consecutive digits)."""
    if isinstance(data_type, NumericType):
        return value.try_cast("int")
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return F.year(value)
    return F.regexp_extract(value.cast("string"), "[0-9]{4}", 0).try_cast("int")


def parse_release_year(
    release_date: Column, date_formats: Sequence[str] = ()
) -> Column:
    """Parse the year from an ISO date, falling back to ``date_formats``, then ``DEFAULT_YEAR``.

    Any time component after the ISO date is ignored.
    """
    text = F.trim(release_date.cast("string"))
    iso_date = F.regexp_extract(text, r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)", 1)
    dates = [
        try_cast_cell(iso_date, DateType()),
        *(F.try_to_date(text, fmt) for fmt in date_formats),
    ]
    return F.coalesce(F.year(F.coalesce(*dates)), F.lit(DEFAULT_YEAR))


def is_implausible_year(year: Column) -> Column:
    """Check whether the year is null or outside the valid range."""
    return year.isNull() | ~year.between(FIRST_YEAR, LAST_YEAR)


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten (-1 becomes -10)."""
    return (F.floor(year / 10) * 10).try_cast("int")


def clip_rating(rating: Column) -> Column:
    """Clip a numeric rating to the valid range, returning null for null or NaN."""
    clipped = F.least(F.greatest(F.lit(LOWEST_RATING), rating), F.lit(HIGHEST_RATING))
    return F.when(rating.isNotNull() & ~F.isnan(rating), clipped)


def clean_rating(rating: Column, data_type: DataType) -> Column:
    """Cast a rating to double and clip it, using ``LOWEST_RATING`` if missing or unparseable."""
    if not isinstance(data_type, NumericType):
        rating = try_cast_cell(rating.cast("string"), DoubleType())
    return F.coalesce(clip_rating(rating.cast("double")), F.lit(LOWEST_RATING))


def clean_title(title: Column) -> Column:
    """Trim and lowercase the title."""
    return F.lower(strip(title))


def feature_text(column_names: Iterable[str]) -> Column:
    """Concatenate the given text columns with spaces, skipping nulls."""
    return F.concat_ws(" ", *map(column, column_names))


def row_digest(fields: Iterable[StructField]) -> Column:
    """Compute a SHA-256 row hash over the given fields, using null-safe and NaN-safe equality.

    Grouping by the hash shuffles 32 bytes per film instead of its full cast and synopsis.
    """

    def to_canonical_string(field: StructField) -> Column:
        value = column(field.name)
        # Adding zero normalizes -0.0 to 0.0: they are equal but cast to different strings.
        is_float = isinstance(field.dataType, (FloatType, DoubleType))
        return (value + 0.0 if is_float else value).cast("string")

    return F.unhex(F.sha2(F.to_json(F.array(*map(to_canonical_string, fields))), 256))
