"""Read CSV catalogs from files or parse them from a table of raw records."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.functions.base import is_in_list, with_costly
from filmloom.functions.cells import NULL_MARKERS
from filmloom.sources.csv_records import QUOTED_TEXT_PATTERN, read_records

# Matches a comma and the next field: quoted (inner quotes doubled) or unquoted up to the next comma.
# \G anchors each match to the end of the previous one, so no text is skipped between fields.
_FIELD_PATTERN = rf'\G,("{QUOTED_TEXT_PATTERN}"(?=,|\z)|(?!")[^,]*)'
_NULL_FIELDS = [*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)]


def _with_fields(records_df: DataFrame) -> DataFrame:
    """Split ``csv_text`` into raw ``_fields``, stopping at the first field with invalid quoting."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "csv_text"), F.lit(_FIELD_PATTERN), 1
    )
    return with_costly(records_df, "_fields", fields)


def _is_well_formed(num_columns: Column | int) -> Column:
    is_fully_parsed = F.octet_length(F.array_join("_fields", ",")) == F.octet_length(
        "csv_text"
    )
    return is_fully_parsed & (F.size("_fields") <= num_columns)


def _parse_field(index: Column | int) -> Column:
    """Return the unquoted value of ``_fields[index]``, or null if it is missing or a null marker."""
    field = F.get("_fields", index)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_null = is_in_list(field, _NULL_FIELDS)
    return F.when(is_null, None).when(field.startswith('"'), unquoted).otherwise(field)


def _parse_column_names(header: str) -> list[str]:
    names = [
        name or f"_c{index}" for index, name in enumerate(next(csv.reader([header])))
    ]
    if len(set(names)) < len(names):
        raise ValueError(f"A CSV header repeats a column name: {header}")
    return names


def read_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns named by each file's header, converting null markers to null.

    Files of any size are split across tasks. Each file may use LF, CRLF or CR line endings, and
    quoted text is preserved exactly, including line breaks.

    Unless the files have a ``line_no`` column, records are numbered by file name and position.
    Missing trailing fields are null. A record with invalid quoting or with more fields than its
    header fails the read, since any repair could lose data.
    """
    records_df, headers = read_records(spark, path)
    layouts = {
        layout: _parse_column_names(header) for layout, header in headers.items()
    }

    def lookup_by_layout(values: dict[int, int]) -> Column | int:
        if len(layouts) == 1:
            return next(iter(values.values()))
        return F.coalesce(
            *(F.when(F.col("layout") == key, value) for key, value in values.items())
        )

    def parse_column(name: str) -> Column:
        indices = {
            layout: names.index(name)
            for layout, names in layouts.items()
            if name in names
        }
        return _parse_field(lookup_by_layout(indices))

    columns = {"line_no": F.col("record_no")}
    columns |= {
        name: parse_column(name) for names in layouts.values() for name in names
    }
    num_columns = lookup_by_layout(
        {layout: len(names) for layout, names in layouts.items()}
    )
    message = F.format_string(
        "Malformed CSV record %d: %.200s", "record_no", "csv_text"
    )
    return (
        _with_fields(records_df)
        .filter(
            F.when(_is_well_formed(num_columns), True).otherwise(F.raise_error(message))
        )
        .select(*(column.alias(name) for name, column in columns.items()))
        .withColumn("line_no", F.col("line_no").cast("bigint"))
    )


def parse_records(records_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse the record in each row's ``csv_text`` into the named columns and add a ``status``.

    The status is ``blank``, ``header``, ``malformed`` (invalid quoting or too many fields) or
    ``ok``. Only ``ok`` records are parsed; missing trailing fields and null markers become null.
    Spark's ``from_csv`` silently repairs invalid quoting, so it cannot flag such records.
    """
    text = F.col("csv_text")
    status = (
        F.when(text == "", "blank")
        .when(text == ",".join(column_names), "header")
        .when(_is_well_formed(len(column_names)), "ok")
        .otherwise("malformed")
    )
    return (
        _with_fields(records_df)
        .withColumn("status", status)
        .withColumn("_fields", F.when(F.col("status") == "ok", F.col("_fields")))
        .withColumns(
            {name: _parse_field(index) for index, name in enumerate(column_names)}
        )
        .drop("_fields")
    )
