"""Load CSV or Parquet catalogs and raw records into typed, cleaned film tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmloom.operators.cleaning import (
    clean_films,
    fill_defaults,
    generate_id,
    with_line_numbers,
)
from filmloom.operators.conversion import apply_schema, infer_schema
from filmloom.operators.quality import with_quarantine_reasons
from filmloom.session import run_concurrently
from filmloom.sources import files
from filmloom.sources.csv import parse_records, read_csv_cells
from filmloom.sources.outputs import Output, write_table
from filmloom.sources.schema_file import read_schema_file

# The cleaning step parses these columns from strings with its own, more lenient rules.
_CLEANING_INPUT_COLUMNS = ("release_year", "release_date", "rating")
# Keep these as strings even if every value looks numeric, such as the title "1917".
_STRING_COLUMNS = ("title", "director", "genres", "country")


@dataclass(frozen=True)
class CsvCatalog:
    """A catalog of CSV files with a header row, and its read options.

    Without ``schema_path``, the schema is inferred from all values. ``date_formats`` are fallback
    Spark datetime patterns for release dates that are not in ISO format.
    """

    path: str
    schema_path: str | None = None
    date_formats: Sequence[str] = ()

    def check(self, spark: SparkSession) -> None:
        """Raise ``FileNotFoundError`` if the CSV files or the schema file are missing."""
        files.require_input(spark, self.path, "CSV input")
        if self.schema_path:
            files.require_input(spark, self.schema_path, "Schema file")

    def read_typed(
        self, spark: SparkSession, keep_as_text: Sequence[str] = ()
    ) -> DataFrame:
        """Read rows with the declared or inferred schema, adding a ``failed_cells`` count."""
        raw_df = read_csv_cells(spark, self.path)
        if self.schema_path:
            schema = read_schema_file(spark, self.schema_path)
        else:
            schema = infer_schema(raw_df.drop(*keep_as_text))
        target_schema = StructType(
            [field for field in schema if field.name not in keep_as_text]
        )
        return apply_schema(raw_df, target_schema)

    def read_films(self, spark: SparkSession) -> DataFrame:
        """Read, cast and clean the rows, generating ids if the files have none."""
        typed_df = self.read_typed(
            spark, keep_as_text=_CLEANING_INPUT_COLUMNS + _STRING_COLUMNS
        )
        return clean_films(typed_df.drop("failed_cells"), self.date_formats)


@dataclass(frozen=True)
class ParquetCatalog:
    """A typed Parquet film table from any writer. Line numbers, ids and ratings are optional."""

    path: str
    date_formats: Sequence[str] = ()

    def check(self, spark: SparkSession) -> None:
        """Raise ``FileNotFoundError`` if the table is missing."""
        files.require_input(spark, self.path, "Parquet input")

    def read_films(self, spark: SparkSession) -> DataFrame:
        """Read and clean the rows, generating line numbers and ids if the table has none."""
        return clean_films(
            with_line_numbers(spark.read.parquet(self.path)), self.date_formats
        )


def scan_csv_records(
    records: DataFrame, column_names: Sequence[str], output: Output
) -> DataFrame:
    """Parse raw CSV records and write the malformed ones, unmodified, to ``malformed``."""
    parsed_df = parse_records(records, column_names)
    malformed_df = parsed_df.filter(F.col("status") == "malformed").select(
        records.columns
    )
    write_table(malformed_df, output / "malformed")
    return parsed_df.drop("csv_text")


def load_csv_records(
    records: DataFrame, column_names: Sequence[str], output: Output
) -> DataFrame:
    """Write valid records to ``films``, filling defaults and generating ids if they have none."""
    valid_df = scan_csv_records(records, column_names, output).filter(
        F.col("status") == "ok"
    )
    return write_table(
        generate_id(fill_defaults(valid_df.drop("status"))), output / "films"
    )


def quarantine(films: DataFrame, output: Output) -> dict[str, DataFrame]:
    """Write each uncleaned row to ``accepted``, or to ``quarantined`` with its failure reasons."""
    checked_df = with_quarantine_reasons(films)
    is_valid = F.col("reasons").isNull()
    valid_df = checked_df.filter(is_valid).drop("reasons")
    invalid_df = checked_df.filter(~is_valid)
    return run_concurrently(
        output.spark,
        {
            "accepted": lambda: write_table(valid_df, output / "accepted"),
            "quarantined": lambda: write_table(invalid_df, output / "quarantined"),
        },
    )
