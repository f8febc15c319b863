"""The input tables of a catalog, each stored as ``<name>.parquet`` in one directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FILM_SCHEMA = (
    "id bigint, title string, director string, cast_names string, country string, "
    "release_year int, adult boolean, duration_mins int, genres string, description string, "
    "rating double"
)

SCHEMAS = {
    "films": f"line_no bigint, {_FILM_SCHEMA}",
    "film_exports": (
        "line_no bigint, id string, title string, director string, cast_names string, "
        "country string, release_year string, adult string, duration_mins string, "
        "genres string, description string, rating string, release_date string"
    ),
    "delivery_lines": "line_no bigint, file_name string, csv_text string",
    "film_feed": (
        "change_id bigint, published_at timestamp_ntz, changed_at timestamp_ntz, "
        f"withdrawn boolean, {_FILM_SCHEMA}"
    ),
    "film_pairs": "pair_id bigint, id_a bigint, id_b bigint, judged_similar boolean",
    "user_preferences": (
        "user_id bigint, preferred_genres array<string>, preferred_directors array<string>, "
        "preferred_years struct<first_year: int, last_year: int>, num_recommendations int"
    ),
    "similar_requests": "request_id bigint, film_id bigint, similarity_threshold double, top_n int",
    "saved_queries": (
        "query_id bigint, "
        "conditions array<struct<column_name: string, op: string, operands: array<string>>>"
    ),
    "stop_words": "word string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted stop words for text similarity.

    The list does not grow with the catalog, so it is safe to collect to the driver.
    """
    return sorted(
        row.word for row in load_table(spark, data_dir, "stop_words").collect()
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
