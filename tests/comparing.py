"""Helpers for comparing Spark results with expected rows or DuckDB results on the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from filmloom.sources.tables import SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _DUCKDB_TO_SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order, with a float tolerance of 1e-11."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    count_message = f"{len(actual)} rows for {len(expected)} expected"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row, count_message)
    assert len(actual) == len(expected), count_message


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_to_spark_type(str(dtype)) for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, types)), (
            result.dtypes,
            types,
        )
        assert_same_rows([tuple(row) for row in result.collect()], expected.fetchall())


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, in ascending order."""
    columns = columns or result.columns
    return [tuple(row) for row in result.select(*columns).orderBy(*columns).collect()]


def collect_values(result: DataFrame, column: str, order: str = "line_no") -> list:
    """Collect the values of ``column``, sorted by the ``order`` column."""
    return [value for _, value in sorted(result.select(order, column).collect())]


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
