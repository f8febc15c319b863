"""Cast the string columns of a CSV catalog using a declared or inferred schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from filmloom.functions.base import column
from filmloom.functions.cells import try_cast_cell, null_if_marker


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def replace_null_markers(df: DataFrame) -> DataFrame:
    """Replace null markers with nulls in every string column."""
    return df.withColumns(
        {name: null_if_marker(column(name)) for name in _text_columns(df)}
    )


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their types in ``schema``, by name. Undeclared columns stay strings.

    Values that fail to cast become null, and ``failed_cells`` counts the failures in each row.
    """
    string_cols = _text_columns(df)
    cast_cols = {
        field.name: try_cast_cell(column(field.name), field.dataType)
        for field in schema
        if field.name in string_cols and not isinstance(field.dataType, StringType)
    }
    failures = (
        column(name).isNotNull() & value.isNull() for name, value in cast_cols.items()
    )
    failed_cells = sum((failure.cast("int") for failure in failures), F.lit(0))
    return df.withColumns({**cast_cols, "failed_cells": failed_cells})


def profile_types(df: DataFrame) -> DataFrame:
    """Count each string column's values by type and infer the narrowest type that fits them all."""
    cell = F.col("cell")
    cell_type = (
        F.when(cell.isNull(), "null")
        .when(try_cast_cell(cell, LongType()).isNotNull(), "integer")
        .when(try_cast_cell(cell, DoubleType()).isNotNull(), "decimal")
        .when(try_cast_cell(cell, BooleanType()).isNotNull(), "boolean")
        .otherwise("text")
    )
    count_exprs = {
        f"{name}_cells": F.sum(
            F.when(F.col("kind") == name, F.col("count")).otherwise(0)
        )
        for name in ("null", "integer", "decimal", "boolean", "text")
    }
    has_numbers = F.col("integer_cells") + F.col("decimal_cells") > 0
    has_booleans = F.col("boolean_cells") > 0
    inferred_type = (
        F.when((F.col("text_cells") > 0) | (has_numbers == has_booleans), "string")
        .when(has_booleans, "boolean")
        .when(F.col("decimal_cells") > 0, "double")
        .otherwise("bigint")
    )
    string_cols = _text_columns(df)
    type_counts = (
        df.unpivot([], [column(name) for name in string_cols], "column_name", "cell")
        .groupBy("column_name", cell_type.alias("kind"))
        .count()
    )
    # Report every string column even if the input has no rows.
    all_columns = df.sparkSession.range(1).select(
        F.explode(F.lit(string_cols)).alias("column_name")
    )
    return (
        type_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .select("column_name", inferred_type.alias("inferred_type"), *count_exprs)
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer a schema for the string columns by scanning all of their values."""
    schema = StructType()
    for row in profile_types(df).collect():
        schema.add(row.column_name, DataType.fromDDL(row.inferred_type))
    return schema
