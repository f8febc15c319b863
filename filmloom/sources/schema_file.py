"""Read schema files that declare the column types of a CSV catalog."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from filmloom.sources import files

# Spark types for JSON Schema type names, and for string formats with a dedicated Spark type.
_JSON_TYPES = {
    "integer": LongType(),
    "number": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
_JSON_FORMATS = {"date": DateType(), "date-time": TimestampType()}


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    """Read a schema given as Spark struct ``fields`` or as JSON Schema ``properties``."""
    files.require_input(spark, path, "Schema file")
    document = json.loads(files.read_text(spark, path))
    if "fields" in document:
        return StructType.fromJson(document)
    if "properties" in document:
        properties = document["properties"].items()
        return StructType(
            [
                StructField(name, _json_to_spark_type(name, spec))
                for name, spec in properties
            ]
        )
    raise ValueError(f"Schema file has neither 'fields' nor 'properties': {path}")


def _json_to_spark_type(name: str, spec: dict) -> DataType:
    declared_type = spec.get("type", "string")
    type_names = (
        [declared_type]
        if isinstance(declared_type, str)
        else [t for t in declared_type if t != "null"]
    )
    if len(type_names) != 1 or type_names[0] not in _JSON_TYPES:
        raise ValueError(
            f"Column {name} has a type that a CSV cell cannot hold: {declared_type}"
        )
    return _JSON_FORMATS.get(spec.get("format"), _JSON_TYPES[type_names[0]])
