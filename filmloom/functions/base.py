"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Otherwise Spark re-evaluates each reference to it inside a lambda for every array element.
    """
    return F.transform(F.array(value), func)[0]


def with_costly(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines projected expressions into the filters and join conditions that reference
    them, but does not inline generator output.
    """
    return rows.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def is_in_list(text: Column, values: Collection[str]) -> Column:
    """Apply ``isin`` without one JVM call per value. The values must be single-line strings."""
    java_util = SparkSession.active()._jvm.java.util
    java_list = java_util.Collections.list(
        java_util.StringTokenizer("\n".join(values), "\n")
    )
    if "" in values:
        java_list.add("")
    return Column(text._jc.isInCollection(java_list))


def array_sum(numbers: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def sum_of_squares(numbers: Column) -> Column:
    """Return the squared L2 norm of a numeric array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
