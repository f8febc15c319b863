"""Filter films by lists of conditions.

A condition is a mapping such as ``{"column": "rating", "operator": "greater_than", "value": 8}``.
Conditions are combined into one predicate, which Spark pushes down to the scan where possible.
"""

import logging
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial, reduce
from numbers import Number
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from filmloom.functions.base import column
from filmloom.functions.films import (
    FIRST_YEAR,
    HIGHEST_RATING,
    LAST_YEAR,
    LOWEST_RATING,
)
from filmloom.functions.patterns import has_pattern, is_pattern
from filmloom.operators.cleaning import DEFAULTS, normalize_year

logger = logging.getLogger(__name__)

Condition = Mapping[str, Any]


class InvalidCondition(ValueError):
    """Raised when a condition's value is incompatible with its column or operator."""


def _is_comparable(field: StructField, value: Any) -> bool:
    if isinstance(field.dataType, BooleanType):
        return isinstance(value, bool)
    if isinstance(field.dataType, NumericType):
        return isinstance(value, Number) and not isinstance(value, bool)
    return isinstance(value, str if isinstance(field.dataType, StringType) else date)


def _to_integer_comparable(value: Number) -> Number:
    """Return an equivalent bound that compares with any 64-bit integer without precision loss."""
    if math.isnan(value):
        return math.nan
    value = min(max(value, -(2**63) - 1), 2**63)
    floored = math.floor(value)
    return (
        floored
        if floored == value and floored in range(-(2**63), 2**63)
        else floored + Decimal("0.5")
    )


def _coerce_bound(field: StructField, value: Any) -> Any:
    if not _is_comparable(field, value):
        raise InvalidCondition(f"Column {field.name} cannot be compared with {value!r}")
    return (
        _to_integer_comparable(value)
        if isinstance(field.dataType, IntegralType)
        else value
    )


def _as_list(value: Any) -> list:
    if isinstance(value, str) or not isinstance(value, Iterable):
        raise InvalidCondition(f"Expected a list of values, not {value!r}")
    return list(value)


def equals(field: StructField, value: Any, cell: Column) -> Column:
    """Test for exact equality. Nulls and values of an incompatible type never match."""
    return (
        cell == _coerce_bound(field, value)
        if _is_comparable(field, value)
        else F.lit(False)
    )


def is_in(field: StructField, values: Iterable, cell: Column) -> Column:
    """Test for membership in ``values``. A ``None`` in the list matches nulls."""
    values = _as_list(values)
    in_list = cell.isin(
        [
            _coerce_bound(field, value)
            for value in values
            if _is_comparable(field, value)
        ]
    )
    return in_list | cell.isNull() if None in values else in_list


def between(field: StructField, bounds: Sequence, cell: Column) -> Column:
    """Test whether ``cell`` is within the inclusive ``bounds``."""
    low, high, *_ = [*_as_list(bounds), None, None]
    return cell.between(_coerce_bound(field, low), _coerce_bound(field, high))


def greater_than(field: StructField, value: Any, cell: Column) -> Column:
    """Test ``cell > value``. NaN never matches, although Spark sorts it above every number."""
    is_greater = cell > _coerce_bound(field, value)
    is_floating = isinstance(field.dataType, DoubleType | FloatType)
    return is_greater & (cell <= math.inf) if is_floating else is_greater


def less_than(field: StructField, value: Any, cell: Column) -> Column:
    """Test ``cell < value``."""
    return cell < _coerce_bound(field, value)


def contains(field: StructField, pattern: Any, cell: Column) -> Column:
    """Search for a Java regular expression, case-sensitively. Nulls never match."""
    if pattern is None or not isinstance(field.dataType, StringType):
        raise InvalidCondition(
            f"Column {field.name} cannot be searched for {pattern!r}"
        )
    if not is_pattern(str(pattern)):
        raise InvalidCondition(f"Not a regular expression: {pattern!r}")
    return has_pattern(cell, str(pattern))


def not_contains(field: StructField, pattern: Any, cell: Column) -> Column:
    """Return the exact complement of :func:`contains`, so nulls match."""
    return cell.isNull() | ~contains(field, pattern, cell)


OPERATORS: dict[str, Callable[[StructField, Any, Column], Column]] = {
    "equals": equals,
    "in": is_in,
    "between": between,
    "greater_than": greater_than,
    "less_than": less_than,
    "contains": contains,
    "not_contains": not_contains,
}


def get_supported_conditions(
    schema: StructType, conditions: Iterable[Condition]
) -> list[Condition]:
    """Return the conditions with a known column and operator, logging a warning for the rest."""
    supported = []
    for condition in conditions:
        if condition.get("column") not in schema.names:
            logger.warning(
                "Skipping a condition on unknown column %r", condition.get("column")
            )
        elif condition.get("operator") not in OPERATORS:
            logger.warning("Skipping unknown operator %r", condition.get("operator"))
        else:
            supported.append(condition)
    return supported


def _bind_condition(
    schema: StructType, condition: Condition
) -> Callable[[Column], Column]:
    operator = OPERATORS[condition["operator"]]
    return partial(operator, schema[condition["column"]], condition.get("value"))


def combine_conditions(schema: StructType, conditions: Iterable[Condition]) -> Column:
    """Combine the supported conditions into a single predicate with AND."""
    predicates = [
        _bind_condition(schema, condition)(column(condition["column"]))
        for condition in get_supported_conditions(schema, conditions)
    ]
    return reduce(and_, predicates) if predicates else F.lit(True)


def prefilter(raw_df: DataFrame, conditions: Iterable[Condition]) -> DataFrame:
    """Drop typed, uncleaned films that cannot match the conditions after cleaning.

    Predicates on cleaned string or rating columns cannot be pushed down to the scan. This filter
    tests the raw values instead, and also keeps rows where cleaning would substitute a value that
    matches.
    """
    rating = F.col("rating")
    replacements = {
        name: {default: column(name).isNull()} for name, default in DEFAULTS.items()
    }
    replacements["rating"] = {
        LOWEST_RATING: rating.isNull() | (rating < LOWEST_RATING) | (rating > math.inf),
        HIGHEST_RATING: rating > HIGHEST_RATING,
    }
    for condition in conditions:
        name = condition.get("column")
        if name in replacements and condition.get("operator") in OPERATORS:
            predicate = _bind_condition(raw_df.schema, condition)
            replacement_matches = (
                predicate(F.lit(value)) & is_replaced
                for value, is_replaced in replacements[name].items()
            )
            raw_df = raw_df.filter(
                reduce(or_, replacement_matches, predicate(column(name)))
            )
    return raw_df


def pattern_conditions(column_name: str, pattern: str) -> list[Condition]:
    """Return a list with one ``contains`` condition, or an empty list if the pattern is empty."""
    return (
        [{"column": column_name, "operator": "contains", "value": pattern}]
        if pattern
        else []
    )


def filter_conditions(
    films: DataFrame, conditions: Iterable[Condition] = ()
) -> DataFrame:
    """Return the films that match every condition. An empty list keeps all rows."""
    return films.filter(combine_conditions(films.schema, conditions))


def filter_genre(films: DataFrame, genre: str = "") -> DataFrame:
    """Filter films by a regex search on ``genres``. An empty pattern keeps all rows."""
    return filter_conditions(films, pattern_conditions("genres", genre))


def filter_director(films: DataFrame, director: str = "") -> DataFrame:
    """Filter films by a regex search on ``director``. An empty pattern keeps all rows."""
    return filter_conditions(films, pattern_conditions("director", director))


def filter_year_range(
    films: DataFrame, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR
) -> DataFrame:
    """Return the films released in an inclusive year range, with the year as an integer."""
    return normalize_year(films).filter(
        F.col("release_year").between(start_year, end_year)
    )


def film_by_id(films: DataFrame, film_id: int) -> DataFrame:
    """Return the first row by ``line_no`` with this id, or an empty DataFrame."""
    return films.filter(F.col("id") == film_id).orderBy("line_no").limit(1)
