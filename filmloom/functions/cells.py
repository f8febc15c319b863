"""Strict type casting for CSV cells.

Spark's casts are lenient (``'8d'`` is a double, ``'no'`` a boolean), so each cell is validated
against a regex for its type before casting. Surrounding spaces are ignored and invalid cells
become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
)

# Strings that represent missing values in exports. Matching is case- and whitespace-sensitive.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
BOOLEAN_PATTERN = r"(?i:true|false)"
# Matches yyyy-MM-dd or yyyy, from year 0001 onward.
DATE_PATTERN = r"(?!0000)[0-9]{4}(?:-[0-9]{2}-[0-9]{2})?"

_GRAMMARS = (
    (IntegralType, INTEGER_PATTERN),
    (NumericType, DECIMAL_PATTERN),
    (BooleanType, BOOLEAN_PATTERN),
    (DateType, DATE_PATTERN),
)


def null_if_marker(cell: Column) -> Column:
    """Replace any value in ``NULL_MARKERS`` with null."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return cell
    trimmed = F.trim(cell)
    for type_class, pattern in _GRAMMARS:
        if isinstance(data_type, type_class):
            return F.when(trimmed.rlike(rf"\A{pattern}\z"), trimmed.try_cast(data_type))
    return trimmed.try_cast(data_type)
