"""Strict parsing and type inference for manually entered text cells.

Spark's built-in casts are too lenient for the catalog (``1d``, ``NaN``, a date without a time)
and, in ANSI mode, fail the job on invalid input. These parsers return null unless a cell matches
the expected format exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)

# Fast path for nearly all cells: this format cannot overflow, so it needs one cast instead of two.
_SHORT_DECIMAL_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9]*+)?+\z"

# Candidate types for inference, narrowest first.
CELL_TYPES = ("int", "bigint", "double", "timestamp", "string")
_SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity")


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def to_integer(cell: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a signed integer that fits ``data_type``, ignoring surrounding spaces."""
    cell = as_column(cell)
    return F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))


def to_number(cell: ColumnOrName) -> Column:
    """Parse a finite double with optional sign and exponent, ignoring surrounding spaces."""
    cell = as_column(cell)
    number = cell.try_cast("double")
    return F.when(
        cell.rlike(_SHORT_DECIMAL_PATTERN)
        | (cell.rlike(_DECIMAL_PATTERN) & is_finite(number)),
        number,
    )


def to_time(cell: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ssZ`` string as a ``timestamp_ntz`` in UTC."""
    cell = as_column(cell)
    return F.when(
        cell.rlike(_UTC_TIMESTAMP_PATTERN),
        F.btrim(cell, F.lit("Z")).try_cast("timestamp_ntz"),
    )


def to_year(cell: ColumnOrName) -> Column:
    """Return the UTC year of ``to_time(cell)``, regardless of the session time zone."""
    return F.year(to_time(cell))


def infer_cell_type(cell: ColumnOrName) -> Column:
    """Return the narrowest of ``CELL_TYPES`` that fits a cell; null for null or empty cells."""
    cell = as_column(cell)
    # Failed casts are slow, and a cast to int would fail on every barcode.
    bigint_value = to_integer(cell, "bigint")
    return (
        F.when(bigint_value.between(-(2**31), 2**31 - 1), "int")
        .when(bigint_value.isNotNull(), "bigint")
        .when(to_number(cell).isNotNull() | cell.isin(*_SPECIAL_DOUBLES), "double")
        .when(to_time(cell).isNotNull(), "timestamp")
        .when(cell != "", "string")
    )


def infer_common_type(cell_type: ColumnOrName) -> Column:
    """Aggregate ``infer_cell_type`` results into the narrowest type that fits all cells."""
    cell_type = as_column(cell_type)
    return (
        F.when(F.bool_and(cell_type == "int"), "int")
        .when(F.bool_and(cell_type.isin("int", "bigint")), "bigint")
        .when(F.bool_and(cell_type.isin("int", "bigint", "double")), "double")
        .when(F.bool_and(cell_type == "timestamp"), "timestamp")
        .otherwise("string")
    )
