"""Serialization and strict parsing of JSON string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from larder.functions import ColumnOrName
from larder.functions.cells import is_finite

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def row_to_json(columns: Sequence[str]) -> Column:
    """Serialize the columns as a compact JSON object, omitting null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})


def parse_json_fields(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse the given top-level JSON fields for ``is_single_json_object`` and ``get_json_number``.

    A plain ``from_json`` is too lenient in two ways:

    - It does not distinguish ``1.5`` from ``"1.5"``. A space is therefore inserted after every
      quote, so that all strings, including field names, start with a space.
    - It ignores trailing content after the first value. The text is therefore parsed as the first
      element of an array, whose next element must be a sentinel.
    """
    schema = StructType([StructField(f" {name}", StringType()) for name in fields])
    padded = F.replace(text, F.lit('"'), F.lit('" '))
    wrapped = F.concat(F.lit("["), padded, F.lit(',{"end":true}]'))
    return F.from_json(
        wrapped, ArrayType(schema.add("end", BooleanType())), _STRICT_JSON_OPTIONS
    )


def is_single_json_object(parsed: Column) -> Column:
    """Check whether the input was a single valid JSON object with no trailing content."""
    has_sentinel = (F.size(parsed) == 2) & F.get(parsed, 1)["end"].eqNullSafe(True)
    return F.get(parsed, 0).isNotNull() & has_sentinel


def get_json_number(parsed: Column, field: str) -> Column:
    """Extract a finite numeric field from a valid object. Duplicate keys use the last value."""
    token = F.get(parsed, 0)[f" {field}"]
    has_numeric_prefix = F.ascii(token).between(ord("-"), ord("9"))
    number = token.try_cast("double")
    return F.when(
        is_single_json_object(parsed) & has_numeric_prefix & is_finite(number), number
    )
