"""Text column expressions, and helpers for adding columns to a DataFrame with any schema."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column, quoted

# In Spark regexes, whitespace is U+0009 to U+000D and U+0020.
WORD_PATTERN = r"\S+"

_STASH_PREFIX = "input:"
_UNIFORM_BITS = 52


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    # ``lower`` is much faster than ``translate`` and gives the same result for pure ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def count_matches(text: ColumnOrName, pattern: str) -> Column:
    """Count the matches of ``pattern``, returning 0 for null text."""
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("long")


def fingerprint(text: ColumnOrName) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, or null for null text."""
    return F.unhex(F.substring(F.sha2(as_column(text), 256), 1, 32))


def deterministic_uniform(*cols: ColumnOrName) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 64 - _UNIFORM_BITS)
    return (bits + 0.5) / float(2**_UNIFORM_BITS)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct is evaluated once per row, however many downstream filters reference its fields.
    """
    stashed_df = stash_input_columns(df, struct_col.alias("fields"))
    field_names = stashed_df.schema["fields"].dataType.names
    return restore_input_columns(
        stashed_df.select("*", F.inline(F.array("fields"))), *field_names
    )


def stash_input_columns(df: DataFrame, *working_cols: ColumnOrName) -> DataFrame:
    """Add ``working_cols`` and prefix the input columns to avoid name collisions."""
    extended_df = df.select("*", *working_cols)
    stashed_names = [
        f"{_STASH_PREFIX}{index}:{name}" for index, name in enumerate(df.columns)
    ]
    return extended_df.toDF(*stashed_names, *extended_df.columns[len(stashed_names) :])


def restore_input_columns(df: DataFrame, *new_cols: ColumnOrName) -> DataFrame:
    """Restore the stashed input columns and add ``new_cols``, replacing any with the same names."""
    replaced_names = {name.lower() for name in df.select(*new_cols).columns}
    original_names = {
        name: name.split(":", 2)[2]
        for name in df.columns
        if name.startswith(_STASH_PREFIX)
    }
    restored_cols = [
        F.col(quoted(name)).alias(original_name)
        for name, original_name in original_names.items()
        if original_name.lower() not in replaced_names
    ]
    return df.select(*restored_cols, *new_cols)
