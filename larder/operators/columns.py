"""Helpers for selecting, validating, renaming and unpacking columns."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.json_text import (
    is_single_json_object,
    get_json_number,
    parse_json_fields,
)
from larder.functions.text import WHITE_SPACE

_TO_UNDERSCORE = str.maketrans(" .", "__")


def normalize_names(names: Iterable[str]) -> list[str]:
    """Trim whitespace from header names and replace spaces and dots with underscores.

    Raises ValueError if the normalised names contain duplicates.
    """
    normalized = [name.strip(WHITE_SPACE).translate(_TO_UNDERSCORE) for name in names]
    duplicates = [name for name, count in Counter(normalized).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Column names clash once normalised: {', '.join(map(repr, duplicates))}"
        )
    return normalized


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns using ``normalize_names``."""
    return df.toDF(*normalize_names(df.columns))


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ValueError listing every missing required column."""
    missing = [name for name in dict.fromkeys(required) if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks the columns: {', '.join(missing)}")
    return df


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing."""
    existing = set(df.columns)
    return df.select(*(name for name in columns if name in existing))


def convert_existing_columns(
    df: DataFrame, conversions: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace each column in ``conversions`` with its converted value, skipping missing columns."""
    existing = set(df.columns)
    return df.withColumns(
        {
            name: convert(name)
            for name, convert in conversions.items()
            if name in existing
        }
    )


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Return the data type of each column, in schema order."""
    return dict(df.dtypes)


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are evaluated once per row, even if downstream filters reference them.

    Predicate pushdown through a plain projection copies the projected expressions into the filter.
    Spark does not push such filters below a generator, so the columns come from a single-row one.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def explode_cases(
    label_column: str, cases: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator of one row per case, with its name in ``label_column`` and its values."""
    structs = [
        F.struct(
            F.lit(case).alias(label_column),
            *(value.alias(name) for name, value in values.items()),
        )
        for case, values in cases.items()
    ]
    return F.inline(F.array(*structs))


def with_json_numbers(
    df: DataFrame,
    json_column: str,
    fields: Sequence[str],
    *,
    is_object: str | None = None,
) -> DataFrame:
    """Extract the given top-level ``fields`` from ``json_column`` as double columns.

    A missing or non-numeric field is null and does not affect the others. ``is_object`` names an
    optional boolean column that flags whether the text is a valid JSON object.
    """
    parsed = F.col("_parsed")
    new_columns = {name: get_json_number(parsed, name) for name in fields}
    if is_object:
        new_columns[is_object] = is_single_json_object(parsed)
    df = with_columns_computed_once(
        df, {"_parsed": parse_json_fields(json_column, fields)}
    )
    return with_columns_computed_once(df, new_columns).drop("_parsed")
