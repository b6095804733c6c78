"""Parse free-text amounts such as ``12,5``, ``450 mg``, ``<0.5``, ``traces`` and ``2 x 125 g``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column
from larder.functions.nutrition import MILLIGRAMS_PER_GRAM

# Conversion factors from pack size units to grams or millilitres.
PACK_UNITS = {"g": 1, "kg": 1000, "ml": 1, "cl": 10, "dl": 100, "l": 1000}

# A comma before exactly three digits may be a thousands separator, so that format is not parsed.
_NUMBER_PATTERN = r"(0,[0-9]{1,9}|[0-9]{1,9}(?:\.[0-9]{1,9}|,[0-9]{1,2})?)"
_GRAMS_PATTERN = rf"{_NUMBER_PATTERN}\s*(?:m?g\s*)?\z"
_PACK_SIZE_PATTERN = (
    r"(?i)(?<![\p{L}\p{N}.,/])(?:([0-9]{1,3}) ?[x\xd7] ?)?"
    rf"{_NUMBER_PATTERN} ?({'|'.join(PACK_UNITS)})(?![\p{{L}}\p{{N}}])"
)


def written_grams(cell: ColumnOrName) -> Column:
    """Parse an amount into grams, allowing a decimal comma and a ``g`` or ``mg`` unit."""
    return _extract_grams(cell, rf"(?i)\A\s*{_GRAMS_PATTERN}")


def upper_limit_grams(cell: ColumnOrName) -> Column:
    """Parse an upper bound such as ``<0.5`` or ``< 10 mg`` into grams."""
    return _extract_grams(cell, rf"(?i)\A\s*<\s*{_GRAMS_PATTERN}")


def is_trace_amount(cell: ColumnOrName) -> Column:
    """Check whether a cell is ``trace`` or ``traces``, ignoring case and surrounding whitespace."""
    return as_column(cell).rlike(r"(?i)\A\s*traces?\s*\z")


def extract_pack_size(product_name: ColumnOrName) -> Column:
    """Extract the first pack size (``500g``, ``2 x 125 g``) from a product name; null if none."""
    return F.regexp_substr(product_name, F.lit(_PACK_SIZE_PATTERN))


def parse_pack_size(text: ColumnOrName) -> dict[str, Column]:
    """Parse the output of ``extract_pack_size``.

    Return ``n_items``, the total ``net_amount`` and its ``unit`` (g or ml).
    """
    count, number, unit = (
        F.regexp_extract(text, _PACK_SIZE_PATTERN, group) for group in (1, 2, 3)
    )
    n_items = F.coalesce(F.nullif(count, F.lit("")).cast("int"), F.lit(1))
    unit_factors = F.map_from_arrays(
        F.lit(list(PACK_UNITS)), F.lit(list(PACK_UNITS.values()))
    )
    return {
        "n_items": n_items,
        "net_amount": _to_double(number) * n_items * unit_factors[F.lower(unit)],
        "unit": F.when(F.lower(unit).endswith("g"), "g").otherwise("ml"),
    }


def _extract_grams(cell: ColumnOrName, pattern: str) -> Column:
    units_per_gram = F.when(
        as_column(cell).rlike("(?i)mg"), MILLIGRAMS_PER_GRAM
    ).otherwise(1)
    return _to_double(F.regexp_extract(cell, pattern, 1)) / units_per_gram


def _to_double(number: Column) -> Column:
    return F.replace(number, F.lit(","), F.lit(".")).try_cast("double")
