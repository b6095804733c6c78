"""Predicates and transformations for free text.

"Space" means U+0020 only; tabs and other whitespace are treated as content.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Sanitized directory names: the placeholder for missing text and the maximum length in code points.
UNKNOWN_NAME = "Unknown"
SAFE_NAME_LENGTH = 100

# ICU normalizer method and compatibility flag for each Unicode normalization form.
_NORMALIZER = "com.ibm.icu.text.Normalizer"
_NORMALIZER_CALLS = {
    "NFC": ("compose", False),
    "NFD": ("decompose", False),
    "NFKC": ("compose", True),
    "NFKD": ("decompose", True),
}


def is_filled(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-space character; false for null."""
    text = as_column(text)
    return text.isNotNull() & (F.trim(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only spaces; false for null."""
    return F.trim(text).eqNullSafe("")


def is_not_like(text: ColumnOrName, pattern: str, *, keep_null: bool = False) -> Column:
    """Evaluate a case-sensitive NOT LIKE ``pattern``, returning ``keep_null`` for null text."""
    text = as_column(text)
    no_match = ~text.like(pattern)
    return text.isNull() | no_match if keep_null else text.isNotNull() & no_match


def comma_entries(text: ColumnOrName) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty entries."""
    entries = F.transform(F.split(text, ","), lambda entry: F.trim(entry))
    return F.array_remove(F.array_distinct(entries), "")


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in order, as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def count_occurrences(text: ColumnOrName, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def split_tsv_line(line: ColumnOrName) -> Column:
    """Split an unquoted TSV line into cells, preserving empty ones."""
    return F.split(line, "\t", -1)


def folder_safe(text: ColumnOrName) -> Column:
    """Sanitize text for use as a directory name.

    Keep letters, numbers, ``-``, ``_`` and spaces, then truncate to ``SAFE_NAME_LENGTH``. Null or
    empty text becomes ``Unknown``. Text with no allowed characters becomes an empty string.
    """
    text = as_column(text)
    sanitized = F.regexp_replace(text, r"[^\p{L}\p{N}\-_ ]", "")
    return F.when(text != "", F.substring(sanitized, 1, SAFE_NAME_LENGTH)).otherwise(
        UNKNOWN_NAME
    )


def column_name(header_cell: ColumnOrName) -> Column:
    """Normalize a header cell: trim whitespace and replace spaces and dots with underscores."""
    return F.translate(F.btrim(header_cell, F.lit(WHITE_SPACE)), " .", "__")


def normalize_unicode(text: ColumnOrName, form: str) -> Column:
    """Apply a Unicode normalization ``form``: ``NFC``, ``NFD``, ``NFKC`` or ``NFKD``.

    Spark has no built-in function for this, but bundles ICU. ASCII text is already normalized.
    """
    text = as_column(text)
    method, compatibility = _NORMALIZER_CALLS[form]
    normalized = F.java_method(
        F.lit(_NORMALIZER), F.lit(method), text, F.lit(compatibility)
    )
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(text)


def folded(text: ColumnOrName) -> Column:
    """Normalize case, whitespace and Unicode form, preserving accents."""
    lowered = F.lower(normalize_unicode(text, "NFC"))
    # The pattern skips single spaces, so most values need no replacement.
    return F.trim(
        F.regexp_replace(lowered, "[ \t\n\r\xa0](?:[ \t\n\r\xa0]+|(?<! ))", " ")
    )


def fingerprint(*cols: ColumnOrName) -> Column:
    """Compute a 128-bit hash of the columns, to avoid shuffling a wide key.

    Even with a trillion keys, the probability of any collision is about 1e-15.
    """
    # Spark's hash skips nulls, so without null flags (null, "a") would collide with ("a", null).
    inputs = [expr for col in cols for expr in (F.isnull(col), col)]
    return F.struct(
        F.xxhash64(*inputs).alias("high"), F.xxhash64(F.lit(1), *inputs).alias("low")
    )
