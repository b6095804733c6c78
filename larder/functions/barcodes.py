"""Barcode validation and normalization.

Barcodes are always strings: cast to numbers, ``00002`` and ``2`` would collide.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column
from larder.functions.text import is_filled

# Valid lengths of a Global Trade Item Number (GTIN).
GTIN_LENGTHS = (8, 12, 13, 14)

# Maximum number of significant digits in a retailer-assigned product code.
SHORT_CODE_DIGITS = 5


def is_digits(code: ColumnOrName) -> Column:
    """Check whether a code is non-empty and contains only ASCII digits."""
    return as_column(code).rlike(r"\A[0-9]++\z")


def is_identifying_code(code: ColumnOrName) -> Column:
    """Check whether a code identifies a product: not null, blank or an all-zero placeholder."""
    code = as_column(code)
    return code.isNotNull() & (F.ltrim(code, F.lit(" 0")) != "")


def strip_leading_zeros(code: ColumnOrName) -> Column:
    """Strip leading zeros from a code, as a round trip through a numeric type would."""
    return F.regexp_replace(code, r"\A0+(?=[0-9])", "")


def barcode_status(code: ColumnOrName) -> Column:
    """Return a code's first validation failure, or ``valid``."""
    code = as_column(code)
    return (
        F.when(~is_filled(code), "missing")
        .when(~is_digits(code), "not_digits")
        .when(~is_identifying_code(code), "placeholder")
        .when(~F.length(code).isin(*GTIN_LENGTHS), "bad_length")
        .when(~_has_valid_check_digit(code), "bad_check_digit")
        .otherwise("valid")
    )


def standard_barcode(code: ColumnOrName) -> Column:
    """Trim a code and, if it is a barcode, normalize its zero padding to 8 or 13 digits.

    Padding is normalized even if the check digit is invalid. Leading zeros distinguish products
    only in short, retailer-assigned codes, where they are preserved.
    """
    code = F.trim(code)
    digits = F.ltrim(code, F.lit("0"))
    n_digits = F.when(F.length(digits) <= 8, 8).otherwise(
        F.greatest(F.length(digits), F.lit(13))
    )
    is_long = (F.length(code) >= min(GTIN_LENGTHS)) | (
        F.length(digits) > SHORT_CODE_DIGITS
    )
    is_barcode = is_long & is_digits(code) & is_identifying_code(code)
    return F.when(is_barcode, F.lpad(digits, n_digits, "0")).otherwise(code)


def _has_valid_check_digit(code: Column) -> Column:
    """Check that a GTIN's digits, weighted 1, 3, 1, 3 from the right, sum to a multiple of 10."""
    number = code.try_cast("bigint")
    # Each quotient ends in one GTIN digit. Its higher-order digits do not affect the sum modulo 10.
    quotients = [
        F.floor(number / 10**position) for position in range(max(GTIN_LENGTHS))
    ]
    return (sum(quotients[0::2]) + 3 * sum(quotients[1::2])) % 10 == 0
