"""Shared views of the product dump, used as input by most jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cells import to_integer, to_number
from larder.functions.text import is_filled, is_not_like
from larder.operators.columns import convert_existing_columns, explode_cases
from larder.operators.rows import drop_missing, get_first_per_key
from larder.schema import LISTING_COLUMNS, NAME_KEY, NUTRIENT_COLUMNS, NUTRIENTS, ROW_ID
from larder.sources import tables

# Reports exclude categories with fewer products than this because their statistics are too noisy.
MIN_CATEGORY_SIZE = 50

# LIKE pattern that matches the workflow flags of a discontinued product.
DISCONTINUED_PATTERN = "%discontinued%"

NUMBER_CONVERSIONS = {"nutriscore_score": to_integer} | dict.fromkeys(
    NUTRIENT_COLUMNS, to_number
)


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast the score and nutrient columns from strings to numbers. Invalid values become null."""
    return convert_existing_columns(df, NUMBER_CONVERSIONS)


def clean_products(dump: DataFrame) -> DataFrame:
    """Cast numeric columns and keep the first row per name and category. Both must be present."""
    # Cast first: numbers are cheaper to shuffle, and downstream filters do not repeat the cast.
    return get_first_per_key(
        cast_numeric_columns(drop_missing(dump, NAME_KEY)), NAME_KEY, [ROW_ID]
    )


def cleaned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump from ``data_dir`` and return the cleaned products."""
    return clean_products(tables.product_dump(spark, data_dir))


def deduplicate_listings(dump: DataFrame) -> DataFrame:
    """Keep each barcode's first row with a name, category and brand. Null codes form one group."""
    return get_first_per_key(drop_missing(dump, LISTING_COLUMNS), ["code"], [ROW_ID])


def is_on_sale() -> Column:
    """Return whether a record has a non-blank name and is not flagged as discontinued."""
    return is_filled("product_name") & is_not_like("states", DISCONTINUED_PATTERN)


def nutrient_amounts(products: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot to one row per ``nutrient``, with a nullable ``amount`` and the ``keep`` columns."""
    amounts = [
        F.col(column).alias(name) for name, column in zip(NUTRIENTS, NUTRIENT_COLUMNS)
    ]
    return products.unpivot(list(keep), amounts, "nutrient", "amount")


def unpivot_nutrients(df: DataFrame) -> DataFrame:
    """Return one row per record and ``nutrient``, with its ``cell_value`` and ``json_value``.

    ``df`` must have the nutrient JSON flattened into one column per nutrient.
    """
    values_by_nutrient = {
        name: {"cell_value": F.col(column), "json_value": F.col(name)}
        for name, column in zip(NUTRIENTS, NUTRIENT_COLUMNS)
    }
    return df.select(ROW_ID, explode_cases("nutrient", values_by_nutrient))


def nutrient_averages() -> dict[str, str]:
    """Map the output name of each nutrient average to its source column."""
    return {f"avg_{name}": column for name, column in zip(NUTRIENTS, NUTRIENT_COLUMNS)}
