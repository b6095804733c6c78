"""Recommend similar products with a better nutrition score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.neighbours import nearest_with_lower_score
from larder.operators.rows import drop_missing
from larder.plans.products import cleaned_products
from larder.schema import ENERGY_COLUMNS, ROW_ID
from larder.workspace import checkpoint

# Approximate nearest neighbor tolerances. A match may exceed the nearest distance by a fraction of
# it, plus a margin in grams below nutrition label precision. This prunes most of the search.
RELATIVE_TOLERANCE = 0.09
ABSOLUTE_TOLERANCE_GRAMS = 0.09


def find_alternatives(products: DataFrame) -> DataFrame:
    """Find each product's approximate nearest lower-scored neighbor in its category, if any."""
    numeric_cols = [*ENERGY_COLUMNS, "nutriscore_score"]
    points = drop_missing(
        checkpoint(products.select(ROW_ID, "categories", *numeric_cols)), numeric_cols
    )
    matches = nearest_with_lower_score(
        points,
        ROW_ID,
        "categories",
        ENERGY_COLUMNS,
        "nutriscore_score",
        relative_slack=RELATIVE_TOLERANCE,
        absolute_slack=ABSOLUTE_TOLERANCE_GRAMS,
    )
    alternative = F.col("neighbour").alias("alternative_row_id")
    return matches.select(ROW_ID, "categories", alternative, "distance")


def better_scored_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a nutritionally similar, better-scored alternative in each product's category."""
    return find_alternatives(cleaned_products(spark, data_dir))
