"""Category counts and product listings filtered by threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.rows import drop_missing
from larder.plans.analysis.reports import count_by_category
from larder.plans.products import cleaned_products
from larder.reporting import log_top_rows
from larder.schema import NAME_KEY
from larder.sources import tables

# Thresholds for a low nutrition score (inclusive) and for high sodium (exclusive).
LOW_SCORE = 3
HIGH_SODIUM = 1.0


def filter_low_score(products: DataFrame, max_score: int = LOW_SCORE) -> DataFrame:
    """Return the products with a nutrition score of at most ``max_score``. Lower is better."""
    filtered = products.filter(F.col("nutriscore_score") <= max_score)
    return filtered.select(*NAME_KEY, "brands", "nutriscore_score", "nutriscore_grade")


def filter_high_sodium(
    products: DataFrame, threshold: float = HIGH_SODIUM
) -> DataFrame:
    """Return the products with sodium per 100 g above ``threshold``, without converting units."""
    return products.filter(F.col("sodium_100g") > threshold).select(
        *NAME_KEY, "brands", "sodium_100g"
    )


def raw_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per category before any cleaning."""
    counts = count_by_category(tables.product_dump(spark, data_dir))
    return log_top_rows("raw_category_counts", counts, "count")


def clean_store_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned products per category."""
    # The count does not depend on which duplicate is kept, so shuffle only the key columns.
    name_keys = drop_missing(tables.product_dump(spark, data_dir), NAME_KEY).select(
        *NAME_KEY
    )
    counts = count_by_category(name_keys.distinct())
    return log_top_rows("clean_store_category_counts", counts, "count")


def low_score_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned products with a nutrition score of 3 or less."""
    return filter_low_score(cleaned_products(spark, data_dir))


def high_sodium_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned products with more than 1 g of sodium per 100 g."""
    return filter_high_sodium(cleaned_products(spark, data_dir))
