"""Nutrient distributions and their correlation with the nutrition score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.nutrition import fits_in_100g
from larder.operators.clipping import sigma_clip
from larder.operators.rows import drop_missing
from larder.operators.summaries import value_counts
from larder.plans.products import (
    MIN_CATEGORY_SIZE,
    cleaned_products,
    nutrient_amounts,
    cast_numeric_columns,
)
from larder.sources import tables

CLIP_DEVIATIONS = 3


def compute_histograms(records: DataFrame) -> DataFrame:
    """Count rows per nutrient in 1 g bins, with separate bands for null and out-of-range amounts."""
    amount = F.col("amount")
    band = (
        F.when(amount.isNull(), "missing")
        .when(amount < 0, "negative")
        .when(fits_in_100g(amount), "in_range")
        .otherwise("over_100")
    )
    bin_start = F.when(fits_in_100g(amount), amount.cast("int"))
    bin_keys = ["nutrient", band.alias("band"), bin_start.alias("bin_start")]
    return value_counts(nutrient_amounts(records, []), bin_keys, "n_rows")


def compute_score_correlations(
    products: DataFrame, min_products: int = MIN_CATEGORY_SIZE
) -> DataFrame:
    """Compute the Pearson correlation between each nutrient and the score, per category.

    The correlation is null if either variable is constant. This is checked by comparing min and
    max, because floating-point error can make a computed variance non-zero.
    """
    amount = F.col("amount")
    score = F.col("nutriscore_score")
    scored = drop_missing(products, ["nutriscore_score"])
    amounts = nutrient_amounts(scored, ["categories", "nutriscore_score"])
    has_variance = (F.min(amount) < F.max(amount)) & (F.min(score) < F.max(score))
    raw_corr = F.try_divide(
        F.covar_pop(amount, score), F.stddev_pop(amount) * F.stddev_pop(score)
    )
    correlation = F.when(F.abs(raw_corr) > 1, F.signum(raw_corr)).otherwise(raw_corr)
    return (
        amounts.filter(fits_in_100g(amount))
        .groupBy("categories", "nutrient")
        .agg(
            F.count("*").alias("product_count"),
            F.when(has_variance, correlation).alias("correlation"),
        )
        .filter(F.col("product_count") >= min_products)
    )


def clip_sodium(products: DataFrame, min_values: int = MIN_CATEGORY_SIZE) -> DataFrame:
    """Compute sodium statistics for each category that meets the minimum size.

    Outliers, such as unit errors, are removed by sigma clipping.
    """
    clipped = sigma_clip(
        products,
        ["categories"],
        "sodium_100g",
        deviations=CLIP_DEVIATIONS,
        min_values=min_values,
    )
    return clipped.withColumnsRenamed(
        {"least": "min_sodium", "greatest": "max_sodium", "mean": "avg_sodium"}
    )


def nutrient_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each nutrient's distribution in the raw dump, to help choose outlier thresholds."""
    return compute_histograms(
        cast_numeric_columns(tables.product_dump(spark, data_dir))
    )


def nutrient_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each nutrient's correlation with the nutrition score, per category."""
    return compute_score_correlations(cleaned_products(spark, data_dir))


def clipped_sodium_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a mean sodium value per category that is robust to data entry errors."""
    return clip_sodium(cleaned_products(spark, data_dir))
