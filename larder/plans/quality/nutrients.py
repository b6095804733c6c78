"""Range, consistency and outlier checks for nutrient amounts and grades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.nutrition import fits_in_100g, score_to_grade, to_grade
from larder.operators.columns import explode_cases, with_json_numbers
from larder.operators.joins import LookupTable
from larder.operators.ranks import quartiles
from larder.operators.rows import drop_missing
from larder.plans.cleaning.parquet import SODIUM_RANGE
from larder.plans.products import (
    MIN_CATEGORY_SIZE,
    cleaned_products,
    nutrient_amounts,
    unpivot_nutrients,
    cast_numeric_columns,
)
from larder.schema import ENERGY_COLUMNS, NAME_KEY, NUTRIENT_COLUMNS, NUTRIENTS, ROW_ID
from larder.sources import tables
from larder.workspace import checkpoint

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def unpack_nutriments(raw_df: DataFrame) -> DataFrame:
    """Extract the four amounts from each row's nutrient JSON, along with its parse ``status``."""
    status = (
        F.when(F.col("is_object"), "object")
        .when(F.col("nutriments") != "", "invalid")
        .otherwise("missing")
    )
    parsed_df = with_json_numbers(
        raw_df, "nutriments", NUTRIENTS, is_object="is_object"
    )
    return parsed_df.select(ROW_ID, status.alias("status"), *NUTRIENTS)


def compare_with_json(raw_df: DataFrame) -> DataFrame:
    """Find JSON nutrient amounts that are missing from or differ from the nutrient columns."""
    cell_value = F.col("cell_value")
    json_value = F.col("json_value")
    mismatch_type = F.when(cell_value.isNull(), "json_only").otherwise("differs")
    return (
        unpivot_nutrients(
            cast_numeric_columns(with_json_numbers(raw_df, "nutriments", NUTRIENTS))
        )
        .filter(json_value.isNotNull() & ~json_value.eqNullSafe(cell_value))
        .select(ROW_ID, "nutrient", mismatch_type.alias("kind"), cell_value, json_value)
    )


def find_rule_violations(df: DataFrame) -> DataFrame:
    """Return one row for each nutrient plausibility rule that a record violates."""
    sodium = F.col("sodium_100g")
    sugars, fat, proteins = map(F.col, ENERGY_COLUMNS)
    total_amount = sugars + fat + proteins
    rules = {
        "sodium_range": {"amount": sodium, "holds": sodium.between(*SODIUM_RANGE)},
        "sugars_range": {"amount": sugars, "holds": fits_in_100g(sugars)},
        "fat_range": {"amount": fat, "holds": fits_in_100g(fat)},
        "proteins_range": {"amount": proteins, "holds": fits_in_100g(proteins)},
        "total_over_100": {"amount": total_amount, "holds": total_amount <= 100},
    }
    rule_results_df = df.select(ROW_ID, "code", explode_cases("rule_name", rules))
    return rule_results_df.filter(~F.col("holds")).select(
        ROW_ID, "rule_name", "code", "amount"
    )


def compute_category_quartiles(
    products_df: DataFrame, min_values: int = MIN_CATEGORY_SIZE
) -> LookupTable:
    """Compute exact ``q1`` and ``q3`` per category and nutrient with at least ``min_values``."""
    group_columns = ["categories", "nutrient"]
    quartiles_df = quartiles(
        nutrient_amounts(products_df, ["categories"]), group_columns, "amount"
    )
    return LookupTable(
        quartiles_df.filter(F.col("n_values") >= min_values), group_columns, "n_values"
    )


def is_iqr_outlier(multiplier: float) -> Column:
    """Check whether ``amount`` is more than ``multiplier`` IQRs below ``q1`` or above ``q3``."""
    amount = F.col("amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = multiplier * (q3 - q1)
    return (amount < q1 - margin) | (amount > q3 + margin)


def find_category_outliers(
    products_df: DataFrame, min_values: int = MIN_CATEGORY_SIZE
) -> DataFrame:
    """Find amounts outside Tukey's fences, using the exact quartiles of their category."""
    nutrients_df = checkpoint(
        products_df.select(ROW_ID, "categories", *NUTRIENT_COLUMNS)
    )
    return (
        compute_category_quartiles(nutrients_df, min_values)
        .join_to(
            nutrient_amounts(nutrients_df, [ROW_ID, "categories"]).filter(
                F.isnotnull("amount")
            )
        )
        .filter(is_iqr_outlier(IQR_MULTIPLIER))
        .select(ROW_ID, "nutrient", "categories", "amount", "q1", "q3")
    )


def find_grade_mismatches(products_df: DataFrame) -> DataFrame:
    """Find scored products whose grade does not match the ``implied_grade`` for their score.

    ``kind`` indicates whether the stated grade is ``missing``, ``too_good`` or ``too_poor``.
    """
    stated_grade = to_grade()
    implied_grade = F.col("implied_grade")
    mismatch_type = (
        F.when(stated_grade.isNull(), "missing")
        .when(stated_grade < implied_grade, "too_good")
        .when(stated_grade > implied_grade, "too_poor")
    )
    scored_df = drop_missing(products_df, ["nutriscore_score"])
    return (
        scored_df.select(ROW_ID, *NAME_KEY, "nutriscore_score", "nutriscore_grade")
        .withColumn("implied_grade", score_to_grade())
        .withColumn("kind", mismatch_type)
        .filter(F.isnotnull("kind"))
    )


def parse_nutriments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nutrient JSON of every raw row into four numeric columns."""
    return unpack_nutriments(tables.product_dump(spark, data_dir))


def nutrient_source_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the nutrient columns and the nutrient JSON."""
    return compare_with_json(tables.product_dump(spark, data_dir))


def implausible_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw rows whose nutrient amounts violate the plausibility rules."""
    return find_rule_violations(
        cast_numeric_columns(tables.product_dump(spark, data_dir))
    )


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nutrient amounts that are outliers within their category."""
    return find_category_outliers(cleaned_products(spark, data_dir))


def grade_score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleaned products whose nutrition grade is missing or contradicts their score."""
    return find_grade_mismatches(cleaned_products(spark, data_dir))
