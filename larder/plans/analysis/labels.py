"""Front-of-pack nutrition label metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.amounts import parse_pack_size, extract_pack_size
from larder.functions.nutrition import SALT_PER_SODIUM, calories, fits_in_100g
from larder.operators.columns import explode_cases, with_columns_computed_once
from larder.operators.rows import all_of, drop_missing
from larder.plans.products import MIN_CATEGORY_SIZE, cleaned_products
from larder.plans.repair.sodium import with_sodium_in_grams
from larder.schema import ENERGY_COLUMNS, NAME_KEY, NUTRIENT_COLUMNS, ROW_ID
from larder.workspace import checkpoint

# Traffic-light thresholds in grams per 100 g: low is at or below the first, high above the second.
TRAFFIC_LIGHTS = {"sugars": (5.0, 22.5), "fat": (3.0, 17.5), "salt": (0.3, 1.5)}


def with_pack_calories(products: DataFrame) -> DataFrame:
    """Return the products whose name includes a pack size, with that size and ``pack_calories``.

    One millilitre is treated as one gram. Calories are null unless all their inputs are in range.
    """
    extracted = with_columns_computed_once(
        products, {"pack_size": extract_pack_size("product_name")}
    )
    size_columns = parse_pack_size("pack_size")
    parsed = with_columns_computed_once(
        drop_missing(extracted, ["pack_size"]), size_columns
    )
    per_100g = F.when(all_of(map(fits_in_100g, ENERGY_COLUMNS)), calories())
    return parsed.filter(F.col("net_amount") > 0).select(
        ROW_ID,
        *NAME_KEY,
        *size_columns,
        (per_100g * F.col("net_amount") / 100).alias("pack_calories"),
    )


def count_traffic_lights(
    products: DataFrame, min_products: int = MIN_CATEGORY_SIZE
) -> DataFrame:
    """Count the products per category that are low, medium and high in sugars, fat and salt.

    Salt is derived from sodium in grams, so amounts entered in milligrams are converted first.
    """
    products = with_sodium_in_grams(
        checkpoint(products.select("categories", *NUTRIENT_COLUMNS))
    )
    nutrient_cases = {
        name: {"amount": F.col(f"{name}_100g"), "low": F.lit(low), "high": F.lit(high)}
        for name, (low, high) in TRAFFIC_LIGHTS.items()
    }
    amount = F.col("amount")
    low = F.col("low")
    high = F.col("high")
    return (
        products.withColumn("salt_100g", F.col("sodium_g_per_100g") * SALT_PER_SODIUM)
        .select("categories", explode_cases("nutrient", nutrient_cases))
        .filter(fits_in_100g(amount))
        .groupBy("categories", "nutrient")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(amount <= low).alias("n_low"),
            F.count_if((amount > low) & (amount <= high)).alias("n_medium"),
            F.count_if(amount > high).alias("n_high"),
        )
        .filter(F.col("product_count") >= min_products)
    )


def calories_per_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pack size parsed from each product's name and the total calories per pack."""
    return with_pack_calories(cleaned_products(spark, data_dir))


def nutrient_levels_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of traffic-light nutrient levels in each category."""
    return count_traffic_lights(cleaned_products(spark, data_dir))
