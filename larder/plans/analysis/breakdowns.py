"""Breakdowns of the cleaned products by year, grade, country and pack type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.cells import to_year
from larder.functions.nutrition import calories, to_grade
from larder.functions.text import comma_entries
from larder.operators.joins import LookupTable
from larder.operators.rows import drop_missing
from larder.operators.summaries import group_profile, value_counts
from larder.plans.products import MIN_CATEGORY_SIZE, cleaned_products, nutrient_averages
from larder.schema import GRADES
from larder.workspace import checkpoint

# The grains of a cube over category and year, in the order of Spark's grouping ids.
_GRAINS = ["category_year", "category", "year", "total"]


def trend_by_brand(products: DataFrame) -> DataFrame:
    """Count new products per brand and year, with the year-over-year change and running total."""
    with_year = products.select("brands", to_year("created_datetime").alias("year"))
    keys = ["brands", "year"]
    yearly_counts = value_counts(drop_missing(with_year, keys), keys, "product_count")
    brand_window = Window.partitionBy("brands").orderBy("year")
    prior_year_count = F.zeroifnull(
        F.sum("product_count").over(brand_window.rangeBetween(-1, -1))
    )
    return yearly_counts.withColumns(
        {
            "yearly_change": F.col("product_count") - prior_year_count,
            "running_count": F.sum("product_count").over(brand_window),
        }
    )


def totals_by_category_and_year(products: DataFrame) -> DataFrame:
    """Compute product count, distinct brands and mean calories over a category and year cube.

    ``grain`` distinguishes a subtotal over all years from the products whose year is null.
    """
    with_year = products.withColumn("year", to_year("created_datetime"))
    brand_totals = with_year.groupBy("categories", "year", "brands").agg(
        F.count("*").alias("n_products"),
        F.count(calories()).alias("n_scored"),
        F.sum(calories()).alias("calories"),
    )
    return (
        brand_totals.cube("categories", "year")
        .agg(
            F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.sum("n_products").alias("product_count"),
            F.count_distinct("brands").alias("brand_count"),
            F.try_divide(F.sum("calories"), F.sum("n_scored")).alias("avg_calories"),
        )
        .select(
            "grain",
            "categories",
            "year",
            "product_count",
            "brand_count",
            "avg_calories",
        )
    )


def grade_mix(products: DataFrame, min_products: int = MIN_CATEGORY_SIZE) -> DataFrame:
    """Compute nutrition grade counts and mean score per category with at least ``min_products``."""
    grade = F.col("grade")
    return (
        products.withColumn("grade", to_grade())
        .groupBy("categories")
        .agg(
            F.count("*").alias("product_count"),
            *(F.count_if(grade == letter).alias(f"n_{letter}") for letter in GRADES),
            F.count_if(grade.isNull()).alias("n_ungraded"),
            F.avg("nutriscore_score").alias("avg_score"),
        )
        .filter(F.col("product_count") >= min_products)
    )


def profile_countries(products: DataFrame) -> DataFrame:
    """Compute the product count and nutrient averages per country of sale.

    A product is counted once for each country it is sold in.
    """
    exploded = products.withColumn(
        "country", F.explode(comma_entries(F.lower("countries")))
    )
    averages = nutrient_averages()
    profile = group_profile(exploded, ["country"], averages, "product_count")
    return profile.select("country", "product_count", *averages)


def pack_type_shares(products: DataFrame) -> DataFrame:
    """Count products per category and pack type, with their share of those listing any packaging."""
    with_packaging = products.filter(F.col("packaging").rlike("[^, ]"))
    # Also count every product under a null pack type to get the category total.
    pack_types = F.array_append(
        comma_entries(F.lower("packaging")), F.lit(None).cast("string")
    )
    exploded = with_packaging.select(
        "categories", F.explode(pack_types).alias("pack_type")
    )
    counts = checkpoint(
        value_counts(exploded, ["categories", "pack_type"], "product_count")
    )
    totals = counts.filter(F.col("pack_type").isNull()).select(
        "categories", F.col("product_count").alias("n_packed")
    )
    return (
        LookupTable(totals, ["categories"])
        .join_to(drop_missing(counts, ["pack_type"]))
        .withColumn("product_share", F.col("product_count") / F.col("n_packed"))
        .drop("n_packed")
    )


def brand_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of new products per brand and year."""
    return trend_by_brand(cleaned_products(spark, data_dir))


def category_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products, brands and calories by category and creation year, with subtotals."""
    return totals_by_category_and_year(cleaned_products(spark, data_dir))


def grade_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nutrition grade distribution of each category that meets the minimum size."""
    return grade_mix(cleaned_products(spark, data_dir))


def country_nutrient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product count and nutrient averages for each country of sale."""
    return profile_countries(cleaned_products(spark, data_dir))


def packaging_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pack types used in each category."""
    return pack_type_shares(cleaned_products(spark, data_dir))
