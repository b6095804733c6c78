"""Product and brand rankings.

Ranks are computed on the distinct values and joined back, so neither the catalog nor a large
category is ever sorted in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.nutrition import calories
from larder.operators.joins import LookupTable
from larder.operators.ranks import value_ranks
from larder.operators.rows import drop_missing
from larder.operators.summaries import value_counts
from larder.plans.products import MIN_CATEGORY_SIZE, cleaned_products
from larder.reporting import JobResult, finish
from larder.schema import NAME_KEY, ROW_ID
from larder.sources.tables import store_table
from larder.workspace import checkpoint, scratch_folder

MAX_BRAND_RANK = 10

# Minimum number of scored products required to report a brand's mean score.
MIN_BRAND_SIZE = 10


def rank_by_calories(products: DataFrame, output_path: str) -> JobResult:
    """Write all products in descending calorie order, with tied products sharing a ``calorie_rank``.

    Products with null calories sort last and have a null rank.
    """
    with_calories = checkpoint(products.select(*NAME_KEY, calories().alias("calories")))
    descending_ranks = value_ranks(
        with_calories.select((-F.col("calories")).alias("negated")), [], "negated"
    )
    ranks = descending_ranks.select(
        (-F.col("negated")).alias("calories"),
        (F.col("n_below") + 1).alias("calorie_rank"),
        "n_equal",
    )
    ranked = (
        LookupTable(ranks, ["calories"], "n_equal")
        .join_to(with_calories, "left")
        .drop("n_equal")
    )
    # Adding the name to the sort key spreads rows with equal calories across tasks, avoiding skew.
    ordered = ranked.orderBy(F.desc_nulls_last("calories"), *NAME_KEY)
    return finish("rank_by_calories", store_table(ordered, output_path))


def rank_calories_in_category(products: DataFrame) -> DataFrame:
    """Return each product's calories, its category mean and the share of its category below it."""
    with_calories = checkpoint(
        products.select(ROW_ID, "categories", calories().alias("calories"))
    )
    ranks = value_ranks(
        with_calories, ["categories"], "calories", all_calories=F.col("calories")
    )
    rank_stats = ranks.select(
        "categories",
        "calories",
        "n_equal",
        (F.col("all_calories") / F.col("n_values")).alias("category_avg_calories"),
        (F.col("n_below") / F.col("n_values")).alias("share_below"),
    )
    return (
        LookupTable(rank_stats, ["categories", "calories"], "n_equal")
        .join_to(with_calories)
        .drop("n_equal")
    )


def rank_top_brands(
    products: DataFrame,
    max_rank: int = MAX_BRAND_RANK,
    min_products: int = MIN_CATEGORY_SIZE,
) -> DataFrame:
    """Return each category's top brands by product count, including ties, with their share.

    Categories with fewer than ``min_products`` products are excluded.
    """
    brand_counts = checkpoint(
        value_counts(products, ["categories", "brands"], "product_count")
    )
    # n products yield fewer than sqrt(2n) distinct brand sizes, which bounds the windows below.
    size_keys = ["categories", "product_count"]
    size_histogram = brand_counts.groupBy(*size_keys).agg(
        F.count("brands").alias("n_brands"), F.sum("product_count").alias("n_products")
    )
    category_window = Window.partitionBy("categories")
    preceding_window = category_window.orderBy(F.desc("product_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    top_ranks = size_histogram.select(
        *size_keys,
        "n_brands",
        (F.zeroifnull(F.sum("n_brands").over(preceding_window)) + 1).alias(
            "brand_rank"
        ),
        F.sum("n_products").over(category_window).alias("category_size"),
    ).filter(
        (F.col("brand_rank") <= max_rank) & (F.col("category_size") >= min_products)
    )
    return (
        LookupTable(top_ranks, size_keys, "n_brands")
        .join_to(brand_counts.filter(F.col("brands").isNotNull()))
        .select(
            "categories",
            "brands",
            "product_count",
            F.col("brand_rank").cast("int"),
            (F.col("product_count") / F.col("category_size")).alias("product_share"),
        )
    )


def score_brands(products: DataFrame, min_products: int = MIN_BRAND_SIZE) -> DataFrame:
    """Compare each brand's mean nutrition score with the score expected from its category mix.

    An unadjusted mean mostly reflects which categories a brand sells, such as sweets.
    ``expected_score`` is the brand's mean if each product scored its category average, so a
    negative ``score_gap`` means the brand scores better than its direct competitors.
    """
    brand_category_totals = checkpoint(
        drop_missing(products, ["nutriscore_score"])
        .groupBy("categories", "brands")
        .agg(
            F.count("*").alias("n_products"), F.sum("nutriscore_score").alias("points")
        )
    )
    n_products = F.sum("n_products")
    mean = F.sum("points") / F.sum("n_products")
    category_means = brand_category_totals.groupBy("categories").agg(
        mean.alias("norm"), F.count("*").alias("n_brands")
    )
    expected = F.sum(F.col("norm") * F.col("n_products")) / n_products
    return (
        LookupTable(category_means, ["categories"], "n_brands")
        .join_to(drop_missing(brand_category_totals, ["brands"]))
        .groupBy("brands")
        .agg(
            n_products.alias("product_count"),
            mean.alias("avg_score"),
            expected.alias("expected_score"),
            (mean - expected).alias("score_gap"),
        )
        .filter(F.col("product_count") >= min_products)
    )


def calorie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cleaned products by calories."""
    products = cleaned_products(spark, data_dir)
    return rank_by_calories(products, scratch_folder(spark, "calorie-ranking")).rows


def product_standing_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's calories with the rest of its category."""
    return rank_calories_in_category(cleaned_products(spark, data_dir))


def top_brands_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten brands in each category that meets the minimum size."""
    return rank_top_brands(cleaned_products(spark, data_dir))


def brand_score_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each brand's mean score differs from the average for the same categories."""
    return score_brands(cleaned_products(spark, data_dir))
