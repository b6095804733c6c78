"""Category hierarchy analysis. Tags may have multiple parents and edges may form cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import comma_entries
from larder.operators.graphs import shortest_paths
from larder.operators.joins import LookupTable
from larder.plans.products import cleaned_products, nutrient_averages
from larder.schema import NUTRIENT_COLUMNS, ROW_ID
from larder.sources import tables


def find_ancestors(tree: DataFrame) -> DataFrame:
    """Return every (tag, ancestor) pair with its shortest path length."""
    edges = tree.select(
        F.col("tag").alias("source"), F.col("parent_tag").alias("target")
    )
    return shortest_paths(edges).toDF("tag", "ancestor_tag", "n_links")


def profile_tags(products: DataFrame, tree: DataFrame) -> DataFrame:
    """Roll up product counts and nutrient averages, counting a product once per tag or ancestor.

    Products are pre-aggregated by tag list, so only distinct lists are joined to the hierarchy.
    """
    tag_lists = products.groupBy("categories_tags").agg(
        F.min(ROW_ID).alias("list_id"),
        F.count("*").alias("product_count"),
        *(F.sum(name).alias(f"sum_{name}") for name in NUTRIENT_COLUMNS),
        *(F.count(name).alias(f"n_{name}") for name in NUTRIENT_COLUMNS),
    )
    agg_columns = tag_lists.drop("categories_tags", "list_id").columns
    direct_tags = tag_lists.withColumn(
        "tag", F.explode(comma_entries("categories_tags"))
    )
    joined = LookupTable(find_ancestors(tree).drop("n_links"), ["tag"]).join_to(
        direct_tags, "left"
    )
    memberships = (
        joined.withColumn("tag", F.explode(F.array("tag", "ancestor_tag")))
        .filter(F.col("tag").isNotNull())
        .groupBy("list_id", "tag")
        .agg(*(F.any_value(name).alias(name) for name in agg_columns))
    )
    return memberships.groupBy("tag").agg(
        F.sum("product_count").alias("product_count"),
        *(
            F.try_divide(F.sum(f"sum_{column}"), F.sum(f"n_{column}")).alias(avg_column)
            for avg_column, column in nutrient_averages().items()
        ),
    )


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each tag in the category tree."""
    return find_ancestors(tables.category_tree(spark, data_dir))


def category_tree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product counts and nutrient averages at every level of the category tree."""
    return profile_tags(
        cleaned_products(spark, data_dir), tables.category_tree(spark, data_dir)
    )
