"""Fuzzy matching of product names to find duplicates that exact matching misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import fingerprint
from larder.operators.joins import LookupTable
from larder.operators.near_text import find_one_edit_pairs
from larder.operators.rows import drop_missing
from larder.plans.products import cleaned_products
from larder.schema import ROW_ID
from larder.workspace import checkpoint


def find_near_duplicate_names(products_df: DataFrame) -> DataFrame:
    """Find pairs in the same brand and category whose lowercased names are at most one edit apart.

    Matching runs on distinct lowercased names (spellings), with brand and category as the blocking
    key (``shelf``). Each spelling is identified by its lowest row ID. Matches are then expanded
    to their products, which avoids generating pairs that are not part of the result.
    """
    spelling_key = ["shelf", "lowered"]
    names_df = checkpoint(
        drop_missing(products_df, ["brands"]).select(
            ROW_ID,
            F.col("product_name").alias("name"),
            fingerprint("categories", "brands").alias("shelf"),
            F.lower("product_name").alias("lowered"),
        )
    )
    spellings_df = checkpoint(
        names_df.groupBy(*spelling_key).agg(
            F.min(ROW_ID).alias("id"), F.count("*").alias("n_rows")
        )
    )
    duplicate_lookup = LookupTable(
        spellings_df.filter(F.col("n_rows") > 1), spelling_key, "n_rows"
    )
    members_df = duplicate_lookup.join_to(names_df, "left").select(
        F.coalesce("id", ROW_ID), ROW_ID, "name"
    )

    # Pair each duplicated spelling with itself so that its products match each other.
    case_pairs_df = duplicate_lookup.table.select(
        F.col("id").alias("id_a"), F.col("id").alias("id_b")
    )
    typo_pairs_df = find_one_edit_pairs(spellings_df, "id", "lowered", within=["shelf"])
    pairs_df = case_pairs_df.union(typo_pairs_df)
    for side in ("a", "b"):
        side_df = members_df.toDF(f"id_{side}", f"row_id_{side}", f"name_{side}")
        pairs_df = LookupTable(pairs_df, [f"id_{side}"]).expand(side_df)

    is_typo = F.col("id_a") != F.col("id_b")
    is_ordered = F.col("row_id_a") < F.col("row_id_b")
    return pairs_df.filter(is_typo | is_ordered).select(
        F.least("row_id_a", "row_id_b").alias("row_id_a"),
        F.greatest("row_id_a", "row_id_b").alias("row_id_b"),
        F.when(is_ordered, F.col("name_a")).otherwise(F.col("name_b")).alias("name_a"),
        F.when(is_ordered, F.col("name_b")).otherwise(F.col("name_a")).alias("name_b"),
        is_typo.cast("int").alias("n_edits"),
    )


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products in the same brand and category whose names differ by case or one edit."""
    return find_near_duplicate_names(cleaned_products(spark, data_dir))
