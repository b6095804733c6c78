"""Resolve free-text category paths to canonical categories.

Reports group by the exact string, so each spelling variant would otherwise form its own category.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import folded, is_filled
from larder.operators.joins import LookupTable
from larder.operators.summaries import value_counts
from larder.sources import tables
from larder.workspace import checkpoint

# Expand a leaf name to a full path if that path has at least this share of the rows whose
# multi-segment path ends in that leaf.
LEAF_SHARE = 0.9


def resolve_categories(df: DataFrame) -> DataFrame:
    """Map each non-blank category value to its ``canonical_categories``, with its ``n_rows``.

    Values that differ only in case, whitespace, Unicode form or trailing dots resolve to their
    most frequent spelling. A leaf name such as ``Biscuits`` is expanded to the full path that ends
    in it. ``kind`` is ``canonical``, ``respelled`` or ``completed``.
    """
    counts_df = value_counts(
        df.filter(is_filled("categories")), ["categories"], "n_rows"
    )
    normalized_df = checkpoint(
        counts_df.withColumn("path", _normalize_path("categories"))
    )
    paths_df = normalized_df.groupBy("path").agg(
        F.count("*").alias("n_texts"),
        F.sum("n_rows").alias("size"),
        F.min(F.struct(-F.col("n_rows"), "categories"))["categories"].alias("spelling"),
    )
    path_lookup = LookupTable(
        paths_df.join(_find_path_completions(paths_df), "path", "left"),
        ["path"],
        "n_texts",
    )
    resolution_type = (
        F.when(F.isnotnull("completion"), "completed")
        .when(F.col("spelling") != F.col("categories"), "respelled")
        .otherwise("canonical")
    )
    canonical = F.coalesce("completion", "spelling").alias("canonical_categories")
    return path_lookup.join_to(normalized_df).select(
        "categories", canonical, resolution_type.alias("kind"), "n_rows"
    )


def _find_path_completions(paths_df: DataFrame) -> DataFrame:
    """Map each leaf name (as ``path``) to its dominant full path, if that meets ``LEAF_SHARE``."""
    return (
        paths_df.filter(F.col("path").contains(","))
        .groupBy(F.substring_index("path", ",", -1).alias("path"))
        .agg(
            F.max_by("spelling", "size").alias("completion"),
            (F.max("size") / F.sum("size")).alias("share"),
        )
        .filter(F.col("share") >= LEAF_SHARE)
        .drop("share")
    )


def _normalize_path(column: str) -> Column:
    """Normalize and trim each path segment, then join the non-empty segments with commas."""
    segments = F.transform(
        F.split(folded(column), ","), lambda segment: F.btrim(segment, F.lit(" ."))
    )
    return F.array_join(F.array_remove(segments, ""), ",")


def canonical_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category value in the dump to its canonical category."""
    return resolve_categories(tables.product_dump(spark, data_dir))
