"""Consistency checks between the category tree and product tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import comma_entries
from larder.operators.rows import drop_missing
from larder.operators.summaries import total, value_counts
from larder.plans.analysis.taxonomy import find_ancestors
from larder.sources import tables


def audit_tags(raw_df: DataFrame, tree_df: DataFrame) -> DataFrame:
    """Return each tag that fails a check, with its ``n_rows`` and first matching ``problem``.

    - ``unknown``: used by products, but absent from the tree
    - ``undefined_parent``: referenced as a parent, but has no row in the tree
    - ``cycle``: is its own ancestor
    - ``unused``: has no products and no child tags
    """
    tag_lists_df = value_counts(raw_df, ["categories_tags"], "n_rows")
    tags_df = tag_lists_df.select(
        F.explode(comma_entries("categories_tags")).alias("tag"), "n_rows"
    )
    tags_by_role = {
        "defined": tree_df.select("tag"),
        "parent": drop_missing(tree_df, ["parent_tag"]).select(
            F.col("parent_tag").alias("tag")
        ),
        "cycle": _find_cyclic_tags(tree_df),
    }
    for role, role_df in tags_by_role.items():
        tags_df = tags_df.unionByName(
            role_df.withColumn("role", F.lit(role)), allowMissingColumns=True
        )

    has_role = {role: F.count_if(F.col("role") == role) > 0 for role in tags_by_role}
    problem = (
        F.when(~has_role["defined"] & ~has_role["parent"], "unknown")
        .when(~has_role["defined"], "undefined_parent")
        .when(has_role["cycle"], "cycle")
        .when(~has_role["parent"] & (total("n_rows") == 0), "unused")
    )
    audit_df = tags_df.groupBy("tag").agg(
        problem.alias("problem"), total("n_rows").alias("n_rows")
    )
    return drop_missing(audit_df, ["problem"])


def _find_cyclic_tags(tree_df: DataFrame) -> DataFrame:
    """Find tags that are their own parent or an ancestor of one of their parents."""
    reversed_ancestors_df = find_ancestors(tree_df).select(
        F.col("tag").alias("parent_tag"), F.col("ancestor_tag").alias("tag")
    )
    cyclic_df = tree_df.join(reversed_ancestors_df, ["tag", "parent_tag"], "semi")
    return cyclic_df.unionByName(
        tree_df.filter(F.col("tag") == F.col("parent_tag"))
    ).select("tag")


def category_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category tags that are unknown, undefined, part of a cycle or unused."""
    return audit_tags(
        tables.product_dump(spark, data_dir), tables.category_tree(spark, data_dir)
    )
