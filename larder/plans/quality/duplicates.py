"""Detect, compare, merge and cluster duplicate product records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.barcodes import is_identifying_code
from larder.functions.text import fingerprint, folded, is_filled, join_matching_names
from larder.operators.columns import with_columns_computed_once
from larder.operators.graphs import connected_components
from larder.operators.joins import LookupTable
from larder.operators.rows import all_of, drop_missing
from larder.operators.summaries import labels, total, value_counts
from larder.schema import DETAIL_COLUMNS, NAME_KEY, PRODUCT_COLUMNS, ROW_ID
from larder.sources import tables
from larder.workspace import checkpoint

# The deduplication keys used by the cleaning jobs, plus the strictest key (all columns).
DEDUPE_KEYS = {
    "code": ("code",),
    "name_categories": NAME_KEY,
    "name_code": ("product_name", "code"),
    "all_cells": PRODUCT_COLUMNS,
}


def compare_dedupe_keys(
    raw_df: DataFrame, keys: Mapping[str, Sequence[str]] = DEDUPE_KEYS
) -> DataFrame:
    """Count the rows each deduplication key would keep and remove, in a single scan."""
    fingerprints_df = raw_df.select(
        *(fingerprint(*columns).alias(name) for name, columns in keys.items())
    )
    unpivoted_df = fingerprints_df.unpivot([], list(keys), "dedupe_key", "fingerprint")
    counts_df = value_counts(
        unpivoted_df, ["dedupe_key", "fingerprint"], "n_rows"
    ).unionByName(
        labels(raw_df.sparkSession, "dedupe_key", keys), allowMissingColumns=True
    )
    group_size = F.col("n_rows")
    return counts_df.groupBy("dedupe_key").agg(
        F.count(group_size).alias("n_kept"),
        total(group_size - 1).alias("n_removed"),
        F.count_if(group_size > 1).alias("n_repeated_keys"),
        F.zeroifnull(F.max(group_size)).alias("largest_group"),
    )


def find_code_conflicts(raw_df: DataFrame) -> DataFrame:
    """Count the distinct versions of each duplicated barcode and list the conflicting columns.

    A null versus a non-null value counts as a separate version, but not as a conflict.
    """
    barcoded_df = drop_missing(raw_df, ["code"])
    duplicate_codes_df = value_counts(barcoded_df, ["code"], "n_rows").filter(
        F.col("n_rows") > 1
    )
    duplicates_df = LookupTable(duplicate_codes_df, ["code"], "n_rows").join_to(
        barcoded_df, "semi"
    )
    conflict_checks = {name: F.min(name) != F.max(name) for name in DETAIL_COLUMNS}
    return (
        value_counts(duplicates_df, PRODUCT_COLUMNS, "n_copies")
        .groupBy("code")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            join_matching_names(conflict_checks).alias("conflicting_columns"),
        )
    )


def merge_by_code(raw_df: DataFrame) -> DataFrame:
    """Merge rows by identifying barcode, taking the first populated value of each column."""
    first_values = [
        F.min_by(name, F.when(is_filled(name), F.col(ROW_ID))).alias(name)
        for name in DETAIL_COLUMNS
    ]
    barcoded_df = raw_df.filter(is_identifying_code("code"))
    return barcoded_df.groupBy("code").agg(*first_values, F.count("*").alias("n_rows"))


def dedupe_by_normalized_name(raw_df: DataFrame) -> DataFrame:
    """Keep the first row per name and category, ignoring case, whitespace and Unicode form."""
    spellings_df = (
        drop_missing(raw_df, NAME_KEY)
        .groupBy(*NAME_KEY)
        .agg(F.min(ROW_ID).alias(ROW_ID), F.count("*").alias("n_rows"))
    )
    normalized_key = {f"folded_{name}": folded(name) for name in NAME_KEY}
    return (
        with_columns_computed_once(spellings_df, normalized_key)
        .filter(all_of(F.col(name) != "" for name in normalized_key))
        .groupBy(*normalized_key)
        .agg(
            F.min_by(F.struct(ROW_ID, *NAME_KEY), ROW_ID).alias("first"),
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_spellings"),
        )
        .select("first.*", "n_rows", "n_spellings")
    )


def cluster_duplicates(raw_df: DataFrame) -> DataFrame:
    """Cluster rows that are transitively linked by barcode or by name and category.

    To avoid generating row pairs, all rows with a duplicated key collapse into one node,
    represented by the first row. Only a row that belongs to two different nodes adds an edge.
    """
    nodes_df = checkpoint(
        _with_key_representatives(raw_df).withColumn("node", F.coalesce("a", "b"))
    )
    component_lookup = LookupTable(
        connected_components(drop_missing(nodes_df, ["a", "b"])), ["node"]
    )
    linked_df = component_lookup.join_to(
        drop_missing(nodes_df, ["node"]).select(ROW_ID, "node"), "left"
    )
    linked_df = checkpoint(
        linked_df.select(ROW_ID, F.coalesce("component", "node").alias("component"))
    )
    clusters_df = linked_df.groupBy("component").agg(
        F.min(ROW_ID).alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered_df = (
        LookupTable(clusters_df, ["component"], "cluster_size")
        .join_to(linked_df)
        .drop("component")
    )
    singletons_df = nodes_df.filter(F.col("node").isNull()).select(
        ROW_ID, F.col(ROW_ID).alias("cluster_id"), F.lit(1).alias("cluster_size")
    )
    return clustered_df.unionByName(singletons_df)


def _with_key_representatives(raw_df: DataFrame) -> DataFrame:
    """Map each row to the first row ID of its barcode (``a``) and name (``b``), if duplicated."""
    has_name_key = all_of(is_filled(name) for name in NAME_KEY)
    keys_df = checkpoint(
        raw_df.select(
            ROW_ID,
            F.when(is_identifying_code("code"), F.col("code")).alias("a"),
            F.when(has_name_key, fingerprint(*NAME_KEY)).alias("b"),
        )
    )
    result_df = keys_df
    for key in ("a", "b"):
        # Null keys link no rows, but stay in the lookup so that the join can detect their skew.
        first_row_id = F.min(F.when(F.isnotnull(key), F.col(ROW_ID)))
        groups_df = keys_df.groupBy(key).agg(
            first_row_id.alias("first"), F.count("*").alias("n_rows")
        )
        duplicate_lookup = LookupTable(
            groups_df.filter(F.col("n_rows") > 1), [key], "n_rows"
        )
        result_df = (
            duplicate_lookup.join_to(result_df, "left")
            .withColumn(key, F.col("first"))
            .select(keys_df.columns)
        )
    return result_df


def dedupe_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many rows each deduplication key would remove from the dump."""
    return compare_dedupe_keys(tables.product_dump(spark, data_dir))


def duplicate_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting columns among rows that share a barcode."""
    return find_code_conflicts(tables.product_dump(spark, data_dir))


def merge_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows into one record per barcode, filling missing values from later rows."""
    return merge_by_code(tables.product_dump(spark, data_dir))


def dedupe_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dump by name and category, ignoring case, whitespace and Unicode form."""
    return dedupe_by_normalized_name(tables.product_dump(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rows into connected components by shared barcodes and names."""
    return cluster_duplicates(tables.product_dump(spark, data_dir))
