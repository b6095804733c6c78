"""Comparison of the catalog before and after the change feed is applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cells import to_number
from larder.functions.nutrition import fits_in_100g
from larder.functions.text import join_matching_names
from larder.operators.columns import explode_cases
from larder.operators.rows import all_of
from larder.plans.changes.catalog import (
    prefilter_edited_rows,
    build_initial_catalog,
    get_latest_edits,
)
from larder.schema import DETAIL_COLUMNS, NAME_KEY, NUTRIENT_COLUMNS, NUTRIENTS
from larder.sources import tables

# A change by more than this factor and by at least this many grams is too large for a
# reformulation, so it is treated as a typo or unit correction.
CORRECTION_MIN_RATIO = 10
CORRECTION_GRAMS = 1


def compute_net_changes(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each product's net change (added, removed or changed) and the columns that differ."""
    existed = F.isnotnull("before")
    is_delete = F.col("is_delete")
    changed_columns = join_matching_names(
        {
            name: ~F.col(name).eqNullSafe(F.col("before")[name])
            for name in DETAIL_COLUMNS
        }
    )
    change_type = (
        F.when(existed & is_delete, "removed")
        .when(~existed & ~is_delete, "added")
        .when(F.col("changed_columns") != "", "changed")
    )
    return (
        _join_previous_values(dump, edits, DETAIL_COLUMNS)
        .withColumn("changed_columns", F.when(existed & ~is_delete, changed_columns))
        .select("code", change_type.alias("kind"), "changed_columns")
        .filter(F.isnotnull("kind"))
    )


def summarize_nutrient_changes(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Aggregate nutrient changes in edited products by category and nutrient.

    Only products with an unchanged name and category and valid old and new amounts are included.
    Typo corrections are counted separately and excluded from ``avg_change``.
    """
    has_same_key = all_of(F.col(name) == F.col("before")[name] for name in NAME_KEY)
    amounts = {
        name: {"old": to_number(F.col("before")[column]), "new": to_number(column)}
        for name, column in zip(NUTRIENTS, NUTRIENT_COLUMNS)
    }
    old, new = F.col("old"), F.col("new")
    exceeds_ratio = F.greatest(old, new) > CORRECTION_MIN_RATIO * F.least(old, new)
    delta = F.when(~exceeds_ratio | (F.abs(new - old) < CORRECTION_GRAMS), new - old)
    return (
        _join_previous_values(dump, edits, [*NAME_KEY, *NUTRIENT_COLUMNS])
        .filter(has_same_key & ~F.col("is_delete"))
        .select("categories", explode_cases("nutrient", amounts))
        .filter(fits_in_100g(old) & fits_in_100g(new))
        .groupBy("categories", "nutrient")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(delta < 0).alias("n_lowered"),
            F.count_if(delta > 0).alias("n_raised"),
            F.count_if(delta.isNull()).alias("n_corrected"),
            F.avg(delta).alias("avg_change"),
        )
    )


def _join_previous_values(
    dump: DataFrame, edits: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each barcode's latest edit to its original ``columns`` as ``before`` (null if new)."""
    initial_catalog = build_initial_catalog(prefilter_edited_rows(dump, edits))
    previous_values = initial_catalog.select("code", F.struct(*columns).alias("before"))
    return get_latest_edits(edits).join(previous_values, "code", "left")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes that the change feed makes to the catalog."""
    return compute_net_changes(*tables.read_dump_and_edits(spark, data_dir))


def reformulation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes in sodium, sugars, fat and proteins per category."""
    return summarize_nutrient_changes(*tables.read_dump_and_edits(spark, data_dir))
