"""Approximate aggregations that shuffle only mergeable sketches, never the raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.summaries import total
from larder.plans.products import MIN_CATEGORY_SIZE, cleaned_products
from larder.schema import NUTRIENT_COLUMNS, NUTRIENTS
from larder.sources import tables
from larder.workspace import checkpoint

DISTINCT_COLUMNS = {
    "approx_codes": "code",
    "approx_names": "product_name",
    "approx_brands": "brands",
}
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
FREQUENT_COLUMNS = ("code", "product_name", "categories", "brands")
FREQUENT_SHARE = 0.002

# 2**13 registers give a standard error of 1.2%.
_HLL_BITS = 13
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
# Frequency sketches are large, so they are merged into this many groups before the final merge.
_MERGE_FAN_IN = 256


def estimate_distinct(dump: DataFrame) -> DataFrame:
    """Count rows and estimate distinct barcodes, names and brands, per category and overall."""
    # Hash the values first because the HLL sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_BITS
        ).alias(name)
        for name, column in DISTINCT_COLUMNS.items()
    ]
    by_category = checkpoint(
        dump.groupBy("categories").agg(F.count("*").alias("n_rows"), *sketches)
    )
    overall = by_category.agg(
        total("n_rows").alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in DISTINCT_COLUMNS),
    )
    combined = by_category.withColumn("is_total", F.lit(False)).unionByName(
        overall.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in DISTINCT_COLUMNS]
    return combined.select("is_total", "categories", "n_rows", *estimates)


def estimate_quantiles(
    products: DataFrame, min_values: int = MIN_CATEGORY_SIZE
) -> DataFrame:
    """Estimate five quantiles per category and nutrient with at least ``min_values`` values."""
    summaries = [
        F.struct(
            F.lit(name).alias("nutrient"),
            F.count(column).alias("n_values"),
            F.percentile_approx(
                column, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("at"),
        )
        for name, column in zip(NUTRIENTS, NUTRIENT_COLUMNS)
    ]
    quantiles = [F.col("at")[index].alias(name) for index, name in enumerate(QUANTILES)]
    return (
        products.groupBy("categories")
        .agg(F.array(*summaries).alias("summaries"))
        .select("categories", F.inline("summaries"))
        .filter(F.col("n_values") >= min_values)
        .select("categories", "nutrient", "n_values", *quantiles)
    )


def find_frequent_items(
    dump: DataFrame,
    columns: Sequence[str] = FREQUENT_COLUMNS,
    min_support: float = FREQUENT_SHARE,
) -> DataFrame:
    """Find all values with a relative frequency of at least ``min_support``, and none below half that.

    The sketch's frequency error is less than a quarter of ``min_support``, so a threshold at three
    quarters of it satisfies both guarantees.
    """
    n_tracked = round(20 / min_support)
    n_candidates = round(2 / min_support)
    partial_sketches = dump.groupBy(F.spark_partition_id() % _MERGE_FAN_IN).agg(
        F.count("*").alias("n_rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(name), F.lit(n_tracked)
            ).alias(name)
            for name in columns
        ),
    )
    merged = (
        partial_sketches.unpivot(["n_rows"], list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(f"approx_top_k_combine(sketch, {n_tracked})").alias("sketch"),
        )
    )
    candidates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_candidates})"))
    return (
        merged.select(
            "column_name", "n_rows", candidates.alias("cell_text", "approx_count")
        )
        .filter(F.col("cell_text").isNotNull())
        .filter(F.col("approx_count") >= 0.75 * min_support * F.col("n_rows"))
        .drop("n_rows")
    )


def approx_distinct_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct barcode, name and brand counts, to help size a cleaning run."""
    return estimate_distinct(tables.product_dump(spark, data_dir))


def approx_nutrient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other quantiles of each nutrient per category."""
    return estimate_quantiles(cleaned_products(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent values per column, such as placeholders and generic names."""
    return find_frequent_items(tables.product_dump(spark, data_dir))
