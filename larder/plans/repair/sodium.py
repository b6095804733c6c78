"""Detect whether sodium was entered in milligrams or grams.

A fixed threshold does not work: 15 means grams for a stock cube but milligrams for rice. Each
amount is therefore compared with the median for similar products.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.nutrition import (
    MILLIGRAMS_PER_GRAM,
    fits_in_100g,
    milligrams_to_grams,
)
from larder.operators.columns import with_columns_computed_once
from larder.operators.joins import LookupTable
from larder.operators.ranks import medians
from larder.operators.rows import all_of
from larder.plans.products import cleaned_products
from larder.schema import ENERGY_COLUMNS, NAME_KEY, NUTRIENT_COLUMNS, ROW_ID
from larder.workspace import checkpoint

# Grams of sodium in 100 g of pure salt, the upper bound for any food.
MAX_SODIUM_GRAMS = 39.4

# Minimum number of values a peer group needs for its median to be used.
MIN_PEERS = 5

# Ratios to the peer median above which a value is treated as milligrams. Labels list milligrams
# as whole numbers, so those use a lower threshold: the log-scale midpoint of 1x and 1000x.
WHOLE_NUMBER_RATIO = MILLIGRAMS_PER_GRAM**0.5
FRACTION_RATIO = 10 * WHOLE_NUMBER_RATIO

_PEER_GROUPS = ("category", "composition")


def repair_sodium(products_df: DataFrame) -> DataFrame:
    """Return each product's sodium as entered and in grams. See ``with_sodium_in_grams``."""
    nutrients_df = checkpoint(products_df.select(ROW_ID, *NAME_KEY, *NUTRIENT_COLUMNS))
    return with_sodium_in_grams(nutrients_df).drop(*ENERGY_COLUMNS)


def with_sodium_in_grams(products_df: DataFrame) -> DataFrame:
    """Add ``sodium_g_per_100g``, the inferred input ``unit``, and the ``evidence`` for it.

    ``unit`` is ``g``, ``mg``, ``missing``, or ``impossible`` if the amount is invalid in both
    units; the last two yield null. ``usual_sodium`` is the median for the product's category or,
    if the category is too small, for products with similar sugars, fat and proteins.
    ``products_df`` is scanned more than once.
    """
    sodium = F.col("sodium_100g")
    peer_median = F.col("usual_sodium")
    is_whole_number = sodium == F.rint(sodium)
    max_ratio = F.when(is_whole_number, WHOLE_NUMBER_RATIO).otherwise(FRACTION_RATIO)
    is_outlier = (sodium >= 1) & (sodium > max_ratio * peer_median)
    unit = (
        F.when(sodium.isNull(), "missing")
        .when(~milligrams_to_grams(sodium).between(0, MAX_SODIUM_GRAMS), "impossible")
        .when((sodium > MAX_SODIUM_GRAMS) | is_outlier, "mg")
        .otherwise("g")
    )
    evidence = F.when(~sodium.between(0, MAX_SODIUM_GRAMS), "physical_limit").when(
        sodium.isNotNull(), F.col("peer_group")
    )
    sodium_grams = F.when(unit == "mg", milligrams_to_grams(sodium)).when(
        unit == "g", sodium
    )
    return _with_peer_sodium(products_df).select(
        *products_df.columns,
        peer_median,
        unit.alias("unit"),
        evidence.alias("evidence"),
        sodium_grams.alias("sodium_g_per_100g"),
    )


def _with_peer_sodium(products_df: DataFrame) -> DataFrame:
    """Add ``usual_sodium``, the median of the first ``peer_group`` with enough values."""
    category = F.regexp_replace(F.lower("categories"), r"[^\p{L}\p{N}]+", "")
    keyed_df = with_columns_computed_once(
        products_df, {"category": category, "composition": _composition_bins()}
    )
    in_range_df = keyed_df.filter(F.col("sodium_100g").between(0, MAX_SODIUM_GRAMS))
    unpivoted_df = in_range_df.unpivot(
        "sodium_100g", list(_PEER_GROUPS), "peer_group", "peers"
    )
    medians_df = medians(
        unpivoted_df.filter(F.col("peers") != ""),
        ["peer_group", "peers"],
        "sodium_100g",
    )
    medians_df = checkpoint(medians_df.filter(F.col("n_values") >= MIN_PEERS))

    candidate_columns = []
    for name in _PEER_GROUPS:
        candidate = F.struct("peer_group", F.col("median").alias("usual_sodium")).alias(
            f"by_{name}"
        )
        lookup_df = medians_df.filter(F.col("peer_group") == name).select(
            "peers", candidate
        )
        keyed_df = LookupTable(lookup_df, ["peers"]).join_to(
            keyed_df, "left", on=[name]
        )
        candidate_columns.append(f"by_{name}")
    return keyed_df.withColumn("chosen", F.coalesce(*candidate_columns)).select(
        "*", "chosen.*"
    )


def _composition_bins() -> Column:
    """Build a grouping key from log2 bins of sugars, fat and proteins."""
    bins = [F.floor(F.log2(F.col(name) + 1)).cast("string") for name in ENERGY_COLUMNS]
    return F.when(all_of(map(fits_in_100g, ENERGY_COLUMNS)), F.concat_ws("/", *bins))


def repair_sodium_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sodium in grams for every cleaned product, converting only milligram values."""
    return repair_sodium(cleaned_products(spark, data_dir))
