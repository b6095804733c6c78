"""End-to-end repair job that turns the raw dump into a publishable catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.barcodes import is_identifying_code, standard_barcode
from larder.functions.cells import to_integer, to_time
from larder.functions.nutrition import fits_in_100g, score_to_grade, to_grade
from larder.functions.text import (
    comma_entries,
    is_filled,
    is_not_like,
    join_matching_names,
)
from larder.operators.columns import require_columns, with_columns_computed_once
from larder.operators.joins import LookupTable
from larder.operators.rows import all_of
from larder.plans.products import DISCONTINUED_PATTERN
from larder.plans.quality.duplicates import merge_by_code
from larder.plans.repair.amounts import with_recovered_amounts
from larder.plans.repair.brands import resolve_brand_cells
from larder.plans.repair.categories import resolve_categories
from larder.plans.repair.sodium import with_sodium_in_grams
from larder.reporting import JobResult, finish
from larder.schema import (
    ENERGY_COLUMNS,
    LISTING_COLUMNS,
    NUTRIENT_COLUMNS,
    PRODUCT_COLUMNS,
)
from larder.sources import tables
from larder.workspace import observe_metrics, scratch_folder, temporary_folder


def repair_catalog(dump: DataFrame, output: str) -> JobResult:
    """Write one typed, repaired record per barcode on sale to Parquet.

    Unlike the cleaning jobs, this job merges duplicates and recovers invalid values where it can.
    Missing amounts are not imputed. A product is on sale unless ``states`` marks it discontinued
    (case-insensitive). The report counts dropped rows: those without a valid barcode and, after
    merging, those that have no name or are discontinued.

    ``repairs`` lists the repairs applied to each record, and the report counts records per repair:

    - ``merged``: multiple rows with the same barcode were merged
    - ``category``, ``brand``: a spelling variant was replaced with the canonical spelling
    - ``amount_recovered``: an amount was parsed from non-standard notation or the nutrient JSON
    - ``amount_dropped``: amounts that were out of range or summed to over 100 g were set to null
    - ``sodium_unit``: sodium was converted from milligrams
    - ``grade``: the grade was missing or inconsistent with the score
    """
    raw_df = require_columns(dump, PRODUCT_COLUMNS).withColumnRenamed(
        "code", "typed_code"
    )
    merged_df = merge_by_code(
        with_columns_computed_once(raw_df, {"code": standard_barcode("typed_code")})
    )
    has_name = is_filled("product_name")
    is_on_sale = is_not_like(F.lower("states"), DISCONTINUED_PATTERN, keep_null=True)
    merged_df, drop_metrics = observe_metrics(
        merged_df,
        n_dropped_nameless=F.count_if(~has_name),
        n_dropped_discontinued=F.count_if(has_name & ~is_on_sale),
    )
    # Materialize as Parquet: each repair scans a few columns of all records for its statistics.
    with temporary_folder(dump.sparkSession, "merged") as folder:
        records_df = tables.store_table(
            _cast_columns(merged_df.filter(has_name & is_on_sale)), folder
        )
        repaired_df = _with_canonical_names(
            with_sodium_in_grams(records_df), records_df
        )
        n_invalid_codes = dump.filter(~is_identifying_code("code")).count()
        return _publish(
            repaired_df, output, n_dropped_uncoded=n_invalid_codes, **drop_metrics.get
        )


def _publish(repaired_df: DataFrame, output: str, **drop_counts: int) -> JobResult:
    """Write the catalog with repaired values, recording the repairs applied to each row."""
    grade = F.coalesce(score_to_grade(), "stated_grade")
    has_valid_amounts = all_of(map(_is_valid_amount, ENERGY_COLUMNS)) & (
        F.col("unit") != "impossible"
    )
    repair_conditions = {
        "merged": F.col("n_rows") > 1,
        "category": F.col("canonical_categories") != F.col("categories"),
        "brand": F.col("real_brands") != F.col("stated_brands"),
        "amount_recovered": F.col("n_recovered") > 0,
        "amount_dropped": ~has_valid_amounts,
        "sodium_unit": F.col("unit") == "mg",
        "grade": ~grade.eqNullSafe(F.col("stated_grade")),
    }
    catalog_df = repaired_df.select(
        "code",
        "product_name",
        F.col("canonical_categories").alias("categories"),
        F.col("real_brands").alias("brands"),
        "packaging",
        "countries",
        "nutriscore_score",
        grade.alias("nutriscore_grade"),
        F.col("sodium_g_per_100g").alias("sodium_100g"),
        *(
            F.when(_is_valid_amount(name), F.col(name)).alias(name)
            for name in ENERGY_COLUMNS
        ),
        "created_datetime",
        F.array_remove(F.split(join_matching_names(repair_conditions), ","), "").alias(
            "repairs"
        ),
    )
    count_exprs = {
        f"n_{name}": F.count_if(F.array_contains("repairs", name))
        for name in repair_conditions
    }
    catalog_df, metrics = observe_metrics(
        catalog_df, n_products=F.count("*"), **count_exprs
    )
    return finish(
        "repair_catalog",
        tables.store_table(catalog_df, output),
        **metrics.get,
        **drop_counts,
    )


def _is_valid_amount(amount: str) -> Column:
    """Check that the amount and the sum of in-range macronutrients both fit in 100 g."""
    in_range_amounts = [
        F.when(fits_in_100g(name), F.col(name)).otherwise(0) for name in ENERGY_COLUMNS
    ]
    return fits_in_100g(amount) & fits_in_100g(sum(in_range_amounts))


def _cast_columns(records_df: DataFrame) -> DataFrame:
    """Select the catalog columns, parsing strings into numbers, timestamps and arrays."""
    return with_recovered_amounts(records_df).select(
        "code",
        *LISTING_COLUMNS,
        F.sort_array(comma_entries("brands")).alias("stated_brands"),
        comma_entries(F.lower("packaging")).alias("packaging"),
        comma_entries(F.lower("countries")).alias("countries"),
        to_integer("nutriscore_score").alias("nutriscore_score"),
        to_grade().alias("stated_grade"),
        *NUTRIENT_COLUMNS,
        to_time("created_datetime").alias("created_datetime"),
        "n_rows",
        "n_recovered",
    )


def _with_canonical_names(df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add ``canonical_categories`` and ``real_brands`` based on the spellings in ``records_df``."""
    categories_df = resolve_categories(records_df).select(
        "categories", "canonical_categories"
    )
    df = LookupTable(categories_df, ["categories"]).join_to(df, "left")
    return LookupTable(
        resolve_brand_cells(records_df), ["brands"], "product_count"
    ).join_to(df, "left")


def repaired_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed record per barcode on sale, fixing spellings, amounts, units and grades."""
    dump = tables.product_dump(spark, data_dir)
    return repair_catalog(dump, scratch_folder(spark, "repaired")).rows
