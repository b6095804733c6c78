"""Standard reports on the CSV store, and the end-to-end job that builds them from the raw dump."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.nutrition import calories
from larder.operators.columns import require_columns
from larder.operators.rows import drop_missing
from larder.operators.summaries import (
    best_per_group,
    group_profile,
    top_rows,
    value_counts,
)
from larder.plans.cleaning.store import read_store, write_store
from larder.plans.products import (
    MIN_CATEGORY_SIZE,
    clean_products,
    cleaned_products,
    nutrient_averages,
)
from larder.reporting import PREVIEW_ROWS, JobResult, finish, log_top_rows
from larder.schema import ENERGY_COLUMNS, LISTING_COLUMNS, NAME_KEY, NUTRIENT_COLUMNS
from larder.sources.delimited import Quoting
from larder.sources.dump import read_dump
from larder.sources.folders import fingerprint_listing, require_path, write_once
from larder.workspace import cached, scratch_folder

ANALYSIS_COLUMNS = (*LISTING_COLUMNS, *NUTRIENT_COLUMNS)


def count_by_category(products: DataFrame) -> DataFrame:
    """Count rows per unsplit ``categories`` value, treating null as its own group."""
    return value_counts(require_columns(products, ["categories"]), ["categories"])


def count_by_brand(products: DataFrame) -> DataFrame:
    """Count products per unsplit ``brands`` value, excluding products with no brand."""
    branded = drop_missing(require_columns(products, ["brands"]), ["brands"])
    return value_counts(branded, ["brands"], "product_count")


def richest_by_category(products: DataFrame) -> DataFrame:
    """Return the highest-calorie product in each category, breaking ties by name."""
    require_columns(products, [*NAME_KEY, *ENERGY_COLUMNS])
    with_calories = products.select(
        "categories", "product_name", calories().alias("calories")
    )
    return best_per_group(with_calories, ["categories"], "calories", ["product_name"])


def profile_categories(
    products: DataFrame, min_products: int = MIN_CATEGORY_SIZE
) -> DataFrame:
    """Compute nutrient averages for each category with at least ``min_products`` products."""
    require_columns(products, ["categories", *NUTRIENT_COLUMNS])
    return group_profile(
        products, ["categories"], nutrient_averages(), "product_count", min_products
    )


@dataclass(frozen=True)
class _Report:
    """A report's ``build`` function, label column (``subject``) and ranking column (``amount``)."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    subject: str
    amount: str


def _reports(min_products: int) -> list[_Report]:
    build_profiles = partial(profile_categories, min_products=min_products)
    return [
        _Report("category_count", count_by_category, "categories", "count"),
        _Report("brand_count", count_by_brand, "brands", "product_count"),
        _Report("top_calories", richest_by_category, "categories", "calories"),
        _Report("avg_sodium", build_profiles, "categories", "avg_sodium"),
    ]


def analyse_store(
    spark: SparkSession, store: str, output: str, min_products: int = MIN_CATEGORY_SIZE
) -> JobResult:
    """Write the full reports for a CSV store and return the top ten rows of each.

    The reports cover product counts per category and per brand, the highest-calorie product per
    category, and nutrient averages for categories with at least ``min_products`` products. Reports
    already completed for the same store files and ``min_products`` are skipped.
    """
    stored = require_columns(read_store(spark, store), ANALYSIS_COLUMNS)
    fingerprint = f"{fingerprint_listing(spark, store)}-{min_products}"
    top_entries, computed = [], []
    # Cache the input for all reports, since parsing the CSV costs more than any one of them.
    with cached(stored.select(*ANALYSIS_COLUMNS)) as products:
        for report in _reports(min_products):
            df, path = report.build(products), f"{output}/{report.name}"
            if write_once(spark, path, df.write.mode("overwrite").parquet, fingerprint):
                computed.append(report.name)
            top_entries.append(
                _get_top_entries(spark.read.schema(df.schema).parquet(path), report)
            )
    return finish(
        "analyse_store", reduce(DataFrame.union, top_entries), computed=computed
    )


def clean_and_analyse(
    spark: SparkSession,
    source: str,
    output: str,
    quoting: Quoting = Quoting.LINE,
    min_products: int = MIN_CATEGORY_SIZE,
) -> JobResult:
    """Clean the dump at ``source`` into ``output/store`` and write reports to ``output/reports``.

    The job is resumable: a rerun skips stages already completed for the same input files and
    recomputes the rest.
    """

    def write_cleaned(path: str) -> None:
        dump = read_dump(spark, source, quoting)
        write_store(clean_products(require_columns(dump, ANALYSIS_COLUMNS)), path)

    store_path = f"{output}/store"
    fingerprint = (
        f"{fingerprint_listing(spark, require_path(spark, source))}-{quoting.value}"
    )
    store_written = write_once(spark, store_path, write_cleaned, fingerprint)
    analysis = analyse_store(spark, store_path, f"{output}/reports", min_products)
    computed = (["store"] if store_written else []) + analysis.report["computed"]
    return finish("clean_and_analyse", analysis.rows, computed=computed)


def _get_top_entries(df: DataFrame, report: _Report) -> DataFrame:
    entries = df.select(
        F.col(report.subject).alias("subject"),
        F.col(report.amount).cast("double").alias("amount"),
    )
    top_entries = top_rows(drop_missing(entries, ["amount"]), "amount", PREVIEW_ROWS)
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(-F.col("amount"), "subject", "amount"))
    )
    return top_entries.select(F.posexplode(sorted_entries)).select(
        F.lit(report.name).alias("report"),
        (F.col("pos") + 1).alias("place"),
        "col.subject",
        "col.amount",
    )


def _load_stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    store_path = scratch_folder(spark, "store")
    write_store(cleaned_products(spark, data_dir), store_path)
    return read_store(spark, store_path)


def analyse_top_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-calorie product per category in the CSV store."""
    return richest_by_category(_load_stored_products(spark, data_dir))


def analyse_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per brand in the CSV store."""
    counts = count_by_brand(_load_stored_products(spark, data_dir))
    return log_top_rows("analyse_brand_counts", counts, "product_count")


def analyse_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nutrient averages for categories in the CSV store that meet the minimum size."""
    profiles = profile_categories(_load_stored_products(spark, data_dir))
    return log_top_rows("analyse_category_stats", profiles, "avg_sodium")
