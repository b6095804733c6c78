"""Parquet jobs: partitioning by category and year, outlier removal and type conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.cells import to_time, to_year
from larder.functions.text import folder_safe, is_filled
from larder.operators.columns import require_columns, with_json_numbers
from larder.operators.rows import deduplicate_with_counts, drop_missing
from larder.operators.summaries import total
from larder.plans.products import NUMBER_CONVERSIONS, deduplicate_listings
from larder.reporting import JobResult, finish
from larder.schema import LISTING_COLUMNS, ROW_ID
from larder.sources.category_folders import CategoryPartitionedStore
from larder.sources.tables import store_table
from larder.workspace import observe_metrics

# Required columns and accepted sodium range (inclusive) for the outlier removal job.
DESCRIBED_COLUMNS = ("product_name", "categories", "nutriments", "packaging")
SODIUM_RANGE = (0, 1000)

_CONVERSIONS = NUMBER_CONVERSIONS | {"created_datetime": to_time}


def with_partition_columns(records: DataFrame) -> DataFrame:
    """Sanitize ``categories`` for partition paths and add the creation ``year`` (null if unknown)."""
    has_timestamp = "created_datetime" in records.columns
    year = to_year("created_datetime") if has_timestamp else F.lit(None).cast("int")
    return records.withColumns({"categories": folder_safe("categories"), "year": year})


def store_in_folders(dump: DataFrame, output: str) -> JobResult:
    """Write the first complete row per barcode, partitioned by category and year."""
    products = with_partition_columns(
        deduplicate_listings(require_columns(dump, [*LISTING_COLUMNS, "code"]))
    )
    store = CategoryPartitionedStore(dump.sparkSession, output, products.schema)
    store.write(products)
    return finish("store_in_folders", store.read())


def remove_outliers(
    dump: DataFrame, output: str, sodium_range: tuple[float, float] = SODIUM_RANGE
) -> JobResult:
    """Drop incomplete rows and sodium outliers, then write the first row per name and barcode.

    ``sodium`` is parsed from the nutrient JSON. Outliers are excluded before deduplication, so an
    outlier is never kept in place of a later valid duplicate.
    """
    require_columns(dump, [*DESCRIBED_COLUMNS, "code"])
    complete = with_json_numbers(
        drop_missing(dump, DESCRIBED_COLUMNS), "nutriments", ["sodium"]
    )
    # Null out the keys of outliers so they form one group and are counted in the same pass.
    in_range = F.col("sodium").between(*sodium_range)
    dedup_keys = {
        name: F.when(in_range, F.col(name)) for name in ("product_name", "code")
    }
    deduplicated, observation = observe_metrics(
        deduplicate_with_counts(
            complete.withColumns(dedup_keys), list(dedup_keys), ROW_ID
        ),
        n_complete=total("n_rows"),
        n_in_range=total("n_rows", where=in_range),
        n_cleaned=F.count_if(in_range),
    )
    products = store_table(deduplicated.filter(in_range).drop("n_rows"), output)
    return finish("remove_outliers", products, **observation.get)


def convert_to_typed(dump: DataFrame, output: str) -> JobResult:
    """Write the full typed dump to ``products`` and conversion failures to ``bad_cells``.

    A conversion fails if a non-blank value converts to null. Each product retains the raw text of
    its failed values, so the quarantine table can be built without rescanning the dump.
    """
    require_columns(dump, _CONVERSIONS)
    raw = F.struct(*_CONVERSIONS).alias("_raw")
    typed = dump.select("*", raw).withColumns(
        {name: convert(name) for name, convert in _CONVERSIONS.items()}
    )
    conversion_errors = [
        F.when(
            F.col(name).isNull() & is_filled(f"_raw.{name}"),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"_raw.{name}").alias("raw_text"),
            ),
        )
        for name in _CONVERSIONS
    ]
    validated = (
        typed.withColumn("bad_cells", F.array_compact(F.array(*conversion_errors)))
        .withColumn("n_bad_cells", F.size("bad_cells"))
        .drop("_raw")
    )
    validated, observation = observe_metrics(
        validated, n_rows=F.count("*"), n_bad_cells=total("n_bad_cells")
    )
    products = store_table(validated, f"{output}/products")
    bad_cells = products.filter(F.col("n_bad_cells") > 0).select(
        ROW_ID, F.inline("bad_cells")
    )
    store_table(bad_cells, f"{output}/bad_cells")
    return finish("convert_to_typed", products, **observation.get)
