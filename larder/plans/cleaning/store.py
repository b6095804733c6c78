"""The CSV store read by the analysis job, with one row per product name and category."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from larder.functions.nutrition import milligrams_to_grams
from larder.operators.columns import (
    get_column_types,
    require_columns,
    select_existing_columns,
    with_json_numbers,
)
from larder.operators.rows import all_present, deduplicate_with_counts, drop_missing
from larder.operators.summaries import total, value_counts
from larder.plans.products import cast_numeric_columns
from larder.reporting import JobResult, finish, preview_top
from larder.schema import NAME_KEY, NUTRIENT_COLUMNS, NUTRIENTS, ROW_ID
from larder.sources.delimited import (
    Quoting,
    is_one_large_file,
    read_delimited,
    store_delimited,
    write_delimited,
)
from larder.workspace import checkpoint_with_metrics

# Columns retained for analysis, in output order.
STORE_COLUMNS = (
    "product_name",
    "categories",
    "packaging",
    "brands",
    "nutriscore_score",
    "nutriscore_grade",
    *NUTRIENT_COLUMNS,
)

_STORE_TYPES = {"nutriscore_score": IntegerType()} | dict.fromkeys(
    NUTRIENT_COLUMNS, DoubleType()
)


def write_store(products: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the store columns present in the cleaned ``products``, overwriting existing output."""
    write_delimited(
        select_existing_columns(products, STORE_COLUMNS), path, single_file=single_file
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the products that ``write_store`` wrote to ``path``, as part files or a single file.

    Each part file is read by one task; a single large file is split across tasks.
    """
    quoting = Quoting.PAIRED if is_one_large_file(spark, path) else Quoting.MULTILINE
    return read_delimited(spark, path, types=_STORE_TYPES, quoting=quoting)


def clean_and_store(
    dump: DataFrame, output: str, single_file: bool = False
) -> JobResult:
    """Write the cleaned products as CSV, using the store columns present in the dump.

    The output directory holds part files, or one file if ``single_file`` is set. A single file is
    easier to share, but can only be written in parallel on a mounted file system.
    """
    require_columns(dump, NAME_KEY)
    groups = _NameGroups.of(dump, STORE_COLUMNS)
    write_store(groups.products(), output, single_file)
    return finish(
        "clean_and_store",
        read_store(dump.sparkSession, output),
        input_columns=get_column_types(dump),
        **groups.counts,
        largest_categories=groups.largest_cleaned_categories(),
    )


def normalize_nutrients(dump: DataFrame, output: str) -> JobResult:
    """Write the cleaned products as CSV with the nutrient JSON flattened and sodium in grams.

    ``sodium_100g`` is assumed to be in milligrams and is converted to ``sodium_g_per_100g``. For
    dumps with mixed units, see ``larder.plans.repair.sodium``. If there is no ``nutriments``
    column, the four JSON-derived columns are omitted.
    """
    require_columns(dump, STORE_COLUMNS)
    groups = _NameGroups.of(dump, [*STORE_COLUMNS, "nutriments"])
    products = groups.products()
    if "nutriments" in products.columns:
        products = with_json_numbers(products, "nutriments", NUTRIENTS).drop(
            "nutriments"
        )
    normalized = products.withColumn("sodium_100g", milligrams_to_grams("sodium_100g"))
    return finish(
        "normalize_nutrients",
        store_delimited(
            normalized.withColumnRenamed("sodium_100g", "sodium_g_per_100g"), output
        ),
        **groups.counts,
        largest_raw_categories=groups.largest_raw_categories(),
        largest_categories=groups.largest_cleaned_categories(),
    )


@dataclass(frozen=True)
class _NameGroups:
    """The dump deduplicated by name and category, with each group's first row and row count.

    Groups with incomplete keys are retained, so the output and all metrics come from a single
    scan of the dump.
    """

    rows: DataFrame
    counts: dict[str, int]

    @classmethod
    def of(cls, dump: DataFrame, columns: Sequence[str]) -> "_NameGroups":
        groups = deduplicate_with_counts(
            select_existing_columns(dump, [ROW_ID, *columns]), NAME_KEY, ROW_ID
        )
        rows, metrics = checkpoint_with_metrics(
            groups,
            n_input=total("n_rows"),
            n_complete=total("n_rows", where=all_present(NAME_KEY)),
            n_cleaned=F.count_if(all_present(NAME_KEY)),
        )
        return cls(rows, metrics)

    def products(self) -> DataFrame:
        return cast_numeric_columns(
            drop_missing(self.rows, NAME_KEY).drop(ROW_ID, "n_rows")
        )

    def largest_raw_categories(self) -> list[dict]:
        category_counts = self.rows.groupBy("categories").agg(
            total("n_rows").alias("count")
        )
        return preview_top(category_counts, "count")

    def largest_cleaned_categories(self) -> list[dict]:
        return preview_top(value_counts(self.products(), ["categories"]), "count")
