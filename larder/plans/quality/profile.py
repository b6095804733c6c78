"""Column profiling and type inference for the raw product dump."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cells import CELL_TYPES, infer_common_type, infer_cell_type
from larder.functions.text import folder_safe, is_blank
from larder.operators.joins import LookupTable
from larder.operators.summaries import labels, total, value_counts
from larder.reporting import JobResult, finish
from larder.schema import PRODUCT_COLUMNS, ROW_ID
from larder.sources import tables
from larder.workspace import checkpoint


def profile_columns(
    df: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS
) -> DataFrame:
    """Compute the null, blank and distinct counts and the maximum length of each string column."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "cell")
    counts_df = value_counts(
        unpivoted_df, ["column_name", "cell"], "n_cells"
    ).unionByName(
        labels(df.sparkSession, "column_name", columns), allowMissingColumns=True
    )
    return counts_df.groupBy("column_name").agg(
        total("n_cells").alias("n_rows"),
        total("n_cells", where=F.col("cell").isNull()).alias("n_null"),
        total("n_cells", where=is_blank("cell")).alias("n_blank"),
        F.count("cell").alias("n_distinct"),
        F.max(F.length("cell")).alias("max_length"),
    )


def report_implied_types(df: DataFrame) -> JobResult:
    """Infer a common type for each string column and count its values by narrowest type.

    Null and empty values are ignored. The report lists the types in column order.
    """
    cells_df = df.select(F.posexplode(F.array(*df.columns)).alias("ordinal", "cell"))
    cell_types_df = cells_df.select(
        "ordinal", infer_cell_type("cell").alias("kind")
    ).unionByName(
        labels(df.sparkSession, "ordinal", range(len(df.columns))),
        allowMissingColumns=True,
    )
    type_counts = [
        F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in CELL_TYPES
    ]
    column_types_df = cell_types_df.groupBy("ordinal").agg(
        infer_common_type("kind").alias("data_type"), *type_counts
    )
    named_types_df = column_types_df.select(
        F.get(F.lit(df.columns), F.col("ordinal")).alias("column_name"), "*"
    )
    report_df = checkpoint(named_types_df).orderBy("ordinal")
    inferred_types = dict(
        report_df.select("column_name", "data_type").take(len(df.columns))
    )
    return finish("report_implied_types", report_df, implied_types=inferred_types)


def map_sanitized_categories(raw_df: DataFrame) -> DataFrame:
    """Map each category to its sanitized directory name and count the spellings sharing it."""
    category_counts_df = value_counts(raw_df, ["categories"], "n_rows")
    sanitized_df = checkpoint(
        category_counts_df.select(
            "categories", folder_safe("categories").alias("safe_name"), "n_rows"
        )
    )
    name_counts_df = value_counts(sanitized_df, ["safe_name"], "n_spellings")
    return LookupTable(name_counts_df, ["safe_name"], "n_spellings").join_to(
        sanitized_df
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dump column for nulls, blanks, cardinality and maximum length."""
    return profile_columns(tables.product_dump(spark, data_dir))


def dump_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dump column's inferred type and the value types that prevent a narrower one."""
    return report_implied_types(tables.product_dump(spark, data_dir).drop(ROW_ID)).rows


def sanitize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which category values map to the same directory after sanitization."""
    return map_sanitized_categories(tables.product_dump(spark, data_dir))
