"""Parse and validate raw file headers, and infer column types from the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.cells import infer_common_type, infer_cell_type
from larder.functions.text import column_name, split_tsv_line
from larder.operators.columns import explode_cases
from larder.operators.summaries import value_counts
from larder.plans.analysis.reports import ANALYSIS_COLUMNS
from larder.schema import LISTING_COLUMNS, NAME_KEY
from larder.sources import tables

REQUIRED_COLUMNS_BY_JOB = {
    "clean": NAME_KEY,
    "store": LISTING_COLUMNS,
    "analyse": ANALYSIS_COLUMNS,
}


def parse_file_layouts(files: DataFrame) -> DataFrame:
    """Return each file's normalized column ``names`` and any ``problem`` that makes it invalid."""
    names = F.col("names")
    header_error = F.when(names.isNull(), "no_header").when(
        F.size(F.array_distinct(names)) < F.size(names), "clashing_names"
    )
    return files.select(
        "file_id",
        "file_name",
        F.transform(split_tsv_line("header_line"), column_name).alias("names"),
    ).withColumn("problem", header_error)


def lacking(columns: Sequence[str]) -> Column:
    """Return the ``columns`` missing from a file's layout, preserving their order."""
    return F.coalesce(
        F.array_except(F.lit(list(columns)), "names"), F.lit(list(columns))
    )


def explode_headers(files: DataFrame) -> DataFrame:
    """Return one row per file and header field, with its 0-based ``ordinal`` and ``raw_name``."""
    cells = F.posexplode(split_tsv_line("header_line")).alias("ordinal", "raw_name")
    return files.select("file_id", cells)


def normalize_headers(files: DataFrame) -> DataFrame:
    """Normalize each header field and flag names that collide within the same file."""
    normalized = explode_headers(files).withColumn(
        "column_name", column_name("raw_name")
    )
    name_count = F.count("*").over(Window.partitionBy("file_id", "column_name"))
    return normalized.withColumn("clashes", name_count > 1)


def find_missing_columns(
    files: DataFrame,
    lines: DataFrame,
    required_by_job: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS_BY_JOB,
) -> DataFrame:
    """Return the missing required columns for each file and job, with the file's line count."""
    missing_by_job = {
        job: {"lacking": lacking(columns)} for job, columns in required_by_job.items()
    }
    return (
        parse_file_layouts(files)
        .join(value_counts(lines, ["file_id"], "n_lines"), "file_id", "left")
        .select("file_id", "n_lines", explode_cases("job", missing_by_job))
        .select(
            "file_id",
            "job",
            F.array_join("lacking", ",").alias("missing_columns"),
            (F.size("lacking") == 0).alias("is_complete"),
            F.zeroifnull("n_lines").alias("n_lines"),
        )
    )


def infer_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values in each column of each file."""
    cells = lines.select(
        "file_id", F.posexplode(split_tsv_line("line_text")).alias("ordinal", "cell")
    )
    column_types = (
        cells.filter(F.col("cell") != "")
        .withColumn("kind", infer_cell_type("cell"))
        .groupBy("file_id", "ordinal")
        .agg(
            infer_common_type("kind").alias("data_type"), F.count("*").alias("n_values")
        )
    )
    return (
        explode_headers(files)
        .join(column_types, ["file_id", "ordinal"], "left")
        .select(
            "file_id",
            "ordinal",
            "raw_name",
            F.coalesce("data_type", F.lit("string")).alias("data_type"),
            F.zeroifnull("n_values").alias("n_values"),
        )
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the column names of each raw file and flag collisions."""
    return normalize_headers(tables.dump_files(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw file for the columns that each job requires."""
    return find_missing_columns(*tables.read_files_and_lines(spark, data_dir))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw file from its contents."""
    return infer_types(*tables.read_files_and_lines(spark, data_dir))
