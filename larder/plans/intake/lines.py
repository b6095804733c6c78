"""Parse raw lines into columns using each file's header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import count_occurrences, split_tsv_line
from larder.operators.joins import LookupTable
from larder.plans.cleaning.store import STORE_COLUMNS, read_store, write_store
from larder.plans.intake.headers import parse_file_layouts, lacking
from larder.plans.products import clean_products
from larder.reporting import JobResult, finish, preview
from larder.schema import PRODUCT_COLUMNS, ROW_ID
from larder.sources import tables
from larder.workspace import scratch_folder

# Maximum number of files listed in the log. The ``files`` output table has the full list.
_MAX_FILES_LOGGED = 100


def get_column_positions(columns: Sequence[str]) -> Column:
    """Return a struct of each column's 0-based index in a file's layout, or -1 if missing."""
    indices = [
        (F.array_position("names", name) - 1).cast("int").alias(name)
        for name in columns
    ]
    return F.struct(*indices).alias("positions")


def extract_cells(columns: Sequence[str]) -> list[Column]:
    """Extract ``columns`` from a line's ``cells`` using ``positions``. Empty fields become null."""
    return [
        F.nullif(F.get("cells", F.col("positions")[name]), F.lit("")).alias(name)
        for name in columns
    ]


def parse_lines(
    files: DataFrame,
    lines: DataFrame,
    columns: Sequence[str] = PRODUCT_COLUMNS,
    only_fitting: bool = False,
) -> DataFrame:
    """Parse the non-empty lines of all valid files into ``columns``. Missing columns are null.

    If ``only_fitting`` is set, drop lines whose field count differs from their header's.
    """
    valid_files = parse_file_layouts(files).filter(F.isnull("problem"))
    layout_columns = [get_column_positions(columns), F.size("names").alias("width")]
    layouts = LookupTable(valid_files.select("file_id", *layout_columns), ["file_id"])
    return (
        layouts.join_to(lines.filter(F.col("line_text") != ""))
        .withColumn("cells", split_tsv_line("line_text"))
        .filter((F.size("cells") == F.col("width")) | (not only_fitting))
        .select("line_id", "file_id", *extract_cells(columns))
    )


def load_files(files: DataFrame, lines: DataFrame, output: str) -> JobResult:
    """Write the lines of all valid files to a single ``products`` table.

    Files with no header or with duplicate column names are skipped. A separate ``files`` table
    records the skipped files and the product columns missing from each remaining file.
    """
    products = tables.store_table(parse_lines(files, lines), f"{output}/products")
    return finish(
        "load_files", products, **_report_files(files, PRODUCT_COLUMNS, output)
    )


def clean_files(files: DataFrame, lines: DataFrame, output: str) -> JobResult:
    """Clean and merge all valid files into a single CSV ``store``.

    Rows are deduplicated by name and category across files, keeping the earliest line. A separate
    ``files`` table records the skipped files and the store columns missing from each file.
    """
    dump = parse_lines(files, lines, STORE_COLUMNS).withColumnRenamed("line_id", ROW_ID)
    write_store(clean_products(dump), f"{output}/store")
    products = read_store(files.sparkSession, f"{output}/store")
    return finish(
        "clean_files", products, **_report_files(files, STORE_COLUMNS, output)
    )


def quarantine_ragged(files: DataFrame, lines: DataFrame, output: str) -> JobResult:
    """Sort all lines into ``outcome=accepted`` and ``outcome=quarantined``; return the latter.

    A line is quarantined if it is empty, has no header, or has another number of cells than its
    header, because then cells may have shifted.
    """
    expected = F.col("expected_cells")
    actual = F.col("found_cells")
    reason = (
        F.when(expected.isNull(), "no_header")
        .when(F.col("line_text") == "", "empty")
        .when(actual < expected, "too_few")
        .when(actual > expected, "too_many")
    )
    expected_counts = files.select(
        "file_id", _cell_count("header_line").alias("expected_cells")
    )
    validated = (
        LookupTable(expected_counts, ["file_id"])
        .join_to(lines, "left")
        .withColumn("found_cells", _cell_count("line_text"))
        .select(
            "line_id", "file_id", reason.alias("reason"), expected, actual, "line_text"
        )
        .withColumn(
            "outcome", F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
        )
    )
    stored = tables.store_table(validated, output, partition_by=["outcome"])
    quarantined = stored.filter(F.col("outcome") == "quarantined").drop("outcome")
    return finish("quarantine_ragged", quarantined)


def _cell_count(line_col: str) -> Column:
    return count_occurrences(line_col, "\t") + 1


def _report_files(
    files: DataFrame, columns: Sequence[str], output: str
) -> dict[str, list[dict]]:
    """Write per-file validation results to ``files`` and return the issues as report entries."""
    results = (
        parse_file_layouts(files).withColumn("lacking", lacking(columns)).drop("names")
    )
    results = tables.store_table(results, f"{output}/files").orderBy("file_id")
    skipped = results.filter(F.isnotnull("problem")).drop("lacking")
    incomplete = results.filter(F.isnull("problem") & (F.size("lacking") > 0)).drop(
        "problem"
    )
    return {
        "skipped_files": preview(skipped, _MAX_FILES_LOGGED),
        "incomplete_files": preview(incomplete, _MAX_FILES_LOGGED),
    }


def read_tab_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into a single table of product columns."""
    files, lines = tables.read_files_and_lines(spark, data_dir)
    return load_files(files, lines, scratch_folder(spark, "loaded")).rows


def clean_store_mixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CSV store from raw files with different headers."""
    files, lines = tables.read_files_and_lines(spark, data_dir)
    return clean_files(files, lines, scratch_folder(spark, "mixed")).rows


def quarantine_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw lines that do not conform to their file's header."""
    files, lines = tables.read_files_and_lines(spark, data_dir)
    return quarantine_ragged(files, lines, scratch_folder(spark, "lines")).rows
