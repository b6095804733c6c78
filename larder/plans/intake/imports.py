"""Ingest text files into the data directory tables that all queries read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import LookupTable
from larder.reporting import JobResult, finish
from larder.schema import PRODUCT_COLUMNS, ROW_ID
from larder.sources.folders import require_path
from larder.sources.numbering import number_in_file_order
from larder.sources.tables import store_table, table_path


def import_dump(dump: DataFrame, data_dir: str) -> JobResult:
    """Write a dump to the ``product_dump`` table in ``data_dir``, with product columns as strings.

    Extra columns are dropped, and missing product columns are filled with nulls.
    """
    missing_columns = [name for name in PRODUCT_COLUMNS if name not in dump.columns]
    padded = dump.withColumns({name: F.lit(None) for name in missing_columns})
    records = padded.select(
        ROW_ID, *(F.col(name).cast("string") for name in PRODUCT_COLUMNS)
    )
    stored = store_table(records, table_path(data_dir, "product_dump"))
    return finish("import_dump", stored, absent_columns=missing_columns)


def import_files(spark: SparkSession, source: str, data_dir: str) -> JobResult:
    """Write raw files to ``dump_files`` and ``dump_lines``, regardless of their headers.

    Lines are stored unparsed and numbered by file name, then by position within the file.
    """
    raw_lines = spark.read.text(require_path(spark, source)).withColumnRenamed(
        "value", "line_text"
    )
    lines_with_path = raw_lines.withColumn("file_name", F.col("_metadata.file_path"))
    lines = number_in_file_order(lines_with_path, "line_id")

    # Use the header's line ID as the file ID.
    file_stats = lines.groupBy("file_name").agg(
        F.min("line_id").alias("file_id"), F.count("*").alias("n_lines")
    )
    lines = LookupTable(file_stats, ["file_name"], "n_lines").join_to(lines)
    is_header = F.col("line_id") == F.col("file_id")
    data_lines = lines.filter(~is_header).select("line_id", "file_id", "line_text")
    store_table(data_lines, table_path(data_dir, "dump_lines"))

    files = lines.filter(is_header).select(
        "file_id", "file_name", F.col("line_text").alias("header_line")
    )
    return finish(
        "import_files", store_table(files, table_path(data_dir, "dump_files"))
    )
