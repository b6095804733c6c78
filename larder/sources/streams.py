"""Streaming sources for the change feed and the raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.schema import EDIT_SCHEMA, LINE_SCHEMA
from larder.settings import STREAM_BATCH_BYTES
from larder.sources.folders import is_file, require_path
from larder.sources.tables import table_path


def read_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    if is_file(spark, require_path(spark, path)):
        # The file source requires a directory or glob, so convert the file path to a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES.of(spark)).parquet(
        path
    )


def read_edit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed in ``data_dir`` as a stream."""
    return read_stream(spark, table_path(data_dir, "product_edits"), EDIT_SCHEMA)


def read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines in ``data_dir`` as a stream."""
    return read_stream(spark, table_path(data_dir, "dump_lines"), LINE_SCHEMA)
