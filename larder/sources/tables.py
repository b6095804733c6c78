"""Read and write the catalog's Parquet tables, which share one data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.sources.folders import require_replaceable


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def product_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw dump: ``row_id`` plus the product columns as unparsed strings."""
    return spark.read.parquet(table_path(data_dir, "product_dump"))


def product_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post-dump change feed: full-row upserts and deletes, possibly late or duplicated."""
    return spark.read.parquet(table_path(data_dir, "product_edits"))


def dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file metadata: one row per third-party TSV file, with its header line."""
    return spark.read.parquet(table_path(data_dir, "dump_files"))


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of the files in ``dump_files``."""
    return spark.read.parquet(table_path(data_dir, "dump_lines"))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the category hierarchy as edges from ``tag`` to ``parent_tag``."""
    return spark.read.parquet(table_path(data_dir, "category_tree"))


def read_dump_and_edits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the two input tables for the change jobs."""
    return product_dump(spark, data_dir), product_edits(spark, data_dir)


def read_files_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the two input tables for the intake jobs."""
    return dump_files(spark, data_dir), dump_lines(spark, data_dir)


def store_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting earlier output, and read it back."""
    require_replaceable(df.sparkSession, folder)
    df.write.parquet(folder, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)
