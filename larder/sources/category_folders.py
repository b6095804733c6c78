"""A Parquet product store partitioned as ``categories=.../year=...``."""

from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder.operators.joins import LookupTable, has_key_hash
from larder.settings import IntSetting, session_defaults
from larder.sources.folders import (
    WITHOUT_CHECKSUM_FILES,
    resolve_hadoop_path,
    glob_paths,
    read_small_file,
    require_replaceable,
    write_small_file,
)
from larder.workspace import temporary_folder

PARTITION_COLUMNS = ("categories", "year")

# Flags rows that are already colocated with many others from the same partition.
IS_GROUPED = "is_grouped"

# File systems limit directory names to 255 bytes, including the column name prefix.
_MAX_NAME_BYTES = 240
_SHORTENED_LENGTH = 50
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EXACT_CATEGORY_COLUMN = "exact_categories"

# Maximum number of partitions to list in a partition pruning filter.
_MAX_NAMED_FOLDERS = 100_000

_WRITE_TASK_SIZES = {
    # One megabyte of rows can span hundreds of output files, so keep small writes parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Partitions larger than this are split across tasks, each writing its own file.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}

# Files of at least this size do not need compacting when their partition is rewritten.
LARGE_FILE_BYTES = IntSetting("spark.larder.largeFileBytes", 256 * 1024)


@dataclass(frozen=True)
class CategoryPartitionedStore:
    """A product store at ``folder``, partitioned by a path-safe ``categories`` and by ``year``.

    Empty strings, very long strings and Spark's null partition name cannot be partition values.
    Such categories get a surrogate value, and the original is stored in ``exact_categories``.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def write(self, products_df: DataFrame) -> None:
        """Overwrite the entire store, removing all partitions from earlier runs."""
        require_replaceable(self.spark, self.folder)
        self._write(_rebalance_for_write(products_df), "static")

    def replace_folders(self, products_df: DataFrame) -> None:
        """Overwrite only the partitions present in ``products_df``.

        Rows where the optional ``IS_GROUPED`` column is true are written without a shuffle.
        """
        if IS_GROUPED in products_df.columns:
            is_grouped = F.col(IS_GROUPED).eqNullSafe(True)
            ungrouped_df = products_df.filter(~is_grouped)
            grouped_df = products_df.filter(is_grouped)
            output_df = (
                _rebalance_for_write(ungrouped_df)
                .union(_with_partition_value(grouped_df))
                .drop(IS_GROUPED)
            )
        else:
            output_df = _rebalance_for_write(products_df)
        self._write(output_df, "dynamic")

    def empty_files(self, files_df: DataFrame) -> None:
        """Overwrite each ``file``, as returned by ``read``, with an empty Parquet file.

        Use this to clear a partition, since dynamic overwrite skips partitions with no new rows.
        """
        if files_df.isEmpty():
            return
        with temporary_folder(self.spark, "no-rows") as folder:
            self.spark.range(0).to(self._file_schema()).drop(
                *PARTITION_COLUMNS
            ).write.parquet(folder)
            empty_parquet = read_small_file(
                self.spark, glob_paths(self.spark, f"{folder}/part-*")[0]
            )
        file_system, root = resolve_hadoop_path(self.spark, self.folder)
        root_prefix = file_system.makeQualified(root).toUri().getPath() + "/"
        for (file,) in files_df.select("file").toLocalIterator():
            path = unquote(urlsplit(file).path)
            if not path.startswith(root_prefix) or ".." in path.split("/"):
                raise ValueError(f"{file} is not part of the store at {self.folder}")
            write_small_file(
                self.spark,
                f"{self.folder}/{path.removeprefix(root_prefix)}",
                empty_parquet,
            )

    def read(
        self, partitions_df: DataFrame | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the products, optionally limited to the categories and years in ``partitions_df``.

        ``with_file`` adds each row's source ``file`` and ``IS_GROUPED`` (true for large files).
        """
        # Cap listing parallelism; otherwise Spark starts one task per directory.
        n_tasks = self.spark.sparkContext.defaultParallelism
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks
        }
        with session_defaults(self.spark, listing_settings):
            stored_df = self.spark.read.schema(self._file_schema()).parquet(self.folder)
        if with_file:
            is_large_file = F.col("_metadata.file_size") >= LARGE_FILE_BYTES.of(
                self.spark
            )
            file_columns = {
                "file": F.col("_metadata.file_path"),
                IS_GROUPED: is_large_file,
            }
            stored_df = stored_df.withColumns(file_columns)
        if partitions_df is not None:
            stored_df = _filter_partitions(stored_df, partitions_df)
        return stored_df.withColumn(
            "categories", F.coalesce(_EXACT_CATEGORY_COLUMN, "categories")
        ).drop(_EXACT_CATEGORY_COLUMN)

    def _file_schema(self) -> StructType:
        return StructType(
            [*self.schema, StructField(_EXACT_CATEGORY_COLUMN, StringType())]
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.partitionBy(*PARTITION_COLUMNS)
        # Parquet pages have their own checksums, so checksum files only double the file count.
        writer = writer.options(
            partitionOverwriteMode=overwrite_mode, **WITHOUT_CHECKSUM_FILES
        )
        with session_defaults(self.spark, _WRITE_TASK_SIZES):
            writer.parquet(self.folder, mode="overwrite", compression="snappy")


def _with_partition_value(products_df: DataFrame) -> DataFrame:
    partition_value = _partition_value()
    category = F.col("categories")
    return products_df.withColumns(
        {
            _EXACT_CATEGORY_COLUMN: F.when(partition_value != category, category),
            "categories": partition_value,
        }
    )


def _rebalance_for_write(products_df: DataFrame) -> DataFrame:
    return _with_partition_value(products_df).hint("rebalance", *PARTITION_COLUMNS)


def _filter_partitions(stored_df: DataFrame, partitions_df: DataFrame) -> DataFrame:
    keys_df = partitions_df.select(_partition_value().alias("categories"), "year")
    hashes = keys_df.select(F.xxhash64(*PARTITION_COLUMNS)).take(_MAX_NAMED_FOLDERS + 1)
    if len(hashes) > _MAX_NAMED_FOLDERS:
        return LookupTable(keys_df, PARTITION_COLUMNS).join_to(stored_df, "semi")
    return stored_df.filter(
        has_key_hash(PARTITION_COLUMNS, (key_hash for (key_hash,) in hashes))
    )


def _partition_value() -> Column:
    category = F.col("categories")
    is_path_safe = F.octet_length(category).between(1, _MAX_NAME_BYTES) & (
        category != _NULL_PARTITION
    )
    surrogate = F.concat(
        F.substring(category, 1, _SHORTENED_LENGTH), F.lit("~"), F.md5(category)
    )
    return F.when(is_path_safe, category).otherwise(surrogate)
