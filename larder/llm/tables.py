"""Readers for the corpus's Parquet tables, which share one data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, plus 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read evaluation items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))
