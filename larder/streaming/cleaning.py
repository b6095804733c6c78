"""Streaming jobs that clean incoming edits. Spark's file sink commits each batch exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.operators.rows import drop_missing
from larder.plans.cleaning.export import EXPORT_COLUMNS
from larder.plans.products import is_on_sale
from larder.schema import LISTING_COLUMNS, NAME_KEY, edit_fields
from larder.sources.json_lines import read_json_lines
from larder.sources.streams import read_edit_stream
from larder.streaming.dedupe import deduplicate_stream
from larder.streaming.job import StreamJob
from larder.workspace import scratch_folder


class CleanExport(StreamJob):
    """Appends edits for complete, on-sale products to a JSON sink, deduplicated by ``edit_id``."""

    schema = edit_fields("edit_id", *EXPORT_COLUMNS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = drop_missing(stream, LISTING_COLUMNS).filter(
            ~F.col("is_delete") & is_on_sale()
        )
        deduplicated_df = deduplicate_stream(
            valid_df.select(self.schema.names), ["edit_id"]
        )
        return deduplicated_df.writeStream.format("json").option(
            "path", self.result_folder
        )

    def result(self) -> DataFrame:
        return read_json_lines(self.spark, self.result_folder, self.schema)


class NewProducts(StreamJob):
    """Appends the first occurrence of each (name, category) pair to a Parquet table."""

    schema = edit_fields(*NAME_KEY, "edit_id", "code", "brands")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = drop_missing(stream, NAME_KEY).filter(~F.col("is_delete"))
        deduplicated_df = deduplicate_stream(
            valid_df.select(self.schema.names), NAME_KEY
        )
        return deduplicated_df.writeStream.format("parquet").option(
            "path", self.result_folder
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.result_folder)


def stream_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid edits from the change feed to JSON and return the exported rows."""
    job = CleanExport(spark, scratch_folder(spark, "clean-export"))
    return job.catch_up(read_edit_stream(spark, data_dir))


def stream_dedupe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed by product name and category."""
    job = NewProducts(spark, scratch_folder(spark, "new-products"))
    return job.catch_up(read_edit_stream(spark, data_dir))
