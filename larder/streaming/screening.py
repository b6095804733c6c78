"""Streaming outlier detection that flags edits for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from larder.operators.rows import drop_missing
from larder.plans.products import clean_products, nutrient_amounts, cast_numeric_columns
from larder.plans.quality.nutrients import compute_category_quartiles, is_iqr_outlier
from larder.sources import tables
from larder.sources.streams import read_edit_stream
from larder.streaming.dedupe import deduplicate_stream
from larder.streaming.job import StreamJob
from larder.workspace import scratch_folder

# IQR multiplier for Tukey's outer fences. The inner fences would flag too many edits to review.
EXTREME_IQR_MULTIPLIER = 3


class EditOutlierDetector(StreamJob):
    """Appends edited amounts that are extreme outliers for their category to a table, deduplicated.

    Baseline quartiles are computed from the cleaned products in ``dump`` when the job starts.
    Edits in categories with too few samples are not flagged.
    """

    schema = StructType(
        [
            StructField("edit_id", LongType()),
            *(
                StructField(name, StringType())
                for name in ("code", "categories", "nutrient")
            ),
            *(StructField(name, DoubleType()) for name in ("amount", "q1", "q3")),
        ]
    )

    def __init__(self, spark: SparkSession, folder: str, dump: DataFrame):
        super().__init__(spark, folder)
        self._dump = dump

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records = cast_numeric_columns(
            drop_missing(stream, ["categories"]).filter(~F.col("is_delete"))
        )
        amounts = nutrient_amounts(records, ["edit_id", "code", "categories"])
        with_quartiles = compute_category_quartiles(clean_products(self._dump)).join_to(
            amounts
        )
        outliers = with_quartiles.filter(is_iqr_outlier(EXTREME_IQR_MULTIPLIER)).select(
            self.schema.names
        )
        deduplicated = deduplicate_stream(outliers, ["edit_id", "nutrient"])
        return deduplicated.writeStream.format("parquet").option(
            "path", self.result_folder
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.result_folder)


def stream_suspect_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming nutrient amounts that are extreme outliers for their category in the dump."""
    dump = tables.product_dump(spark, data_dir)
    job = EditOutlierDetector(spark, scratch_folder(spark, "suspect-edits"), dump)
    return job.catch_up(read_edit_stream(spark, data_dir))
