"""Maintain the stored catalog from the edit stream instead of a static table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larder.plans.changes.catalog import Catalog
from larder.streaming.job import StreamJob


class StreamingCatalog(StreamJob):
    """Maintains the latest record per barcode by merging each micro-batch of edits.

    The first run initializes the catalog from ``dump``; later runs do not read it.
    """

    def __init__(self, spark: SparkSession, folder: str, dump: DataFrame):
        super().__init__(spark, folder)
        self._dump = dump
        self._catalog = Catalog(spark, self.result_folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._catalog.start_from(self._dump)
        return stream.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        return self._catalog.products()

    def _merge(self, edits_df: DataFrame, batch_id: int) -> None:
        self._catalog.merge_batch(edits_df, str(batch_id))
