"""Streaming state that is rewritten per bucket and uses bounded storage."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.settings import STATE_BUCKETS
from larder.sources.folders import (
    list_completed_folders,
    mark_finished,
    read_small_file,
    write_small_file,
)

BUCKET = "bucket"
_MANIFEST = "_MANIFEST"


@dataclass(frozen=True)
class Generation:
    """Manifest of the state after one batch.

    Bucket ``b`` is stored in partition ``2b`` or ``2b + 1``, whichever is listed in ``parts``.
    """

    number: int
    batch_id: int
    n_buckets: int
    parts: list[int]

    def bucket_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.n_buckets)).cast("int")

    def successor(self, batch_id: int, changed_buckets: Iterable[int]) -> "Generation":
        """Return the next generation, switching each changed bucket to its alternate partition."""
        part_by_bucket = {part // 2: part for part in self.parts}
        part_by_bucket |= {
            bucket: part_by_bucket.get(bucket, 2 * bucket + 1) ^ 1
            for bucket in changed_buckets
        }
        return replace(
            self,
            number=self.number + 1,
            batch_id=batch_id,
            parts=sorted(part_by_bucket.values()),
        )


@dataclass(frozen=True)
class BucketedState:
    """State tables with a ``BUCKET`` column, and a result derived from them, stored in ``folder``.

    Each bucket and the result are double-buffered: writes alternate between two locations, so the
    current and previous generations are retained and older ones are overwritten. Publishing
    commits a generation, so a batch that fails before then has no effect on readers.
    """

    spark: SparkSession
    folder: str

    def current(self) -> Generation:
        """Return the latest published generation. The first generation fixes the bucket count."""
        published = [
            Generation(
                **json.loads(read_small_file(self.spark, f"{folder}/{_MANIFEST}"))
            )
            for folder in list_completed_folders(self.spark, f"{self.folder}/result/*")
        ]
        initial = Generation(0, -1, STATE_BUCKETS.of(self.spark), [])
        return max(published, key=lambda generation: generation.number, default=initial)

    def read(
        self,
        generation: Generation,
        table: str,
        schema: StructType,
        buckets: set[int] | None = None,
    ) -> DataFrame:
        """Read a table as of ``generation``. If given, ``buckets`` also prunes the file listing."""
        parts = [
            part for part in generation.parts if buckets is None or part // 2 in buckets
        ]
        folders = [f"{self.folder}/{table}/part={part}" for part in parts]
        return self.spark.read.schema(schema).parquet(*folders)

    def write(self, generation: Generation, table: str, df: DataFrame) -> None:
        """Write the full contents of the buckets changed in the unpublished ``generation``."""
        even_part = 2 * F.col(BUCKET)
        output_df = df.withColumn(
            "part", even_part + (even_part + 1).isin(generation.parts).cast("int")
        )
        writer = output_df.hint("rebalance", "part").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{self.folder}/{table}", mode="overwrite", partitionBy="part")

    def publish(self, generation: Generation, result_df: DataFrame) -> None:
        """Write ``result_df`` and commit ``generation`` as the current generation."""
        folder = self._result_folder(generation)
        result_df.write.parquet(folder, mode="overwrite")
        write_small_file(
            self.spark, f"{folder}/{_MANIFEST}", json.dumps(asdict(generation)).encode()
        )
        mark_finished(self.spark, folder)

    def result(self, schema: StructType) -> DataFrame:
        """Read the current result, which is valid until it is overwritten two batches later."""
        generation = self.current()
        folders = [self._result_folder(generation)] if generation.number else []
        return self.spark.read.schema(schema).parquet(*folders)

    def _result_folder(self, generation: Generation) -> str:
        return f"{self.folder}/result/{('even', 'odd')[generation.number % 2]}"
