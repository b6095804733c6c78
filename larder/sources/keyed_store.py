"""A merge-on-read Parquet table with one current row per key, updated by batch upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.joins import LookupTable
from larder.operators.rows import get_latest_per_key
from larder.sources.folders import (
    list_completed_folders,
    has_completion_marker,
    size_in_bytes,
    write_once,
)

# Batches are compacted into a new snapshot once they reach this count, or their total size
# exceeds this fraction of the snapshot size.
MAX_UNCOMPACTED_BATCHES = 64
MAX_UNCOMPACTED_RATIO = 0.5


def batch_fingerprint(*id_columns: str) -> Column:
    """Aggregate a batch's IDs into an order-independent hash, or null if the batch is empty."""
    return F.md5(F.sum(F.xxhash64(*id_columns).cast("decimal(28)")).cast("string"))


@dataclass(frozen=True)
class KeyedStore:
    """A table in which the row with the highest ``version`` is current for each key.

    The store is a series of ``generation-N`` directories, each holding a snapshot and the batches
    merged since. A merge writes only its batch. A directory is committed by its completion marker
    and is immutable afterwards, so readers see each batch atomically and a failed write can be
    safely retried. Concurrent writers are not supported.

    Older generations are retained for active readers and can be deleted once no longer in use.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._parts())

    def has_batch(self, batch_name: str) -> bool:
        return has_completion_marker(
            self.spark, f"{self.folder}/generation-*/batch-{batch_name}"
        )

    def batch_names(self) -> list[str]:
        folders = list_completed_folders(
            self.spark, f"{self.folder}/generation-*/batch-*"
        )
        return [folder.rpartition("/batch-")[2] for folder in folders]

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with ``df``, which must have unique keys."""
        self._publish(df, f"{self._generation(ahead=1)}/snapshot")

    def merge(self, df: DataFrame, batch_name: str) -> bool:
        """Upsert a batch unless ``batch_name`` was already merged; return whether it was new."""
        if self.has_batch(batch_name):
            return False
        self._publish(self._latest(df), f"{self._generation()}/batch-{batch_name}")
        base_size, *delta_sizes = (
            size_in_bytes(self.spark, path) for path in self._parts()
        )
        if (
            len(delta_sizes) >= MAX_UNCOMPACTED_BATCHES
            or sum(delta_sizes) > MAX_UNCOMPACTED_RATIO * base_size
        ):
            self.replace(self.read())
        return True

    def read(self, key_filter: LookupTable | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by key. Later merges do not affect them."""
        paths = self._parts()
        if key_filter:
            return self._latest(key_filter.join_to(self._scan(paths), "semi"))
        base_df = self._scan(paths[:1])
        if len(paths) < 2:
            return base_df
        delta_df = self._scan(paths[1:])
        changed_keys = LookupTable(delta_df.select(*self.keys), self.keys)
        if not changed_keys.is_small:
            return self._latest(base_df.union(delta_df))
        # Broadcast the changed keys to avoid shuffling the unchanged rows of the snapshot.
        candidates_df = changed_keys.join_to(base_df, "semi").union(delta_df)
        return changed_keys.join_to(base_df, "anti").union(self._latest(candidates_df))

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, self.version)

    def _generation(self, ahead: int = 0) -> str:
        snapshots = list_completed_folders(
            self.spark, f"{self.folder}/generation-*/snapshot"
        )
        numbers = [
            int(path.split("/")[-2].removeprefix("generation-")) for path in snapshots
        ]
        return f"{self.folder}/generation-{max(numbers, default=0) + ahead:06d}"

    def _parts(self) -> list[str]:
        generation_path = self._generation()
        return [
            *list_completed_folders(self.spark, f"{generation_path}/snapshot"),
            *list_completed_folders(self.spark, f"{generation_path}/batch-*"),
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _publish(self, df: DataFrame, folder: str) -> None:
        writer = df.to(self.schema.toNullable()).write.mode("overwrite")
        write_once(self.spark, folder, writer.parquet)
