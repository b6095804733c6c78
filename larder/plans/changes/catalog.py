"""The product catalog: one record per barcode, maintained by upserts from the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.joins import LookupTable
from larder.operators.rows import drop_missing, get_first_per_key, get_latest_per_key
from larder.reporting import JobResult, finish
from larder.schema import EDIT_ORDER, EDIT_SCHEMA, PRODUCT_COLUMNS, ROW_ID
from larder.sources import tables
from larder.sources.folders import exists, glob_paths
from larder.sources.keyed_store import KeyedStore, batch_fingerprint
from larder.workspace import scratch_folder, temporary_folder

# Length of a batch period in days. Edits received in the same period are merged together.
BATCH_DAYS = 21

# Deleted products are kept as tombstones so that a late-arriving older edit cannot restore them.
_RECORD_SCHEMA = StructType(
    [field for field in EDIT_SCHEMA if field.name != "received_at"]
)


def build_initial_catalog(dump: DataFrame) -> DataFrame:
    """Deduplicate the dump by barcode, keeping the first row and dropping rows with no barcode."""
    return get_first_per_key(drop_missing(dump, ["code"]), ["code"], [ROW_ID]).select(
        *PRODUCT_COLUMNS
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit per barcode by event time, regardless of arrival order."""
    return get_latest_per_key(drop_missing(edits, ["code"]), ["code"], EDIT_ORDER)


def prefilter_edited_rows(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Return a superset of the edited dump rows. For small feeds this avoids shuffling the rest."""
    return LookupTable(
        drop_missing(edits, ["code"]).select("code").distinct(), ["code"]
    ).narrow(dump)


class Catalog:
    """A persisted catalog with a ``records`` store and a ``quarantine`` for edits with no barcode."""

    def __init__(self, spark: SparkSession, path: str):
        self._records = KeyedStore(
            spark, f"{path}/records", _RECORD_SCHEMA, ["code"], EDIT_ORDER
        )
        self._quarantine = f"{path}/quarantine"

    def start_from(self, dump: DataFrame) -> None:
        """Initialize the catalog from the dump if it does not exist yet."""
        if not self._records.exists():
            self._records.replace(
                build_initial_catalog(dump).withColumn("is_delete", F.lit(False))
            )

    def merge(self, edits: DataFrame, batch_days: int = BATCH_DAYS) -> list[str]:
        """Merge edits in arrival order and return the names of the newly merged batches.

        A batch name combines its period with a fingerprint of its edits, so completed batches are
        skipped and periods with new edits are merged again. The feed is scanned twice regardless
        of the number of periods: once to compute batch names and once to stage the new batches.
        """
        spark = edits.sparkSession
        edits = edits.withColumn("period", _period_start(batch_days))
        batch_name = F.concat_ws("-", "period", batch_fingerprint("edit_id")).alias(
            "batch"
        )
        batches = edits.groupBy("period").agg(batch_name, F.count("*").alias("n_edits"))
        pending = batches.filter(~F.col("batch").isin(self._records.batch_names()))
        unmerged = (
            LookupTable(pending, ["period"], "n_edits")
            .join_to(edits)
            .drop("period", "n_edits")
        )
        merged_batches = []
        with temporary_folder(spark, "unmerged") as staging_path:
            unmerged.hint("rebalance", "batch").write.parquet(
                staging_path, partitionBy="batch"
            )
            for batch_path in glob_paths(spark, f"{staging_path}/batch=*"):
                merged_batches.append(batch_path.rpartition("=")[2])
                batch_edits = spark.read.schema(unmerged.drop("batch").schema).parquet(
                    batch_path
                )
                self.merge_batch(batch_edits, merged_batches[-1])
        return merged_batches

    def merge_batch(self, edits: DataFrame, batch_name: str) -> bool:
        """Merge a batch unless ``batch_name`` is already applied; return whether it was merged."""
        if self._records.has_batch(batch_name):
            return False
        self._add_to_quarantine(edits.filter(F.isnull("code")))
        return self._records.merge(drop_missing(edits, ["code"]), batch_name)

    def _add_to_quarantine(self, edits: DataFrame) -> None:
        """Quarantine edits, deduplicating by ``edit_id`` so batches can overlap or be replayed."""
        spark = edits.sparkSession
        new_edits = get_first_per_key(edits, ["edit_id"], ["received_at"])
        if exists(spark, self._quarantine):
            existing = spark.read.schema(edits.select("edit_id").schema).parquet(
                self._quarantine
            )
            new_edits = new_edits.join(existing, "edit_id", "anti")
        new_edits.write.parquet(self._quarantine, mode="append")

    def products(self) -> DataFrame:
        """Return the non-deleted products, each with the ``edit_id`` of its latest applied edit."""
        return (
            self._records.read()
            .filter(~F.col("is_delete"))
            .select(*PRODUCT_COLUMNS, "edit_id")
        )


def update_catalog(
    dump: DataFrame, edits: DataFrame, output: str, batch_days: int = BATCH_DAYS
) -> JobResult:
    """Upsert edits into the catalog at ``output``, initializing it from the dump if needed."""
    catalog = Catalog(dump.sparkSession, output)
    catalog.start_from(dump)
    merged_batches = catalog.merge(edits, batch_days)
    return finish("update_catalog", catalog.products(), merged_batches=merged_batches)


def _period_start(period_days: int) -> Column:
    received_date = F.col("received_at").cast("date")
    return F.date_sub(received_date, F.pmod(F.unix_date(received_date), period_days))


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the catalog and return the current products."""
    dump, edits = tables.read_dump_and_edits(spark, data_dir)
    return update_catalog(dump, edits, scratch_folder(spark, "catalog")).rows
