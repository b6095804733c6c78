"""Incremental refresh of a store partitioned by category and year."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from larder.operators.joins import LookupTable
from larder.operators.rows import all_present, drop_missing, get_latest_per_key
from larder.operators.summaries import value_counts
from larder.plans.changes.catalog import build_initial_catalog
from larder.plans.cleaning.parquet import with_partition_columns
from larder.reporting import JobResult, finish
from larder.schema import (
    EDIT_ORDER,
    LISTING_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_SCHEMA,
    edit_fields,
)
from larder.sources import tables
from larder.sources.category_folders import (
    PARTITION_COLUMNS,
    IS_GROUPED,
    CategoryPartitionedStore,
)
from larder.sources.folders import list_completion_markers, mark_finished, write_once
from larder.sources.keyed_store import KeyedStore, batch_fingerprint
from larder.workspace import checkpoint, checkpoint_with_metrics, scratch_folder

_YEAR = StructField("year", IntegerType())
_STORED_SCHEMA = StructType([*PRODUCT_SCHEMA, _YEAR])
# The category is null for barcodes that are not stored in any partition.
_INDEX_SCHEMA = StructType([*edit_fields("code", *EDIT_ORDER, "categories"), _YEAR])
_PENDING_SCHEMA = (
    StructType([*_STORED_SCHEMA, *edit_fields(*EDIT_ORDER)])
    .add("file", "string")
    .add(IS_GROUPED, "boolean")
    .add("kind", "string")
)


class PartitionedCatalog:
    """The catalog's complete records, partitioned as ``path/products/categories=.../year=...``.

    An index (``ledger``) tracks each barcode's partition and latest edit, so the feed can be
    batched arbitrarily and a refresh reads only the partitions that a product enters or leaves.

    A refresh first stages all changes, including index updates, in ``pending``. If it is
    interrupted after staging, the next refresh publishes them before processing its own edits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._store = CategoryPartitionedStore(
            spark, f"{path}/products", _STORED_SCHEMA
        )
        self._ledger = KeyedStore(
            spark, f"{path}/ledger", _INDEX_SCHEMA, ["code"], EDIT_ORDER
        )
        self._pending = f"{path}/pending"

    def start_from(self, dump: DataFrame) -> None:
        """Initialize the store and index from the dump, unless already initialized."""

        def initialize(_: str) -> None:
            products = _prepare_for_storage(_deduplicate_by_code(dump))
            self._store.write(products)
            self._ledger.replace(products)

        write_once(self._spark, self._store.folder, initialize)

    def refresh(self, edits: DataFrame) -> int:
        """Apply the edits and return the number of rewritten partitions."""
        self._publish_pending()
        edits = drop_missing(edits, ["code"])
        index = checkpoint(
            self._ledger.read(LookupTable(edits.select("code").distinct(), ["code"]))
        )
        batch_name = batch_fingerprint("code", *EDIT_ORDER)
        new_edits, batch = checkpoint_with_metrics(
            _get_unapplied_edits(edits, index), name=batch_name
        )
        if batch["name"] is None:
            return 0
        edited_codes = LookupTable(
            new_edits.select("code", F.lit("replaced").alias("kind")), ["code"]
        )
        upserts = _prepare_for_storage(new_edits.filter(~F.col("is_delete")))
        replaced = drop_missing(edited_codes.join_to(index, "semi"), ["categories"])
        affected_partitions, metrics = checkpoint_with_metrics(
            replaced.select(*PARTITION_COLUMNS)
            .union(upserts.select(*PARTITION_COLUMNS))
            .distinct(),
            n_folders=F.count("*"),
        )
        existing = self._store.read(affected_partitions, with_file=True)
        existing = edited_codes.join_sparingly(
            existing, "left", **{IS_GROUPED: F.lit(False)}
        )
        self._stage(batch["name"], existing, upserts, _to_index_entries(new_edits))
        self._publish_pending()
        return metrics["n_folders"]

    def products(self) -> DataFrame:
        """Return the stored products."""
        return self._store.read()

    def _stage(self, batch_name: str, *changes: DataFrame) -> None:
        """Stage rows partitioned by ``kind``, which defaults to ``content`` (new partition data)."""
        staged = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), changes
        )
        staged = staged.fillna({"kind": "content"})
        staged.write.parquet(self._pending, mode="overwrite", partitionBy="kind")
        mark_finished(self._spark, self._pending, batch_name)

    def _publish_pending(self) -> None:
        """Publish the staged changes. Each step is idempotent, and the index is updated last."""
        for batch_name in list_completion_markers(self._spark, self._pending):
            if not self._ledger.has_batch(batch_name):
                content = self._staged("content")
                self._store.replace_folders(
                    content.select(*_STORED_SCHEMA.names, IS_GROUPED)
                )
                rewritten = LookupTable(
                    content.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS
                )
                stale_files = (
                    self._staged("replaced")
                    .select(*PARTITION_COLUMNS, "file")
                    .distinct()
                )
                self._store.empty_files(rewritten.join_to(stale_files, "anti"))
                self._ledger.merge(self._staged("ledger"), batch_name)

    def _staged(self, kind: str) -> DataFrame:
        staged = self._spark.read.schema(_PENDING_SCHEMA).parquet(self._pending)
        return staged.filter(F.col("kind") == kind)


def refresh_folders(dump: DataFrame, edits: DataFrame, output: str) -> JobResult:
    """Apply the edits to the store at ``output``, initializing it from the dump if needed."""
    catalog = PartitionedCatalog(dump.sparkSession, output)
    catalog.start_from(dump)
    n_partitions = catalog.refresh(edits)
    return finish(
        "refresh_folders", catalog.products(), n_rewritten_folders=n_partitions
    )


def _deduplicate_by_code(dump: DataFrame) -> DataFrame:
    """Deduplicate like ``build_initial_catalog``, but shuffle only rows with duplicate barcodes."""
    with_code = drop_missing(dump, ["code"])
    duplicate_codes = value_counts(with_code, ["code"]).filter(F.col("count") > 1)
    possible_duplicates, unique_rows = LookupTable(duplicate_codes, ["code"]).sift(
        with_code
    )
    return build_initial_catalog(possible_duplicates).union(
        unique_rows.select(*PRODUCT_COLUMNS)
    )


def _get_unapplied_edits(edits: DataFrame, index: DataFrame) -> DataFrame:
    """Return the latest edit per barcode, unless ``index`` already records it or a newer one."""
    applied = index.select("code", *EDIT_ORDER, F.lit(True).alias("is_applied"))
    versions = edits.unionByName(applied, allowMissingColumns=True)
    latest = get_latest_per_key(versions, ["code"], [*EDIT_ORDER, "is_applied"])
    return latest.filter(F.isnull("is_applied")).drop("is_applied")


def _to_index_entries(edits: DataFrame) -> DataFrame:
    """Convert edits to index entries."""
    is_stored = ~F.col("is_delete") & all_present(LISTING_COLUMNS)
    entries = with_partition_columns(edits.withColumn("is_stored", is_stored))
    partition_cols = [
        F.when(F.col("is_stored"), F.col(name)).alias(name)
        for name in PARTITION_COLUMNS
    ]
    return entries.select(
        "code", *EDIT_ORDER, *partition_cols, F.lit("ledger").alias("kind")
    )


def _prepare_for_storage(records: DataFrame) -> DataFrame:
    return with_partition_columns(
        drop_missing(records, LISTING_COLUMNS).select(*PRODUCT_COLUMNS)
    )


def refresh_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and count the products in each category and year partition."""
    dump, edits = tables.read_dump_and_edits(spark, data_dir)
    products = refresh_folders(dump, edits, scratch_folder(spark, "folders")).rows
    return value_counts(products, PARTITION_COLUMNS, "product_count")
