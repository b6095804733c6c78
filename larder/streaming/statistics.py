"""Streaming aggregates that are updated incrementally as edits arrive."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.nutrition import calories
from larder.operators.rows import all_present, drop_missing, get_latest_per_key
from larder.plans.changes.feed import is_late
from larder.plans.products import nutrient_averages, cast_numeric_columns
from larder.schema import EDIT_ORDER, NAME_KEY, NUTRIENT_COLUMNS
from larder.sources.bucketed_state import BUCKET, BucketedState
from larder.sources.keyed_store import KeyedStore
from larder.sources.streams import read_edit_stream
from larder.streaming.dedupe import deduplicate_stream
from larder.streaming.job import StreamJob
from larder.workspace import scratch_folder


class RunningAggregate(StreamJob):
    """A streaming aggregation. Each batch upserts only the groups that it changed."""

    columns: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType.fromDDL(f"{self.columns}, batch_id bigint")
        self._store = KeyedStore(
            spark, self.result_folder, schema, self.keys, ["batch_id"]
        )

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream by ``keys`` into the schema declared in ``columns``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._save)
        )

    def result(self) -> DataFrame:
        return self._store.read().drop("batch_id")

    def _save(self, updates: DataFrame, batch_id: int) -> None:
        if not self._store.merge(
            updates.withColumn("batch_id", F.lit(batch_id)), str(batch_id)
        ):
            # Already merged before a restart, but Spark commits state only if the batch is computed.
            updates.write.format("noop").mode("overwrite").save()


class TopCalories(RunningAggregate):
    """Tracks the highest-calorie entry ever submitted in each category."""

    columns = "categories string, edit_id bigint, product_name string, calories double"
    keys = ("categories",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        valid_edits = cast_numeric_columns(
            drop_missing(stream, NAME_KEY).filter(~F.col("is_delete"))
        )
        entries = valid_edits.withColumn("calories", calories()).filter(
            F.isnotnull("calories")
        )
        top_entry = F.max(F.struct("calories", "edit_id", "product_name")).alias("best")
        return (
            entries.groupBy("categories").agg(top_entry).select("categories", "best.*")
        )


class BrandDailyCounts(RunningAggregate):
    """Counts edits, products and late edits per brand and edit date. Late edits update past days."""

    columns = "brands string, day_start timestamp_ntz, n_edits bigint, n_products bigint, n_late bigint"
    keys = ("brands", "day_start")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Explode each edit into an edit row and a product row, then deduplicate and count them.

        Streaming aggregations do not support distinct counts, and collecting a set per group
        would grow without bound.
        """
        is_edit_row = F.col("of_edit")
        exploded = (
            drop_missing(stream, ["brands"])
            .filter(~F.col("is_delete"))
            .withColumn("of_edit", F.explode(F.lit([True, False])))
            .select(
                "brands",
                F.col("edited_at")
                .cast("date")
                .cast("timestamp_ntz")
                .alias("day_start"),
                F.when(is_edit_row, F.col("edit_id")).alias("edit_id"),
                F.when(~is_edit_row, F.col("code")).alias("code"),
                (is_edit_row & is_late()).alias("is_late"),
            )
        )
        return (
            deduplicate_stream(exploded, [*self.keys, "edit_id", "code"])
            .groupBy(*self.keys)
            .agg(
                F.count("edit_id").alias("n_edits"),
                F.count("code").alias("n_products"),
                F.count_if("is_late").alias("n_late"),
            )
        )


class CategoryStats(StreamJob):
    """Maintains nutrient averages per category over the latest version of each edited product.

    The latest versions are bucketed by barcode, with partial sums per bucket and category. A batch
    reads only the affected buckets and recomputes their sums. Subtracting old amounts is unsafe:
    a corrected typo such as 1e30 would leave a permanent floating-point error in the sum.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._state = BucketedState(spark, folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Keep deleted or unnamed products as null-category tombstones that supersede older edits.
        is_included = ~F.col("is_delete") & all_present(NAME_KEY)
        versions = cast_numeric_columns(drop_missing(stream, ["code"])).select(
            "code",
            *EDIT_ORDER,
            F.when(is_included, F.col("categories")).alias("categories"),
            *NUTRIENT_COLUMNS,
        )
        return versions.writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        averages_ddl = ", ".join(f"{name} double" for name in nutrient_averages())
        schema_ddl = f"categories string, {averages_ddl}, product_count bigint"
        return self._state.result(StructType.fromDDL(schema_ddl))

    def _update(self, versions: DataFrame, batch_id: int) -> None:
        state = self._state
        snapshot = state.current()
        if batch_id <= snapshot.batch_id:
            return
        versions = versions.withColumn(BUCKET, snapshot.bucket_of("code"))
        affected_buckets = {
            bucket for (bucket,) in versions.select(BUCKET).distinct().collect()
        }
        next_snapshot = snapshot.successor(batch_id, affected_buckets)

        candidates = versions.union(
            state.read(snapshot, "products", versions.schema, affected_buckets)
        )
        state.write(
            next_snapshot,
            "products",
            get_latest_per_key(candidates, ["code"], EDIT_ORDER),
        )
        sums = _sums_by_bucket(
            state.read(next_snapshot, "products", versions.schema, affected_buckets)
        )
        state.write(next_snapshot, "sums", sums)
        state.publish(
            next_snapshot, _averages(state.read(next_snapshot, "sums", sums.schema))
        )


def _sums_by_bucket(products: DataFrame) -> DataFrame:
    """Compute partial sums, keeping null categories so each bucket has a row to replace stale sums."""
    return products.groupBy(BUCKET, "categories").agg(
        F.count("*").alias("product_count"),
        *(F.sum(name).alias(f"sum_{name}") for name in NUTRIENT_COLUMNS),
        *(F.count(name).alias(f"n_{name}") for name in NUTRIENT_COLUMNS),
    )


def _averages(sums: DataFrame) -> DataFrame:
    average_exprs = [
        F.try_divide(F.sum(f"sum_{column}"), F.sum(f"n_{column}")).alias(name)
        for name, column in nutrient_averages().items()
    ]
    by_category = drop_missing(sums, ["categories"]).groupBy("categories")
    return by_category.agg(
        *average_exprs, F.sum("product_count").alias("product_count")
    )


def stream_top_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-calorie entry seen in the change feed for each category."""
    job = TopCalories(spark, scratch_folder(spark, "top-calories"))
    return job.catch_up(read_edit_stream(spark, data_dir))


def stream_brand_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily edit counts per brand, updating past days when late edits arrive."""
    job = BrandDailyCounts(spark, scratch_folder(spark, "brand-days"))
    return job.catch_up(read_edit_stream(spark, data_dir))


def stream_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nutrient averages per category, reflecting updates, category changes and deletes."""
    job = CategoryStats(spark, scratch_folder(spark, "category-stats"))
    return job.catch_up(read_edit_stream(spark, data_dir))
