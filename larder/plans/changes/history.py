"""Version history (SCD Type 2) of each product's name, category and brand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import join_matching_names
from larder.operators.rows import drop_missing, get_first_per_key
from larder.operators.slices import SlicedWindow, lead_value, previous, sum_preceding
from larder.plans.changes.catalog import prefilter_edited_rows
from larder.reporting import JobResult, finish
from larder.schema import LISTING_COLUMNS, ROW_ID
from larder.sources import tables
from larder.workspace import scratch_folder

_HISTORY_WINDOW = SlicedWindow(["code"], ["valid_from"])


def build_version_history(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per version of a product's name, category and brand.

    ``valid_from`` is null for the version in the dump; ``valid_to`` is null for the current one.
    """
    has_state = F.isnotnull("state")
    changes = _HISTORY_WINDOW.with_columns(
        _get_state_changes(dump, edits),
        valid_to=lead_value("valid_from"),
        n_earlier=sum_preceding(has_state.cast("int")),
    )
    version_no = (F.col("n_earlier") + 1).cast("int").alias("version_no")
    return changes.filter(has_state).select(
        "code", version_no, "state.*", "valid_from", "valid_to"
    )


def find_reverted_changes(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Find deletes and name, category or brand changes that were reverted by the next change.

    These are likely mistakes or vandalism in the feed. ``changed_columns`` is null for a
    delete.
    """
    state, before = F.col("state"), F.col("before")
    change_flags = {
        name: ~state[name].eqNullSafe(before[name]) for name in LISTING_COLUMNS
    }
    changes = _HISTORY_WINDOW.with_columns(
        _get_state_changes(prefilter_edited_rows(dump, edits), edits),
        after=lead_value("state"),
        reverted_at=lead_value("valid_from"),
    )
    return changes.filter(F.col("after") == before).select(
        "code",
        F.col("valid_from").alias("edited_at"),
        "reverted_at",
        F.when(state.isNotNull(), join_matching_names(change_flags)).alias(
            "changed_columns"
        ),
    )


def compute_daily_sizes(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute daily product inflow, outflow and running count for each category.

    A product enters a category when added or moved in, and leaves when deleted or moved out.
    Every category gets a row for each day on which any edit was made, even if it did not change.
    """
    new_category = F.col("state.categories")
    old_category = F.col("before.categories")
    transitions = _get_state_changes(dump, edits).filter(
        ~new_category.eqNullSafe(old_category)
    )
    deltas = transitions.select(
        F.col("valid_from").cast("date").alias("day"),
        F.explode(F.create_map(F.lit(1), new_category, F.lit(-1), old_category)).alias(
            "step", "categories"
        ),
    )
    delta = F.col("step")
    window = Window.partitionBy("categories").orderBy("day")
    # Both collected arrays are bounded: they hold at most one entry per day.
    feed_days = edits.agg(F.collect_set(F.col("edited_at").cast("date"))).scalar()
    active_days = F.collect_list(F.struct("day", "n_entered", "n_left")).alias("busy")
    zero_counts = [
        F.lit(0).cast("long").alias(name) for name in ("n_entered", "n_left")
    ]
    inactive_days = F.transform(
        F.array_except("feed_days", "busy.day"),
        lambda day: F.struct(day.alias("day"), *zero_counts),
    )
    return (
        drop_missing(deltas, ["categories"])
        .groupBy("categories", "day")
        .agg(
            F.count_if(delta > 0).alias("n_entered"),
            F.count_if(delta < 0).alias("n_left"),
        )
        .groupBy("categories")
        .agg(active_days)
        .withColumn("feed_days", feed_days)
        .select("categories", F.inline(F.concat("busy", inactive_days)))
        .withColumn(
            "product_count", F.sum(F.col("n_entered") - F.col("n_left")).over(window)
        )
        # Products from the dump have a null day, which sorts first and seeds the running count.
        .filter(F.isnotnull("day"))
    )


def write_history(dump: DataFrame, edits: DataFrame, output: str) -> JobResult:
    """Write every version of each product's name, category and brand with its validity interval."""
    return finish(
        "write_history", tables.store_table(build_version_history(dump, edits), output)
    )


def _get_state_changes(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Return events whose ``state`` differs from the barcode's previous state, ``before``.

    Barcodes with very many edits (hot keys) are split across tasks to limit skew.
    """
    dump = drop_missing(dump, ["code"])
    edits = drop_missing(edits, ["code"])
    events = _HISTORY_WINDOW.cut_hot(_build_state_events(dump, edits), counted_in=edits)
    events = _HISTORY_WINDOW.with_columns(events, before=previous("state"))
    return events.filter(~F.col("state").eqNullSafe(F.col("before")))


def _build_state_events(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Build one ``state`` event per barcode and timestamp, with a null state for deletes.

    Dump rows precede all edits. Ties keep the first dump row or the highest ``edit_id``.
    """
    listing = F.struct(*LISTING_COLUMNS)
    initial_events = dump.select("code", listing.alias("state"), ROW_ID)
    edit_events = edits.select(
        "code",
        F.when(~F.col("is_delete"), listing).alias("state"),
        F.col("edited_at").alias("valid_from"),
        "edit_id",
    )
    events = initial_events.unionByName(edit_events, allowMissingColumns=True)
    deduplicated = get_first_per_key(
        events, ["code", "valid_from"], [ROW_ID, F.desc("edit_id")]
    )
    return deduplicated.select("code", "valid_from", "state")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product with its validity interval."""
    dump, edits = tables.read_dump_and_edits(spark, data_dir)
    return write_history(dump, edits, scratch_folder(spark, "history")).rows


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edits that were reverted by the next change to the same product."""
    return find_reverted_changes(*tables.read_dump_and_edits(spark, data_dir))


def daily_category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily product counts per category as the change feed is applied."""
    return compute_daily_sizes(*tables.read_dump_and_edits(spark, data_dir))
