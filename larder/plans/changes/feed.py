"""Delivery quality metrics for the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.slices import SlicedWindow, max_preceding
from larder.operators.summaries import total, value_counts
from larder.sources import tables

# An edit is late if it arrives more than this many hours after it was made.
LATE_HOURS = 48

_ARRIVAL_WINDOW = SlicedWindow(["code"], ["received_at", "edited_at", "edit_id"])


def is_late() -> Column:
    """Return whether an edit arrived more than ``LATE_HOURS`` after it was made."""
    return F.col("received_at") > F.col("edited_at") + F.make_dt_interval(
        hours=F.lit(LATE_HOURS)
    )


def compute_delivery_metrics(edits: DataFrame) -> DataFrame:
    """Count edits and delivery anomalies per arrival ``day``.

    ``n_repeats`` counts duplicate deliveries and ``n_early`` counts edits received before their
    event time. ``n_overtaken`` counts out-of-order edits, received after a newer edit of the same
    barcode; applying these in arrival order would overwrite the product with stale data.
    """
    deduplicated = value_counts(
        edits, [*_ARRIVAL_WINDOW.keys, *_ARRIVAL_WINDOW.order], "n_deliveries"
    )
    arrivals = _ARRIVAL_WINDOW.with_columns(
        _ARRIVAL_WINDOW.cut_hot(deduplicated, counted_in=edits),
        newest=max_preceding("edited_at"),
    )
    edited_at = F.col("edited_at")
    received_at = F.col("received_at")
    return arrivals.groupBy(received_at.cast("date").alias("day")).agg(
        F.count("*").alias("n_edits"),
        total(F.col("n_deliveries") - 1).alias("n_repeats"),
        F.count_if(F.isnull("code")).alias("n_codeless"),
        F.count_if(received_at < edited_at).alias("n_early"),
        F.count_if(is_late()).alias("n_late"),
        F.count_if(F.isnotnull("code") & (F.col("newest") > edited_at)).alias(
            "n_overtaken"
        ),
        F.max(F.date_diff(received_at, edited_at)).alias("max_days_behind"),
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of duplicate, late, early and out-of-order edits."""
    return compute_delivery_metrics(tables.product_edits(spark, data_dir))
