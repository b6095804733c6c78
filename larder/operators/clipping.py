"""Sigma clipping: iterative outlier removal until convergence."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from larder.operators.joins import LookupTable
from larder.operators.summaries import value_counts
from larder.settings import HOT_KEY_ROWS
from larder.workspace import checkpoint

_CLIP_STATS_SCHEMA = StructType(
    [
        StructField("n_kept", LongType()),
        StructField("least", DoubleType()),
        StructField("greatest", DoubleType()),
        StructField("mean", DoubleType()),
    ]
)


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    *,
    deviations: float,
    min_values: int = 1
) -> DataFrame:
    """Return ``n_values`` and the clipped ``n_kept``, ``least``, ``greatest``, ``mean`` per group.

    Each iteration removes values more than ``deviations`` sample standard deviations from the mean
    of the remaining values. Clipping stops when an iteration removes nothing.

    A low-cardinality group, regardless of its row count, is clipped in a single task from its
    value counts. High-cardinality groups stay distributed and take one Spark job per iteration.
    """
    if deviations < 1:
        raise ValueError("Clipping at under one deviation could remove a whole group")
    values = df.select(*keys, F.col(value_column).alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    counts = checkpoint(value_counts(values, [*keys, "_value"], "_count"))
    group_sizes = counts.groupBy(*keys).agg(
        F.sum("_count").alias("n_values"), F.count("*").alias("n_distinct")
    )
    is_high_cardinality = F.col("n_distinct") > HOT_KEY_ROWS.of(df.sparkSession)
    eligible = group_sizes.filter(F.col("n_values") >= min_values)
    groups = LookupTable(
        eligible, keys, "n_distinct", n_wide=F.count_if(is_high_cardinality)
    )

    group_keys = [*keys, "n_values"]
    clipped = _clip_in_tasks(
        groups.join_to(counts).filter(~is_high_cardinality), group_keys, deviations
    )
    if not groups.measures["n_wide"]:
        return clipped
    high_cardinality_values = checkpoint(
        groups.join_to(values).filter(is_high_cardinality)
    )
    return clipped.unionByName(
        _clip_distributed(high_cardinality_values, group_keys, deviations)
    )


def _clip_in_tasks(
    counts: DataFrame, group_keys: Sequence[str], deviations: float
) -> DataFrame:
    """Clip each group as one histogram of at most ``spark.larder.hotKeyRows`` values."""

    @F.pandas_udf(_CLIP_STATS_SCHEMA)
    def clip(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        stats = [
            _clip_histogram(*histogram, deviations)
            for histogram in zip(values, weights)
        ]
        return pd.DataFrame(stats, columns=_CLIP_STATS_SCHEMA.names)

    histograms = counts.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(F.struct("_value", "_count"))).alias("_histogram")
    )
    stats = clip("_histogram._value", "_histogram._count")
    return histograms.select(*group_keys, stats.alias("_kept")).select(
        *group_keys, "_kept.*"
    )


def _clip_histogram(
    values: np.ndarray, counts: np.ndarray, deviations: float
) -> tuple[int, float, float, float]:
    """Clip distinct ``values``, sorted in ascending order and weighted by ``counts``."""
    while len(values) > 1:
        residuals = values - np.average(values, weights=counts)
        stddev = np.sqrt(np.sum(counts * residuals**2) / (counts.sum() - 1))
        is_outlier = np.abs(residuals) > deviations * stddev
        if not is_outlier.any():
            break
        values = values[~is_outlier]
        counts = counts[~is_outlier]
    return counts.sum(), values[0], values[-1], np.average(values, weights=counts)


def _clip_distributed(
    values: DataFrame, group_keys: Sequence[str], deviations: float
) -> DataFrame:
    """Clip across tasks. Retained values form a range, so iterations pass on only group stats."""

    def is_outlier(column: str) -> Column:
        exceeds_threshold = F.abs(F.col(column) - F.col("mean")) > deviations * F.col(
            "deviation"
        )
        return (F.col("least") < F.col("greatest")) & exceeds_threshold

    inliers = values
    while True:
        summary = inliers.groupBy(*group_keys).agg(
            F.count("*").alias("n_kept"),
            F.min("_value").alias("least"),
            F.max("_value").alias("greatest"),
            F.avg("_value").alias("mean"),
            F.stddev_samp("_value").alias("deviation"),
        )
        n_unconverged = F.count_if(is_outlier("least") | is_outlier("greatest"))
        group_stats = LookupTable(
            summary, group_keys, "n_values", n_unsettled=n_unconverged
        )
        if not group_stats.measures["n_unsettled"]:
            return group_stats.table.drop("deviation")
        in_range = F.col("_value").between(F.col("least"), F.col("greatest"))
        inliers = group_stats.join_to(values).filter(in_range & ~is_outlier("_value"))
