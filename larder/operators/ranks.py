"""Exact ranks and quantiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.slices import (
    SLICE_COLUMN,
    SlicedWindow,
    group_total,
    sum_preceding,
)
from larder.workspace import checkpoint


def value_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight: str | None = None,
    **totals: Column
) -> DataFrame:
    """Return rank counts for each group and distinct non-null value of ``value_column``.

    ``n_values`` counts the group's non-null rows, ``n_equal`` those with this value and ``n_below``
    those with a lower one. ``totals`` maps output names to expressions on ``value_column`` to sum
    over the group's non-null rows. ``weight`` is an optional column of frequency weights.
    """
    grouped = df.filter(F.isnotnull(value_column)).groupBy(*keys, value_column)
    counts = checkpoint(grouped.agg(F.sum(weight or F.lit(1)).alias("n_equal")))
    window = SlicedWindow(keys, [value_column])
    return window.with_columns(
        window.cut_hot(counts, counted_in=counts) if keys else window.cut(counts),
        n_below=sum_preceding("n_equal"),
        n_values=group_total("n_equal"),
        **{name: group_total(expr * F.col("n_equal")) for name, expr in totals.items()},
    ).drop(SLICE_COLUMN)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    positions: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``n_values`` and its values at the named ``positions``, sorted ascending.

    Positions are 1-based expressions on ``n_values``, the group's non-null count.
    """
    first_position = F.col("n_below") + 1
    last_position = F.col("n_below") + F.col("n_equal")
    aggregations = [
        F.max(
            F.when(position.between(first_position, last_position), F.col(value_column))
        ).alias(name)
        for name, position in positions.items()
    ]
    return (
        value_ranks(df, keys, value_column, weight)
        .groupBy(*keys, "n_values")
        .agg(*aggregations)
    )


def medians(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Return ``n_values`` and ``median`` per group, averaging the middle two for even counts."""
    half = F.col("n_values") / 2
    positions = {"low": F.ceil(half), "high": F.floor(half) + 1}
    middle = order_statistics(df, keys, value_column, positions, weight)
    return middle.select(
        *keys, "n_values", (F.col("low") / 2 + F.col("high") / 2).alias("median")
    )


def quartiles(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return ``n_values`` and the nearest-rank quartiles ``q1`` and ``q3`` per group."""
    quarter = F.col("n_values") / 4
    return order_statistics(
        df, keys, value_column, {"q1": F.ceil(quarter), "q3": F.ceil(3 * quarter)}
    )
