"""Window functions over groups that are too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column
from larder.operators.joins import HotKeys, join_null_safe
from larder.operators.summaries import value_counts
from larder.workspace import checkpoint

SLICE_COLUMN = "_slice"
_UNSLICED_ID = -1
_CARRY_COLUMN = "_carry"

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedFunction:
    """A window function over ``value`` that can be computed slice by slice.

    ``over`` is applied twice: to the rows of a slice, and to the slices of a group, each aggregated
    to one value by ``summary(value, order)``. ``combine`` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_preceding(column: ColumnOrName) -> SlicedFunction:
    """Sum ``column`` over the group's preceding rows; 0 for the first row."""
    return SlicedFunction(
        as_column(column),
        over=lambda value, window: F.sum(value).over(
            window.rowsBetween(*_PRECEDING_ROWS)
        ),
        summary=lambda value, _: F.sum(value),
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def max_preceding(column: ColumnOrName) -> SlicedFunction:
    """Take the maximum of ``column`` over the group's preceding rows; null for the first row."""
    return SlicedFunction(
        as_column(column),
        over=lambda value, window: F.max(value).over(
            window.rowsBetween(*_PRECEDING_ROWS)
        ),
        summary=lambda value, _: F.max(value),
        combine=F.greatest,
    )


def group_total(column: ColumnOrName) -> SlicedFunction:
    """Sum ``column`` over the whole group."""
    return SlicedFunction(
        as_column(column),
        over=lambda value, window: F.sum(value).over(window.rowsBetween(*_ALL_ROWS)),
        summary=lambda value, _: F.sum(value),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def previous(column: ColumnOrName) -> SlicedFunction:
    """Get ``column`` from the group's previous row, like ``lag``; null for the first row."""
    return _adjacent_value(column, F.lag, F.max_by)


def lead_value(column: ColumnOrName) -> SlicedFunction:
    """Get ``column`` from the group's next row, like ``lead``; null for the last row."""
    return _adjacent_value(column, F.lead, F.min_by)


def _adjacent_value(
    column: ColumnOrName,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> SlicedFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from no adjacent row.
    return SlicedFunction(
        F.struct(as_column(column).alias("value")),
        over=lambda wrapped, window: offset_fn(wrapped).over(window),
        summary=boundary_agg,
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A ``Window.partitionBy(keys).orderBy(order)`` equivalent that splits groups across tasks.

    ``cut`` range-partitions the rows into slices of roughly equal size. ``with_columns`` runs a
    regular window within each slice and combines the result with a carry, the contribution of the
    group's other slices. A slice boundary splits at most one group, so there are at most two
    carries per shuffle partition and they can be broadcast.

    ``order`` must be unique within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame, key_filter: Column | None = None) -> DataFrame:
        """Add ``SLICE_COLUMN``. If ``key_filter`` is given, slice only the groups that match it.

        Range boundaries are sampled, so the slices are checkpointed to keep them stable.
        """
        selected = df if key_filter is None else df.filter(key_filter)
        partitioned = selected.repartitionByRange(*self.keys, *self.order)
        sliced = checkpoint(
            partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
        )
        return (
            sliced
            if key_filter is None
            else sliced.unionByName(_mark_unsliced(df.filter(~key_filter)))
        )

    def cut_hot(self, df: DataFrame, counted_in: DataFrame) -> DataFrame:
        """Slice only the hot keys, detected in ``counted_in`` because it is cheaper to read."""
        hot_keys = HotKeys.of(
            value_counts(counted_in, self.keys, "_rows"), self.keys, "_rows"
        )
        return (
            self.cut(df, hot_keys.includes(self.keys))
            if hot_keys.heaviest
            else _mark_unsliced(df)
        )

    def with_columns(self, df: DataFrame, **functions: SlicedFunction) -> DataFrame:
        """Add one column per function. ``df`` must be the output of ``cut``, optionally filtered."""
        slice_keys = [*self.keys, SLICE_COLUMN]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        results = {
            name: function.combine(
                function.over(function.value, slice_window), F.col(_CARRY_COLUMN)[name]
            )
            for name, function in functions.items()
        }
        carries = F.broadcast(self._carries(df, functions))
        return (
            join_null_safe(df, carries, slice_keys, slice_keys, "left")
            .withColumns(results)
            .drop(_CARRY_COLUMN)
        )

    def _carries(
        self, df: DataFrame, functions: dict[str, SlicedFunction]
    ) -> DataFrame:
        """Compute one carry row per slice for groups that span multiple slices.

        These windows process one row per slice, so they are small even without partition keys.
        """
        group_window = Window.partitionBy(*self.keys)
        sort_key = F.struct(*self.order)
        slice_aggs, carry_exprs = [], []
        for name, function in functions.items():
            slice_aggs.append(function.summary(function.value, sort_key).alias(name))
            carry_exprs.append(
                function.over(F.col(name), group_window.orderBy(SLICE_COLUMN)).alias(
                    name
                )
            )
        carry = F.when(F.count("*").over(group_window) > 1, F.struct(*carry_exprs))
        return (
            df.filter(F.col(SLICE_COLUMN) != _UNSLICED_ID)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*slice_aggs)
            .select(*self.keys, SLICE_COLUMN, carry.alias(_CARRY_COLUMN))
            .filter(F.isnotnull(_CARRY_COLUMN))
        )


def _mark_unsliced(df: DataFrame) -> DataFrame:
    return df.withColumn(SLICE_COLUMN, F.lit(_UNSLICED_ID))
