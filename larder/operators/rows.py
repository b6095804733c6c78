"""Filters for incomplete and out-of-range rows, and deterministic deduplication."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, quoted


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_present(columns: Iterable[str]) -> Column:
    """Return whether all columns are non-null. Empty strings count as present."""
    return all_of(F.col(name).isNotNull() for name in columns)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``, allowing predicate pushdown."""
    float_columns = [
        name
        for name, dtype in df.select(*columns).dtypes
        if dtype in ("float", "double")
    ]
    return df.filter(
        all_present(columns) & all_of(~F.isnan(name) for name in float_columns)
    )


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order_by``. Null is treated as a regular key.

    Spark keeps one row per key in each task before the shuffle, so hot keys add no extra cost.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_columns``. Null versions count as oldest."""
    return get_first_per_key(
        df, keys, [F.desc_nulls_last(name) for name in version_columns]
    )


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, with the key's count as ``n_rows``."""
    non_key_columns = [quoted(name) for name in df.columns if name not in keys]
    groups = df.groupBy(*keys).agg(
        F.min_by(F.struct(*non_key_columns), order_by).alias("_first"),
        F.count("*").alias("n_rows"),
    )
    return groups.select(*keys, "_first.*", "n_rows").select(
        *map(quoted, df.columns), "n_rows"
    )


def take_lowest_ids(df: DataFrame, id_column: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest values of a unique integer column, sorted ascending.

    A plain sort and limit sends ``n`` full rows from every input split to one task. Counting the
    ids by range first gives an upper bound that can be pushed down to the scan.
    """
    bits = n.bit_length()
    ranges = df.groupBy(F.shiftright(id_column, bits).alias("range")).agg(
        F.count("*").alias("n_rows"), F.max(id_column).alias("last_id")
    )
    running_count = 0
    for id_range in ranges.orderBy("range").take(n):
        running_count += id_range.n_rows
        if running_count >= n:
            df = df.filter(F.col(id_column) <= id_range.last_id)
            break
    return df.orderBy(id_column).limit(n)
