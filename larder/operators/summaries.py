"""Counts, averages and top rows per group. All use partial aggregation before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column
from larder.operators.rows import drop_missing, get_first_per_key


def total(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a count column over the rows matching ``where``, returning 0 instead of null."""
    column = as_column(column)
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def labels(spark: SparkSession, column: str, values: Iterable[str | int]) -> DataFrame:
    """Create one row per value. Union it with an aggregation's input to include empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def value_counts(
    df: DataFrame, keys: Sequence[ColumnOrName], count_column: str = "count"
) -> DataFrame:
    """Count the rows per key, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_column))


def group_profile(
    df: DataFrame,
    keys: Sequence[str],
    averages: Mapping[str, ColumnOrName],
    count_column: str,
    min_rows: int = 1,
) -> DataFrame:
    """Compute the named averages and row count for each group with at least ``min_rows`` rows."""
    means = [F.avg(column).alias(name) for name, column in averages.items()]
    profile = df.groupBy(*keys).agg(*means, F.count("*").alias(count_column))
    return profile.filter(F.col(count_column) >= min_rows)


def best_per_group(
    df: DataFrame, keys: Sequence[str], value_column: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``value_column`` per group, dropping missing values first."""
    return get_first_per_key(
        drop_missing(df, [value_column]), keys, [F.desc(value_column), *tie_breakers]
    )


def top_rows(df: DataFrame, value_column: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``value_column``, nulls last. The other columns break ties."""
    tie_breakers = [name for name in df.columns if name != value_column]
    return df.orderBy(F.desc_nulls_last(value_column), *tie_breakers).limit(n)
