"""Check that the skew-handling operators match Spark's native joins and window functions."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators.clipping import sigma_clip
from larder.operators.joins import LookupTable
from larder.operators.ranks import medians, quartiles
from larder.operators.slices import (
    SLICE_COLUMN,
    SlicedWindow,
    lead_value,
    max_preceding,
    group_total,
    previous,
    sum_preceding,
)
from larder.settings import BROADCAST_BYTES, session_settings
from tests.support import assert_same_rows, get_query_plan, collect_sorted_tuples

N_ROWS = 1200


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which about half of the rows have a null key."""
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice([None, str(rng.randrange(200))]),
            rng.choice([None, rng.randrange(400) / 4]),
        )
        for n in range(N_ROWS)
    ]
    return spark.createDataFrame(rows, "id long, key string, x double")


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def group_values_by_key(df):
    groups = {}
    for row in df.filter(F.isnotnull("x")).collect():
        groups.setdefault(row.key, []).append(row.x)
    return {key: sorted(values) for key, values in groups.items()}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_null_safe_join(spark, skewed, either_size, how):
    lookup_df = spark.createDataFrame(
        [(None, 1), (None, 2), ("3", 3), ("x", 4)], "name string, v int"
    )
    expected_df = skewed.join(
        lookup_df, F.col("key").eqNullSafe(F.col("name")), how
    ).drop("name")
    assert collect_sorted_tuples(
        LookupTable(lookup_df, ["name"]).join_to(skewed, how, on=["key"])
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("rows_per_key", [None, "count"])
def test_lookup_too_large_to_broadcast_salts_hot_key(skewed, as_if_large, rows_per_key):
    joined_df = LookupTable(
        skewed.groupBy("key").count(), ["key"], rows_per_key
    ).join_to(skewed)
    assert get_max_partition_size(joined_df) < N_ROWS / 4


def test_lookup_distributes_duplicate_rows_across_partitions(skewed, as_if_large):
    duplicates_df = skewed.select("key")
    joined_df = LookupTable(
        duplicates_df.groupBy("key").count(), ["key"], "count"
    ).join_to(duplicates_df)
    assert get_max_partition_size(joined_df) < N_ROWS / 4


def test_many_hot_keys_are_all_split_across_partitions(spark, as_if_large):
    df = spark.range(1500 * 16, numPartitions=8).withColumn("key", F.col("id") % 1500)
    joined_df = LookupTable(df.groupBy("key").count(), ["key"], "count").join_to(df)
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert partition_counts_df.filter("count > 1").count() == 1500
    assert (
        SlicedWindow(["key"], ["id"])
        .cut_hot(df, df)
        .filter(F.col(SLICE_COLUMN) < 0)
        .isEmpty()
    )


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, skewed, capsys):
    def get_join_plan(length):
        lookup_df = spark.createDataFrame(
            [("1", ["x" * length])], "key string, notes array<string>"
        )
        return get_query_plan(LookupTable(lookup_df, ["key"]).join_to(skewed), capsys)

    with session_settings(spark, {BROADCAST_BYTES.key: 1000}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(2000)


@pytest.mark.parametrize("how, room", [("left", -1), ("left", 500), ("inner", 500)])
def test_join_sparingly_matches_regular_join(spark, skewed, how, room):
    counts_df = skewed.groupBy("key").count().filter("count > 3")
    expected = collect_sorted_tuples(
        LookupTable(counts_df, ["key"]).join_to(skewed, how)
    )
    with session_settings(spark, {BROADCAST_BYTES.key: room}):
        lookup = LookupTable(counts_df, ["key"], "count")
        assert not lookup.is_small
        assert collect_sorted_tuples(lookup.join_sparingly(skewed, how)) == expected


def test_narrow_filters_rows_only_when_no_shuffle_is_needed(spark, skewed):
    keys_df = spark.createDataFrame([(None,)], "key string")
    assert collect_sorted_tuples(
        LookupTable(keys_df, ["key"]).narrow(skewed)
    ) == collect_sorted_tuples(skewed.filter("key IS NULL"))
    with session_settings(spark, {BROADCAST_BYTES.key: -1}):
        assert LookupTable(keys_df, ["key"]).narrow(skewed) is skewed


@pytest.mark.parametrize("only", [None, "key IS NULL", "false"])
def test_sliced_windows_match_native_windows(skewed, as_if_large, only):
    window = SlicedWindow(["key"], ["id"])
    df = window.cut(skewed, only and F.expr(only)).filter(
        ~F.col("id").between(200, 700)
    )
    df = window.with_columns(df, previous=previous("x"), greatest=max_preceding("x"))
    df = window.with_columns(
        df, following=lead_value("x"), before=sum_preceding("x"), total=group_total("x")
    )

    native_window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.filter(~F.col("id").between(200, 700)).select(
        "*",
        F.lag("x").over(native_window),
        F.max("x").over(native_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead("x").over(native_window),
        F.zeroifnull(
            F.sum("x").over(native_window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.sum("x").over(Window.partitionBy("key")),
    )
    assert collect_sorted_tuples(df.drop(SLICE_COLUMN)) == collect_sorted_tuples(
        expected_df
    )


def test_slicing_splits_skewed_group(skewed, as_if_large):
    slice_sizes_df = (
        SlicedWindow(["key"], ["id"]).cut(skewed).groupBy(SLICE_COLUMN).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < N_ROWS / 4


def test_slicing_only_hot_keys_bounds_window_partition_size(skewed, as_if_large):
    sliced_df = SlicedWindow(["key"], ["id"]).cut_hot(skewed, counted_in=skewed)
    slice_sizes_df = sliced_df.groupBy("key", SLICE_COLUMN).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < N_ROWS / 8


def test_medians_are_exact(skewed, either_size):
    expected = [
        (key, len(xs), statistics.median(xs))
        for key, xs in group_values_by_key(skewed).items()
    ]
    assert_same_rows(collect_sorted_tuples(medians(skewed, ["key"], "x")), expected)


def test_quartiles_are_exact(skewed, either_size):
    expected = [
        (key, len(xs), xs[(len(xs) - 1) // 4], xs[(3 * len(xs) - 1) // 4])
        for key, xs in group_values_by_key(skewed).items()
    ]
    assert_same_rows(collect_sorted_tuples(quartiles(skewed, ["key"], "x")), expected)


def compute_expected_clipped_stats(values):
    while len(set(values)) > 1:
        mean, threshold = statistics.fmean(values), 3 * statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= threshold]
        if inliers == values:
            break
        values = inliers
    return len(values), min(values), max(values), statistics.fmean(values)


def test_sigma_clipping_matches_reference_implementation(spark, either_size):
    rng = random.Random(2)
    groups = {
        "many passes": [rng.gauss(0, 1) for _ in range(80)]
        + [10.0**n for n in range(1, 7)],
        "ends all equal": [0.1] * 60 + [5.0, 900.0],
        "exactly three deviations": [0.0] * 49 + [-1.0, 1.0] * 3,
        None: [rng.random() for _ in range(20)],
        "single": [4.0, 4.0],
        "too small": [1.0],
    }
    data = [(key, x) for key, values in groups.items() for x in [*values, None]]
    df = spark.createDataFrame(data, "key string, x double")
    expected = [
        (key, len(xs), *compute_expected_clipped_stats(xs))
        for key, xs in groups.items()
        if len(xs) > 1
    ]
    assert_same_rows(
        collect_sorted_tuples(sigma_clip(df, ["key"], "x", deviations=3, min_values=2)),
        expected,
    )


@pytest.mark.parametrize("n_seekers", [1, 30])
def test_expand_distributes_hot_lookup_key_without_duplicating_matches(
    spark, as_if_large, n_seekers
):
    join_key = F.when(F.col("id") % 4 == 0, F.col("id")).alias("key")
    lookup_df = spark.range(2000).select(join_key, F.col("id").alias("partner"))
    probe_df = spark.range(-n_seekers, 9).withColumn(
        "key", F.when(F.col("id") >= 0, F.col("id"))
    )
    expanded_df = LookupTable(lookup_df, ["key"]).expand(probe_df)
    joined_rows = expanded_df.withColumn("task", F.spark_partition_id()).collect()

    hot_key_matches = [
        (n, partner)
        for n in range(-n_seekers, 0)
        for partner in range(2000)
        if partner % 4
    ]
    assert sorted((row.id, row.partner) for row in joined_rows) == [
        *hot_key_matches,
        (0, 0),
        (4, 4),
        (8, 8),
    ]
    partition_ids = [row.task for row in joined_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2
