import pytest
from pyspark.sql import functions as F

from larder.operators.columns import (
    normalize_columns,
    require_columns,
    select_existing_columns,
)
from larder.operators.rows import (
    deduplicate_with_counts,
    drop_missing,
    get_first_per_key,
    get_latest_per_key,
    take_lowest_ids,
)
from larder.operators.summaries import best_per_group, group_profile, top_rows
from tests.support import collect_sorted_tuples


@pytest.fixture
def keyed(spark):
    rows = [(3, "a", "x"), (1, "a", None), (2, None, "y"), (4, None, "z"), (5, "", "w")]
    return spark.createDataFrame(rows, "id long, key string, `odd (name)` string")


def test_normalizes_column_names(spark):
    df = spark.createDataFrame([(1, 2)], [" product name ", "fat.100g"])
    assert normalize_columns(df).columns == ["product_name", "fat_100g"]


def test_raises_on_normalized_column_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        normalize_columns(spark.createDataFrame([(1, 2)], ["a b", "a.b"]))


def test_missing_columns_are_skipped_or_listed_in_error(keyed):
    assert select_existing_columns(keyed, ["key", "nope", "id"]).columns == [
        "key",
        "id",
    ]
    with pytest.raises(ValueError, match="nope, never$"):
        require_columns(keyed, ["nope", "id", "never"])


def test_drop_missing_removes_null_and_nan_but_keeps_empty_strings(spark):
    rows = [("", 1.0), ("NaN", 2.0), (None, 3.0), ("a", None), ("b", float("nan"))]
    valid_df = drop_missing(
        spark.createDataFrame(rows, "t string, x double"), ["t", "x"]
    )
    assert collect_sorted_tuples(valid_df) == [("", 1.0), ("NaN", 2.0)]


@pytest.mark.parametrize("n_partitions", [1, 4, 16])
def test_deduplication_is_deterministic_across_partition_counts(keyed, n_partitions):
    repartitioned_df = keyed.repartition(n_partitions)
    deduplicated_df = get_first_per_key(repartitioned_df, ["key"], ["id"])
    assert collect_sorted_tuples(deduplicated_df) == [
        (1, "a", None),
        (2, None, "y"),
        (5, "", "w"),
    ]
    assert collect_sorted_tuples(
        get_first_per_key(deduplicated_df, ["key"], ["id"])
    ) == collect_sorted_tuples(deduplicated_df)
    assert collect_sorted_tuples(
        get_latest_per_key(repartitioned_df, ["key"], ["id"]), "id"
    ) == [(3,), (4,), (5,)]


def test_deduplicate_with_counts_keeps_first_row_intact(keyed):
    deduplicated_df = deduplicate_with_counts(keyed, ["key"], "id")
    assert collect_sorted_tuples(deduplicated_df) == [
        (1, "a", None, 2),
        (2, None, "y", 2),
        (5, "", "w", 1),
    ]


@pytest.mark.parametrize("n", [0, 1, 7, 64, 500])
def test_lowest_ids_with_gaps_and_negatives(spark, n):
    ids = [-(2**63), *range(-20, 60), *(2**power for power in range(8, 63)), 2**63 - 1]
    df = spark.createDataFrame([(row_id,) for row_id in reversed(ids)], "id long")
    assert [row.id for row in take_lowest_ids(df, "id", n).collect()] == ids[:n]


def test_group_profile_minimum_size_is_inclusive(spark):
    df = (
        spark.range(99)
        .select(F.col("id") < 50, F.nullif("id", F.lit(0)))
        .toDF("big", "x")
    )
    assert collect_sorted_tuples(
        group_profile(df, ["big"], {"mean": "x"}, "n", 50)
    ) == [(True, 25.0, 50)]


def test_best_per_group_breaks_ties_and_ignores_nan(spark):
    rows = [
        ("g", "b", 2.0),
        ("g", "a", 2.0),
        ("g", "c", float("nan")),
        ("h", "d", None),
    ]
    df = spark.createDataFrame(rows, "group string, name string, amount double")
    assert collect_sorted_tuples(best_per_group(df, ["group"], "amount", ["name"])) == [
        ("g", "a", 2.0)
    ]


def test_top_rows_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [("n", None), ("b", 1), ("a", 1), ("c", 5)], "name string, n int"
    )
    assert [row.name for row in top_rows(df, "n", 4).collect()] == ["c", "a", "b", "n"]
