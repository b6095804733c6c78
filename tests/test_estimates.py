"""Check that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.plans.analysis.estimates import (
    DISTINCT_COLUMNS,
    FREQUENT_COLUMNS,
    QUANTILES,
    approx_distinct_by_category,
    approx_nutrient_quantiles,
    find_frequent_items,
    frequent_values,
)
from larder.plans.products import nutrient_amounts
from larder.sources.tables import table_path
from larder.sql_text import equivalent_sql
from tests.support import run_sql, collect_sorted_tuples


def read_dump_records(data_dir):
    return pq.read_table(table_path(data_dir, "product_dump")).to_pylist()


def test_approx_distinct_counts_within_error_bound(spark, any_dir):
    records = read_dump_records(any_dir)
    groups = defaultdict(list, {(True, None): records})
    for record in records:
        groups[False, record["categories"]].append(record)

    estimates = approx_distinct_by_category(spark, any_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.is_total, row.categories]
        assert row.n_rows == len(group)
        for name, column in DISTINCT_COLUMNS.items():
            exact_count = len({record[column] for record in group} - {None})
            assert abs(row[name] - exact_count) <= 0.05 * exact_count


def test_approx_quantiles_within_error_bound(spark, any_dir):
    groups = defaultdict(list)
    for row in run_sql(any_dir, equivalent_sql(nutrient_amounts)).to_pylist():
        groups[row["categories"], row["nutrient"]].append(row["amount"])

    estimates = approx_nutrient_quantiles(spark, any_dir).collect()
    assert len(estimates) == sum(len(values) >= 50 for values in groups.values())
    for row in estimates:
        values = sorted(groups[row.categories, row.nutrient])
        assert row.n_values == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_frequent_values_within_error_bound(spark, any_dir):
    records = read_dump_records(any_dir)
    value_counts = Counter(
        (name, record[name]) for record in records for name in FREQUENT_COLUMNS
    )
    exact_counts = {item: n for item, n in value_counts.items() if item[1] is not None}
    estimates = {
        (name, value): n
        for name, value, n in collect_sorted_tuples(frequent_values(spark, any_dir))
    }
    tolerance = 0.001 * len(records)
    assert set(estimates) >= {
        item for item, n in exact_counts.items() if n >= 2 * tolerance
    }
    assert all(
        exact_counts[item] >= tolerance >= abs(n - exact_counts[item])
        for item, n in estimates.items()
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 500 == 0, "")
        .when(id_col % 1001 == 1, "rare")
        .otherwise(F.hex(id_col))
    )
    df = spark.range(1_000_000, numPartitions=16).select(value_col.alias("cell"))
    ((_, value, count),) = collect_sorted_tuples(find_frequent_items(df, ["cell"]))
    assert value == "" and abs(count - 2000) <= 500
