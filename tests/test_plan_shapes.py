"""Check the physical plan properties that determine whether a job scales."""

import re

import pytest

from larder.plans.analysis.breakdowns import (
    category_year_totals,
    country_nutrient_stats,
)
from larder.plans.analysis.listings import high_sodium_products
from larder.plans.analysis.reports import analyse_top_calories
from larder.plans.intake.overlap import sender_overlap
from larder.plans.quality.duplicates import dedupe_folded_names, dedupe_key_comparison
from larder.plans.quality.nutrients import (
    implausible_nutrients,
    nutrient_source_mismatches,
    parse_nutriments,
)
from larder.plans.quality.profile import column_profile
from tests.support import get_query_plan


def count_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_cleaning_prunes_columns_and_partially_deduplicates_before_single_shuffle(
    spark, sample_dir, capsys
):
    plan = get_query_plan(high_sodium_products(spark, sample_dir), capsys)
    assert "PushedFilters: [IsNotNull(product_name), IsNotNull(categories)]" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "row_id",
        "product_name",
        "categories",
        "brands",
        "sodium_100g",
    ]
    assert "row_number(), 1, Partial" in plan
    assert count_nodes(plan, "Exchange") == 1


def test_top_product_per_category_uses_partial_window_group_limit(
    spark, sample_dir, capsys
):
    assert "row_number(), 1, Partial" in get_query_plan(
        analyse_top_calories(spark, sample_dir), capsys
    )


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (parse_nutriments, 0),
        (nutrient_source_mismatches, 0),
        (implausible_nutrients, 0),
        (column_profile, 2),
        (dedupe_key_comparison, 2),
        (dedupe_folded_names, 2),
        (country_nutrient_stats, 2),
        (category_year_totals, 4),
    ],
)
def test_query_scans_once_without_python_udfs(
    spark, sample_dir, capsys, query, n_shuffles
):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert (count_nodes(plan, "Scan parquet"), count_nodes(plan, "Exchange")) == (
        1,
        n_shuffles,
    )
    assert "Python" not in plan
    assert plan.count("from_json(") <= 1


def test_sender_overlap_scans_each_source_once(spark, sample_dir, capsys):
    plan = get_query_plan(sender_overlap(spark, sample_dir), capsys)
    assert plan.count("dump_lines.parquet") == plan.count("product_dump.parquet") == 1


def test_each_text_column_is_normalized_once(spark, sample_dir, capsys):
    plan = get_query_plan(dedupe_folded_names(spark, sample_dir), capsys)
    assert plan.count("java_method(") == 2
