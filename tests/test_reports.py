"""Test reports on small datasets with hand-computed expected results."""

from larder.plans.analysis.labels import count_traffic_lights, with_pack_calories
from larder.plans.analysis.rankings import score_brands
from larder.plans.quality.nutrients import find_grade_mismatches
from larder.plans.quality.tags import audit_tags
from tests.support import (
    make_product_dump,
    make_dataframe,
    product,
    make_cleaned_products,
    collect_sorted_tuples,
)


def test_parses_pack_sizes_from_product_names(spark):
    expected_sizes = {
        "Jam 500g": (1, 500.0, "g", 1000.0),
        "Curd 2 X 125 G (mini)": (2, 250.0, "g", 500.0),
        "Juice 1,5 l": (1, 1500.0, "ml", 3000.0),
        "Cola 6\xd733cl": (6, 1980.0, "ml", 3960.0),
        "long " * 1000 + "0.25 kg": (1, 250.0, "g", 500.0),
    }
    unparseable_names = [
        "5 grains",
        "Jam 30% less",
        "B12 g",
        "Milk 1/2 l",
        "Rice 1,000 g",
        "Air 0 g",
        "",
    ]
    amounts = {"sugars_100g": "50", "fat_100g": "0", "proteins_100g": "0"}
    products_df = make_cleaned_products(
        spark,
        [
            amounts | {"product_name": name}
            for name in [*expected_sizes, *unparseable_names]
        ],
    )
    assert {
        row[1]: row[3:]
        for row in collect_sorted_tuples(with_pack_calories(products_df))
    } == expected_sizes


def test_traffic_light_upper_bounds_are_inclusive(spark):
    sugar_values = ["0", "5", "5.1", "22.5", "22.6", "101", "-1", "traces"]
    products_df = make_cleaned_products(
        spark, [{"sugars_100g": value, "sodium_100g": "0.7"} for value in sugar_values]
    )
    assert collect_sorted_tuples(count_traffic_lights(products_df, min_products=1)) == [
        ("Spreads", "salt", 8, 0, 0, 8),
        ("Spreads", "sugars", 5, 2, 2, 1),
    ]


def test_scores_brands_relative_to_category_averages(spark):
    rows = [("Sweets", "Lean", "18"), ("Sweets", None, "22")]
    rows += [("Water", "Salty", "2"), ("Water", None, "0")]
    columns = ["categories", "brands", "nutriscore_score"]
    products_df = make_cleaned_products(
        spark, [dict(zip(columns, row)) for row in rows]
    )
    assert collect_sorted_tuples(score_brands(products_df, min_products=1)) == [
        ("Lean", 1, 18.0, 20.0, -2.0),
        ("Salty", 1, 2.0, 1.0, 1.0),
    ]


def test_flags_grades_inconsistent_with_score(spark):
    records = [
        {"nutriscore_score": "5", "nutriscore_grade": grade}
        for grade in ("C", "a", "E", "n/a")
    ]
    mismatches_df = find_grade_mismatches(
        make_cleaned_products(spark, [*records, {"nutriscore_grade": "a"}])
    )
    assert collect_sorted_tuples(mismatches_df, "row_id", "implied_grade", "kind") == [
        (2, "c", "too_good"),
        (3, "c", "too_poor"),
        (4, "c", "missing"),
    ]


def test_flags_unknown_unused_cyclic_and_undefined_parent_tags(spark):
    edges = [("jam", "sweet"), ("sweet", None), ("fudge", "sweet"), ("tea", "drinks")]
    edges += [("hen", "egg"), ("egg", "hen"), ("self", "self")]
    tree_df = make_dataframe(
        spark,
        "category_tree",
        [{"tag": tag, "parent_tag": parent} for tag, parent in edges],
    )
    tag_lists = ["jam, new,new", "tea,,new,egg", None]
    dump_df = make_product_dump(
        spark, [product(categories_tags=tags) for tags in tag_lists]
    )
    assert collect_sorted_tuples(audit_tags(dump_df, tree_df)) == [
        ("drinks", "undefined_parent", 0),
        ("egg", "cycle", 1),
        ("fudge", "unused", 0),
        ("hen", "cycle", 0),
        ("new", "unknown", 2),
        ("self", "cycle", 0),
    ]
