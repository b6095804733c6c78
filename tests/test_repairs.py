"""Test data repairs on synthetic misspellings and data entry errors."""

from pyspark.sql import functions as F

from larder.plans.analysis.labels import count_traffic_lights
from larder.plans.products import cleaned_products
from larder.plans.repair.amounts import recover_cells
from larder.plans.repair.brands import (
    brand_spellings,
    canonical_brands,
    count_by_canonical_brand,
    resolve_spellings,
)
from larder.plans.repair.categories import resolve_categories
from larder.plans.repair.combined import repair_catalog, repaired_catalog
from larder.plans.repair.sodium import repair_sodium, repair_sodium_units
from larder.schema import ENERGY_COLUMNS, NUTRIENT_COLUMNS
from tests.support import (
    make_product_dump,
    product,
    make_cleaned_products,
    run_sql,
    collect_sorted_tuples,
)

BRAND_CELLS = {
    "Marlow & Co": 100,
    "MARLOW & CO ": 2,
    "M\xe1rlow Ltd.": 3,
    "Marlow and Co. S.A.": 1,
    "Marlw & Co": 2,
    "Marlow & Coo": 1,
    "Harlow": 9,
    "Harlow, Marlow,marlow": 1,
    "Fox": 20,
    "Box": 1,
    "Co": 1,
    " ": 4,
    "!!!": 1,
    None: 5,
}


def test_merges_spelling_variants_and_typos_but_not_distinct_brands(spark, either_size):
    records = [{"brands": value} for value, n in BRAND_CELLS.items() for _ in range(n)]
    products_df = make_cleaned_products(spark, records)
    assert collect_sorted_tuples(count_by_canonical_brand(products_df)) == [
        ("Box", 1, 1),
        ("Co", 1, 1),
        ("Fox", 20, 1),
        ("Harlow", 10, 1),
        ("Marlow & Co", 110, 8),
    ]
    typos_df = resolve_spellings(products_df).filter("is_typo")
    assert collect_sorted_tuples(typos_df, "spelling") == [
        ("Marlow & Coo",),
        ("Marlw & Co",),
    ]


def test_rare_brand_matches_insertion_typo_but_not_substitution(spark):
    spellings = ["Tindale", "TINDALE", "Tindale Ltd", "Tinddale", "Lindale"]
    resolved_df = resolve_spellings(
        make_cleaned_products(spark, [{"brands": spelling} for spelling in spellings])
    )
    brand_by_spelling = dict(collect_sorted_tuples(resolved_df, "spelling", "brand"))
    assert [brand_by_spelling[spelling] for spelling in spellings] == [
        "Tindale"
    ] * 4 + ["Lindale"]


def test_spelling_to_brand_mapping_is_unique_and_idempotent(spark, any_dir):
    spellings = collect_sorted_tuples(
        brand_spellings(spark, any_dir), "spelling", "brand", "product_count"
    )
    raw_brands = run_sql(
        any_dir, "SELECT brands FROM product_dump WHERE brands IS NOT NULL"
    )
    raw_spellings = {
        entry.strip(" ")
        for value in raw_brands["brands"].to_pylist()
        for entry in value.split(",")
    }
    assert [spelling for spelling, _, _ in spellings] == sorted(raw_spellings - {""})
    brand_by_spelling = {spelling: brand for spelling, brand, _ in spellings if brand}
    assert all(
        brand_by_spelling[brand] == brand for brand in brand_by_spelling.values()
    )

    brands_with_products = [
        brand for _, brand, n_products in spellings if brand and n_products
    ]
    brands = collect_sorted_tuples(
        canonical_brands(spark, any_dir), "brand", "n_spellings"
    )
    assert [brand for brand, _ in brands] == sorted(set(brands_with_products))
    assert sum(n for _, n in brands) == len(brands_with_products)


def test_infers_sodium_unit_from_similar_products(spark, either_size):
    grain_nutrients = {"sugars_100g": "0.3", "fat_100g": "1", "proteins_100g": "8"}
    peers = [{"categories": "Rice", "sodium_100g": "0.01", **grain_nutrients}] * 9
    peers += [{"categories": "Stock cubes", "sodium_100g": "17"}] * 9
    cases = [
        ({"categories": "Stock cubes", "sodium_100g": "15"}, ("g", "category", 15.0)),
        ({"categories": "rice.", "sodium_100g": "15"}, ("mg", "category", 0.015)),
        ({"categories": "Rice", "sodium_100g": "1.4"}, ("g", "category", 1.4)),
        (
            {"categories": "New", "sodium_100g": "15", **grain_nutrients},
            ("mg", "composition", 0.015),
        ),
        ({"categories": "New", "sodium_100g": "15"}, ("g", None, 15.0)),
        ({"categories": "New", "sodium_100g": "450"}, ("mg", "physical_limit", 0.45)),
        (
            {"categories": "Rice", "sodium_100g": "48000"},
            ("impossible", "physical_limit", None),
        ),
        (
            {"categories": "Rice", "sodium_100g": "-1"},
            ("impossible", "physical_limit", None),
        ),
        ({"categories": "Rice", "sodium_100g": "traces"}, ("missing", None, None)),
    ]
    repaired_df = repair_sodium(
        make_cleaned_products(spark, [record for record, _ in cases] + peers)
    )
    rows = collect_sorted_tuples(
        repaired_df, "row_id", "unit", "evidence", "sodium_g_per_100g"
    )
    assert [row[1:] for row in rows[: len(cases)]] == [
        expected for _, expected in cases
    ]


def test_sodium_entered_in_milligrams_is_not_rated_high_salt(spark):
    records = [
        {"categories": "Rice", "sodium_100g": amount}
        for amount in ["0.01"] * 9 + ["15", "90"]
    ]
    traffic_lights_df = count_traffic_lights(
        make_cleaned_products(spark, records), min_products=1
    )
    assert collect_sorted_tuples(traffic_lights_df) == [("Rice", "salt", 11, 11, 0, 0)]


def test_detects_injected_unit_errors_with_few_false_positives(spark, sample_dir):
    sodium = F.col("sodium_100g")
    is_injected = F.col("row_id") % 20 == 0
    grams_df = cleaned_products(spark, sample_dir).filter(sodium != F.rint(sodium))
    corrupted_df = grams_df.filter(sodium.between(0.001, 30)).withColumn(
        "sodium_100g", F.when(is_injected, F.rint(sodium * 1000)).otherwise(sodium)
    )
    conversion_rate = F.avg((F.col("unit") == "mg").cast("int"))
    rates = dict(
        collect_sorted_tuples(
            repair_sodium(corrupted_df).groupBy(is_injected).agg(conversion_rate)
        )
    )
    assert rates[True] > 0.97 and rates[False] < 0.003


def test_sodium_repair_preserves_all_products(spark, any_dir):
    repaired_df = repair_sodium_units(spark, any_dir)
    assert collect_sorted_tuples(repaired_df, "row_id") == collect_sorted_tuples(
        cleaned_products(spark, any_dir), "row_id"
    )


def test_recovers_amounts_from_most_reliable_source(spark):
    cases = [
        ("12,5", '{"fat":9}', ("notation", 12.5)),
        ("<0.5", '{"fat":0.4}', ("json", 0.4)),
        (None, '{"fat":2}', ("json", 2.0)),
        ("<0.5", '{"fat":"0.4"}', ("limit", 0.25)),
        ("Traces", None, ("traces", 0.0)),
        ("NaN", "{bad", ("unreadable", None)),
    ]
    records = [product(fat_100g=value, nutriments=json) for value, json, _ in cases]
    records += [product(fat_100g="1", nutriments='{"fat":2}'), product(fat_100g=" ")]
    actual = collect_sorted_tuples(
        recover_cells(make_product_dump(spark, records)), "row_id", "method", "amount"
    )
    assert [row[1:] for row in actual] == [expected for _, _, expected in cases]


def test_expands_leaf_category_only_when_path_is_unambiguous(spark, either_size):
    categories = ["Sweet, Jam"] * 2 + [
        "sweet,JAM.",
        "Jam",
        "Sweet, Other",
        "Dairy, Other",
        "Other",
        " ",
    ]
    resolved_df = resolve_categories(
        make_product_dump(spark, [product(categories=value) for value in categories])
    )
    assert collect_sorted_tuples(resolved_df) == [
        ("Dairy, Other", "Dairy, Other", "canonical", 1),
        ("Jam", "Sweet, Jam", "completed", 1),
        ("Other", "Other", "canonical", 1),
        ("Sweet, Jam", "Sweet, Jam", "canonical", 2),
        ("Sweet, Other", "Sweet, Other", "canonical", 1),
        ("sweet,JAM.", "Sweet, Jam", "respelled", 1),
    ]


def test_applies_and_reports_each_repair_type(spark, tmp_path):
    valid_fields = {
        "sodium_100g": "0.02",
        "nutriscore_score": "12",
        "nutriscore_grade": "D",
    }
    overrides_by_code = {
        "036000291452": {"brands": None},
        "0036000291452": {"countries": "Here, HERE,There"},
        "category": {"categories": "spreads."},
        "brand": {"brands": "Bolt, ACME Ltd."},
        "recovered": {"fat_100g": "1,5", "nutriments": '{"sugars":40,"sodium":9}'},
        "dropped": {"sugars_100g": "250"},
        "unit": {"sodium_100g": "20"},
        "grade": {"nutriscore_grade": "a"},
        "sound": {"states": None},
        "gone": {"states": "en:DISCONTINUED"},
        "nameless": {"product_name": " "},
        "000": {},
    }
    records = [
        product(code=code, **valid_fields | overrides)
        for code, overrides in overrides_by_code.items()
    ]
    result = repair_catalog(make_product_dump(spark, records), str(tmp_path))
    rows = {row.code: row for row in result.rows.collect()}
    assert {code: row.repairs for code, row in rows.items()} == {
        "0036000291452": ["merged"],
        "category": ["category"],
        "brand": ["brand"],
        "recovered": ["amount_recovered"],
        "dropped": ["amount_dropped"],
        "unit": ["sodium_unit"],
        "grade": ["grade"],
        "sound": [],
    }
    assert result.report.pop("n_products") == 8 and set(result.report.values()) == {1}
    distinct_values = {
        (row.categories, row.nutriscore_grade, row.sodium_100g) for row in rows.values()
    }
    assert distinct_values == {("Spreads", "d", 0.02)}
    merged = rows["0036000291452"]
    assert (merged.brands, merged.countries) == (["Acme"], ["here", "there"])
    assert rows["brand"].brands == ["Acme", "Bolt"]
    assert (rows["recovered"].fat_100g, rows["recovered"].sugars_100g) == (1.5, 40.0)
    assert rows["dropped"].sugars_100g is None


def test_merges_padded_barcodes_and_nulls_amounts_totalling_over_100g(spark, tmp_path):
    codes = [
        "2700572892420",
        "2700572892420 ",
        "0200555891202",
        "200555891202",
        "00002",
        "2",
    ]
    records = [product(code=code, sugars_100g="60", fat_100g="40") for code in codes]
    records[-1]["proteins_100g"] = "1"
    repaired_df = repair_catalog(make_product_dump(spark, records), str(tmp_path)).rows
    assert collect_sorted_tuples(repaired_df, "code", "sugars_100g", "repairs") == [
        ("00002", 60.0, []),
        ("0200555891202", 60.0, ["merged"]),
        ("2", None, ["amount_dropped"]),
        ("2700572892420", 60.0, ["merged"]),
    ]


def test_repaired_catalog_contains_each_valid_barcode_once(spark, any_dir):
    catalog = repaired_catalog(spark, any_dir).toArrow().to_pydict()
    codes = catalog["code"]
    assert len(set(codes)) == len(codes)
    valid_codes = run_sql(
        any_dir,
        """
        SELECT ltrim(trim(code, ' '), '0') AS bare FROM product_dump
        WHERE trim(code, ' 0') <> ''
        GROUP BY bare
        HAVING bool_or(trim(product_name, ' ') <> '')
            AND bool_or(contains(lower(states), 'discontinued')) IS NOT TRUE
        """,
    )
    assert {code.lstrip("0") for code in codes} >= set(valid_codes["bare"].to_pylist())
    amounts = [amount for name in NUTRIENT_COLUMNS for amount in catalog[name]]
    assert all(amount is None or 0 <= amount <= 100 for amount in amounts)
    macronutrient_rows = zip(*(catalog[name] for name in ENERGY_COLUMNS))
    assert all(sum(filter(None, row)) <= 100 + 1e-9 for row in macronutrient_rows)
