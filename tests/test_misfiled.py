"""Check miscategorized product detection against unambiguous keywords in product names."""

import re
import unicodedata
from collections import Counter
from statistics import mean

from larder.plans.models.misfiled import detect_miscategorized, misfiled_products
from larder.plans.products import cleaned_products
from larder.settings import BROADCAST_BYTES, session_settings
from tests.support import make_cleaned_products, stages_run, collect_sorted_tuples


def tokenize_words(text):
    return re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", text or "").lower())


def test_flags_only_when_name_and_nutrients_are_consistent_with_suggestion(
    spark, either_size
):
    high_sugar = {"sugars_100g": "60", "fat_100g": "0"}
    high_fat = {"sugars_100g": "0", "fat_100g": "80"}
    category_templates = [
        ("Jam", "Jars, Jam", high_sugar),
        ("Butter", "Dairy, Butter", high_fat),
    ]
    products = [
        ("Plum jam", "Dairy, Butter", high_sugar),
        ("Fig jam", "!!!", {}),
        ("Good with jam", "Dairy, Butter", high_fat),
        ("Butter and jam", "Dairy, Butter", high_sugar),
        ("Jam", "Jars, Jam, Light jam", high_sugar),
        ("", "Jars, Jam", {}),
        *(
            (f"{name} {n}", *rest)
            for name, *rest in category_templates
            for n in range(30)
        ),
    ]
    records = [
        {"product_name": name, "categories": category} | nutrients
        for name, category, nutrients in products
    ]
    predictions = collect_sorted_tuples(
        detect_miscategorized(make_cleaned_products(spark, records))
    )
    assert len(predictions) == len(products)
    assert [row for row in predictions if row[2] or row[3]] == [
        (1, "Dairy, Butter", True, "Jars, Jam"),
        (2, "!!!", True, "Jars, Jam"),
    ]


def test_high_recall_and_low_false_positive_rate_on_clear_cases(spark, sample_dir):
    names_by_id = dict(
        collect_sorted_tuples(
            cleaned_products(spark, sample_dir), "row_id", "product_name"
        )
    )
    rows = misfiled_products(spark, sample_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(names_by_id)
    category_sizes = Counter(row.categories for row in rows)
    keywords = {
        category: tokenize_words(category)[-1]
        for category, n in category_sizes.items()
        if n >= 50 and tokenize_words(category)
    }
    false_positive_flags, true_positive_flags = [], []
    for row in rows:
        tokens = set(tokenize_words(names_by_id[row.row_id]))
        if keywords.get(row.categories) in tokens:
            false_positive_flags.append(row.is_misfiled)
        elif row.categories in keywords and tokens & set(keywords.values()):
            true_positive_flags.append(
                row.is_misfiled
                and tokenize_words(row.suggested_categories)[-1] in tokens
            )
    assert mean(true_positive_flags) > 0.8 and mean(false_positive_flags) < 0.005
    assert mean(row.is_misfiled for row in rows) < 0.06


def test_only_candidate_names_are_scored_per_token(spark):
    records = [{"product_name": "Jam", "categories": "Tea"}] + [
        {
            "product_name": f"{'x' * n} very fine old and sweet {category}",
            "categories": category,
        }
        for category in ("Jam", "Tea")
        for n in range(1, 300)
    ]
    with session_settings(spark, {BROADCAST_BYTES.key: 4000}), stages_run(
        spark
    ) as stages:
        predictions = collect_sorted_tuples(
            detect_miscategorized(make_cleaned_products(spark, records))
        )
    assert [row for row in predictions if row[2]] == [(1, "Tea", True, "Jam")]
    assert max(stage.shuffleWriteRecords() for stage in stages) < 2 * len(records)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert misfiled_products(spark, empty_dir).collect() == []
