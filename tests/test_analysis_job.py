import pytest

from larder.plans.analysis.reports import analyse_store, clean_and_analyse
from larder.plans.cleaning.store import write_store
from tests.support import make_product_dump, product

STAGES = ["store", "category_count", "brand_count", "top_calories", "avg_sodium"]
NUTRIENT_AMOUNTS = {"sodium_100g": "2", "fat_100g": "1", "proteins_100g": "1"}
RECORDS = [
    *(
        product(product_name=f"Jam {n}", sugars_100g=str(n), **NUTRIENT_AMOUNTS)
        for n in range(50)
    ),
    *(
        product(product_name=f"Tea {n}", categories="Drinks", brands=None)
        for n in range(49)
    ),
    product(product_name="Jam 0", sugars_100g="99", **NUTRIENT_AMOUNTS),
]
EXPECTED_RANKINGS = [
    ("avg_sodium", 1, "Spreads", 2.0),
    ("brand_count", 1, "Acme", 50.0),
    ("category_count", 1, "Spreads", 50.0),
    ("category_count", 2, "Drinks", 49.0),
    ("top_calories", 1, "Spreads", 209.0),
]


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        clean_and_analyse(spark, str(tmp_path / "absent"), str(tmp_path / "output"))


def test_rejects_store_with_missing_nutrient_column(spark, tmp_path):
    write_store(
        make_product_dump(spark, RECORDS).drop("fat_100g"), str(tmp_path / "store")
    )
    with pytest.raises(ValueError, match="fat_100g"):
        analyse_store(spark, str(tmp_path / "store"), str(tmp_path / "reports"))
