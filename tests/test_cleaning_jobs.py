"""Cleaning job tests on a small TSV dump with hand-computed expected results."""

import json

import pytest
from larder.plans.cleaning.store import (
    read_store,
    write_store,
)
from larder.settings import session_settings
from tests.support import assert_same_rows, product, collect_sorted_tuples

RECORDS = [
    product(
        code="00002", packaging="Jar", sodium_100g="500", nutriments='{"sodium":1000.5}'
    ),
    product(
        code="00002", packaging="Tin", sodium_100g="1", nutriments='{"sodium":1000}'
    ),
    product(
        code="2",
        product_name="\t",
        categories="!!!",
        created_datetime="2021-12-31T23:00:00Z",
    ),
    product(code="3", product_name="Old", states="en:discontinued", fat_100g="12,5"),
    product(
        code="3", product_name="New", packaging="", nutriments='{"sodium":0,"fat":"2"}'
    ),
    product(
        code="4",
        product_name="  ",
        categories="",
        nutriscore_score="2.5",
        sugars_100g=" ",
    ),
    product(
        code="5", product_name="Quiet", states=None, packaging="Box", nutriments="{bad"
    ),
    product(code="6", product_name=None),
    product(code="7", product_name="Plain", brands=None),
    product(
        code=None, product_name='P\xe2t\xe9 "x"\n', states="DISCONTINUED", countries=""
    ),
]


def read_json_lines(directory):
    texts = [file.read_text(encoding="utf-8") for file in directory.glob("part-*")]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_single_file_store_is_splittable(spark, tmp_path):
    # Synthetic edge-case values.
    texts = [
        None,
        "",
        " a ",
        'b,"c"',
        '"',
        "d\ne",
        "\n\n",
        "f\r\n",
        "\r",
        "\\",
        "\ufeff\t\0",
    ]
    rows = [(a, b, n, n / 8) for a in texts for n, b in enumerate(texts)]
    rows.append(("x", "y", None, None))
    schema = (
        "product_name string, categories string, nutriscore_score int, fat_100g double"
    )
    write_store(spark.createDataFrame(rows, schema), str(tmp_path), single_file=True)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 512}):
        stored_df = read_store(spark, str(tmp_path))
        assert stored_df.rdd.getNumPartitions() > 2
        assert_same_rows(collect_sorted_tuples(stored_df), rows)
