"""JSON field profiling tests. The malformed JSON strings are synthetic."""

from larder.plans.quality.json_fields import (
    profile_json_fields,
    nutriments_field_inventory,
)
from larder.plans.quality.nutrients import parse_nutriments
from larder.schema import NUTRIENTS
from tests.support import make_product_dump, collect_sorted_tuples


def test_profiles_nested_duplicate_and_escaped_keys(spark, as_if_large):
    valid = [
        '{"a": 1, "b": {"c/~": [{"d": 1}], "e": {"": null}}}',
        ' { "\\u0061" : -2.5 , "A": true } ',
        '{"a": {"lost": 1}, "a": "3"}',
        '{"a": ' + "9" * 5000 + ', "big": 1e999}',
        "{}",
    ]
    invalid = [
        None,
        "",
        '{"a": 7',
        '{"a": 7} x',
        '[{"a": 7}]',
        '{"a": NaN}',
        "{'a': 7}",
    ]
    dump_df = make_product_dump(
        spark, [{"nutriments": text} for text in (valid + invalid) * 20]
    )
    assert collect_sorted_tuples(profile_json_fields(dump_df, "nutriments")) == [
        ("/A", "boolean", 20, None, None),
        ("/a", "number", 60, -2.5, 1.0),
        ("/a", "string", 20, None, None),
        ("/b", "object", 20, None, None),
        ("/b/c~1~0", "array", 20, None, None),
        ("/b/e", "object", 20, None, None),
        ("/b/e/", "null", 20, None, None),
        ("/big", "number", 20, None, None),
    ]


def test_known_field_ranges_match_fixed_schema_parsing(spark, any_dir):
    numeric_fields_df = nutriments_field_inventory(spark, any_dir).filter(
        "json_type = 'number'"
    )
    ranges = {
        row.field_path: (row.min_number, row.max_number)
        for row in numeric_fields_df.collect()
    }
    parsed = parse_nutriments(spark, any_dir).toArrow()
    for name in NUTRIENTS:
        amounts = parsed[name].drop_null().to_pylist() or [None]
        assert ranges.get(f"/{name}", (None, None)) == (min(amounts), max(amounts))
