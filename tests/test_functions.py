"""Column expression tests using synthetic, deliberately malformed values."""

import json
import math
import sys
import unicodedata
from datetime import datetime
from itertools import pairwise, product

import pytest

from larder.functions.amounts import upper_limit_grams, written_grams
from larder.functions.barcodes import barcode_status, standard_barcode
from larder.functions.cells import to_integer, to_number, to_time, to_year
from larder.functions.curves import hilbert_key
from larder.functions.json_text import row_to_json
from larder.functions.nutrition import score_to_grade, to_grade
from larder.functions.text import (
    WHITE_SPACE,
    column_name,
    comma_entries,
    fingerprint,
    folded,
    folder_safe,
    is_blank,
    is_filled,
    is_not_like,
    normalize_unicode,
)
from larder.operators.columns import normalize_names, with_json_numbers
from tests.support import evaluate_expression


def check(spark, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def assert_parsed_json(spark, column, cases):
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    parsed_df = with_json_numbers(input_df, "text", ["n", "m"], is_object="is_object")
    assert dict(parsed_df.select("text", column).collect()) == cases


def test_parses_numbers(spark):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1e-05": 1e-05,
        "1e-999": 0.0,
    }
    invalid = [None, "", ".", "1e", "NaN", "Infinity", "1e999", "9" * 400]
    invalid += ["12,5", "1d", "\t1", "1\n", "1.2.3"]
    check(spark, to_number, valid | dict.fromkeys(invalid))


def test_parses_integers(spark):
    valid = {"007": 7, " -3 ": -3, "+4": 4, "2147483647": 2**31 - 1, "0" * 30 + "1": 1}
    invalid = [None, "", "?", "2.5", "2.", "1e3", "2147483648", "\t1", "\u0663"]
    check(spark, to_integer, valid | dict.fromkeys(invalid))


def test_timestamps_are_utc_regardless_of_session_timezone(spark):
    valid = {
        "2023-12-31T23:30:00Z": datetime(2023, 12, 31, 23, 30),
        "2023-09-24T02:30:00Z": datetime(2023, 9, 24, 2, 30),
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
    }
    invalid = [
        "2023-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2023-01-01T24:00:00Z",
        "2023-01-01",
    ]
    check(spark, to_time, valid | dict.fromkeys(invalid))
    check(spark, to_year, {text: timestamp.year for text, timestamp in valid.items()})


def test_blank_means_empty_or_only_spaces(spark):
    check(
        spark, is_blank, {"": True, "  ": True, "\t": False, "\xa0": False, None: False}
    )
    check(
        spark,
        is_filled,
        {"": False, "  ": False, "\t": True, "\xa0": True, None: False},
    )


@pytest.mark.parametrize("keep_null", [False, True])
def test_not_like_is_case_sensitive(spark, keep_null):
    cases = {
        "en:gone": False,
        "a\ngone\nb": False,
        "GONE": True,
        "": True,
        None: keep_null,
    }
    check(spark, lambda col: is_not_like(col, "%gone%", keep_null=keep_null), cases)


def test_comma_entries(spark):
    cases = {"a, b ,,a": ["a", "b"], " x y ,\t": ["x y", "\t"], " , ": [], None: None}
    check(spark, comma_entries, cases)


def test_sanitizes_partition_values(spark):
    cases = {
        None: "Unknown",
        "": "Unknown",
        "!!!": "",
        "Plats, en:food/\xbd-x_y! \u65e5\u672c": "Plats enfood\xbd-x_y \u65e5\u672c",
        "!" * 50 + "\U0001d49c" * 150: "\U0001d49c" * 100,
        "e\u0301a": "ea",
    }
    check(spark, folder_safe, cases)


@pytest.mark.parametrize("form", ["NFC", "NFD", "NFKC", "NFKD"])
def test_unicode_normalization_forms(spark, form):
    texts = [
        "",
        "plain",
        "caf\xe9",
        "e\u0301\u0323",
        "\u212b\ufb01\xbd",
        "\u1112\u1161\U0001d49c",
    ]
    cases = {text: unicodedata.normalize(form, text) for text in texts}
    check(spark, lambda col: normalize_unicode(col, form), cases | {None: None})


def test_normalizes_case_whitespace_and_unicode(spark):
    cases = {
        "  CAFE\u0301\t\xa0au\r\nlait ": "caf\xe9 au lait",
        "\u212b": "\xe5",
        "\xa0": "",
    }
    check(spark, folded, cases | {None: None})


def test_whitespace_matches_unicode_definition():
    separators = {
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] == "Z"
    }
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_header_fields_and_column_names_are_normalized_consistently(spark):
    cases = {
        " product name ": "product_name",
        "\xa0fat.100g\r": "fat_100g",
        "A  b": "A__b",
        "": "",
    }
    check(spark, column_name, cases)
    assert normalize_names(cases) == list(cases.values())


def test_fingerprint_distinguishes_null_empty_and_field_boundaries(spark):
    values = [None, "", "a", "b", "ab", ":", "1:a", "-1", "0"]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a string, b string"
    )
    assert pairs_df.select(fingerprint("a", "b")).distinct().count() == len(values) ** 2


def test_consecutive_hilbert_keys_are_adjacent_grid_cells(spark):
    grid_df = spark.createDataFrame(
        list(product([n / 2 for n in range(8)], repeat=3)), list("xyz")
    )
    points = grid_df.orderBy(hilbert_key("x", "y", "z", cell_size=0.5)).collect()
    assert {math.dist(previous, current) for previous, current in pairwise(points)} == {
        0.5
    }


def test_parses_grades(spark):
    check(
        spark,
        to_grade,
        {"a": "a", "E": "e"} | dict.fromkeys([None, "", "f", "a ", "ab"]),
    )


def test_score_to_grade_boundaries(spark):
    scores = ["-15", "-1", "0", "2", "3", "10", "11", "18", "19", "?"]
    cases = dict(zip(scores, [*"aabbccdde", None]))
    check(spark, lambda col: score_to_grade(to_integer(col)), cases)


def test_parses_free_text_amounts(spark):
    valid = {"12,5": 12.5, "0,125": 0.125, " 3 g ": 3.0, "450MG": 0.45, "\t1.5g": 1.5}
    invalid = [None, "", "g", "1,000", "1.2.3", "3 kg", "-3 g", "<0.5", "3 g fat"]
    check(spark, written_grams, valid | dict.fromkeys(invalid))
    check(
        spark,
        upper_limit_grams,
        {"<0.5": 0.5, " < 10 mg": 0.01, "0.5": None, "<": None},
    )


def test_normalizes_leading_zeros_only_for_valid_barcodes(spark):
    normalized = dict.fromkeys(
        ["036000291452", "0036000291452", "00036000291452"], "0036000291452"
    )
    normalized |= {"0000096385074": "96385074", " 96385074 ": "96385074", "A1 ": "A1"}
    normalized |= dict.fromkeys(["36000291453", "036000291453 "], "0036000291453")
    unchanged = [None, "", "2", "00002", "000000000000", "14006381333938"]
    check(spark, standard_barcode, normalized | {code: code for code in unchanged})


def test_barcode_status(spark):
    cases = {
        None: "missing",
        "  ": "missing",
        "96385074 ": "not_digits",
        "96385074\n": "not_digits",
        "000": "placeholder",
        "123": "bad_length",
        "9" * 19: "bad_length",
        "9" * 14: "bad_check_digit",
        "9" * 13 + "7": "valid",
        "4006381333932": "bad_check_digit",
        "4006381333931": "valid",
        "04006381333931": "valid",
        "036000291452": "valid",
        "96385074": "valid",
    }
    check(spark, barcode_status, cases)


def test_only_strict_json_objects_parse(spark):
    valid = [
        "{}",
        ' {"a" : 1}\n',
        '{"n":{"a":1,"a":2}}',
        '{"x":[{"y":null}],"n":"\\u00e9"}',
    ]
    invalid = [
        *(
            None,
            "",
            " ",
            "null",
            "17",
            "[1]",
            '[{"n":1}]',
            '{"n":1',
            "{'n':1}",
            "{n:1}",
        ),
        *('{"n":01}', '{"n":1},{"end":true}]', '{"n":1},{}]'),
        *(
            '{"n":NaN}',
            '{"n":1,}',
            '{"x":"\t"}',
            '{"x":"\\q"}',
            '{"n":1} x',
            '{"n":1}]',
            "{},{}",
        ),
        *(
            '{"n":1}{"n":2}',
            '{"n":tru}',
            '{"n":[1,}',
            '{"n":1 "m":2}',
            '{"n":"\\q"}',
            '{"n":1.}',
        ),
        *(
            '{"n":"\t"}',
            '{"n":{"a"}}',
            '{"n":[1,,2]}',
            '{"n":+1}',
            '{"n":-}',
            '{"n":{"a":1,}}',
        ),
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_parsed_json(spark, "is_object", cases)


def test_extracts_json_numbers(spark):
    cases = {
        '{"n":1.5,"m":"x"}': 1.5,
        '{"m":{"a":1,"a":2},"n":-2E2}': -200.0,
        '{"n":"x","n":2}': 2.0,
        '{"\\u006e":3}': 3.0,
        '{"n":0.1234567890123456789012345678901234567890123}': 0.1234567890123456789,
        '{"n":123456789012345678901234567890}': 1.2345678901234568e29,
        '{"n":1e-7}': 1e-7,
    }
    null_cases = [
        '{"n":"1.5"}',
        '{"n":1,"n":"1"}',
        '{"n":1,"n":null}',
        '{"n":true}',
        '{"n":[1]}',
    ]
    null_cases += [
        '{"N":1}',
        '{"x":{"n":1}}',
        '{"n":1e999}',
        '{"n":"\\u0031"}',
        '{"n":" 1"}',
    ]
    null_cases += [
        '{"n":1,"n":{"a":1,"a":2}}',
        '{"n":"+1"}',
        '{"n":".5"}',
        '{"n":"-1"}',
    ]
    cases |= dict.fromkeys(null_cases)
    assert_parsed_json(spark, "n", cases)


def test_row_to_json_uses_minimal_escaping(spark):
    cases = {
        None: "{}",
        "": '{"cell":""}',
        '"\\/\b\t\n\f\r\x1f\x7f': '{"cell":"\\"\\\\/\\b\\t\\n\\f\\r\\u001F\x7f"}',
        "\xe9\U0001f36a\u2028": '{"cell":"\xe9\U0001f36a\u2028"}',
    }
    check(spark, lambda col: row_to_json([col]), cases)
    assert [json.loads(text).get("cell") for text in cases.values()] == list(cases)
