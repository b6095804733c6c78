"""Tests for licence detection, using notices embedded in synthetic text."""

import random
import re

import pytest

from larder.llm.licence_templates import NOTICES, LicenceTemplate
from larder.llm.licences import document_licences, scan_licences
from tests.llm.support import (
    ascii_lower,
    assert_no_python_udfs,
    data_dir,
    random_prose,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_sorted_tuples

LICENCE_PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def reference_licence_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase in LICENCE_PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({name for _, name in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_scan_matches_reference(spark, tmp_path):
    rng = random.Random(1)
    words = (
        "MIT mit License LICENSE licensed apache General public L\u0130CENSE 2".split()
    )
    separators = [" ", " ", " ", "_", ",\n", "\xa0", ""]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )
        for _ in range(300)
    ]
    rows = with_edge_case_rows(
        [*texts, random_prose(1, 100_000) + " MIT License" * 2000]
    )
    result_df = document_licences(spark, data_dir(tmp_path, documents=rows))
    expected_scans = [(doc_id, *reference_licence_scan(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [(*scan, scan[-1], float(bool(scan[-1]))) for scan in expected_scans],
    )
    assert_no_python_udfs(result_df)


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    (bsd,) = [
        re.sub("[{}]", "", notice.text) for notice in NOTICES if notice.label == "bsd"
    ]
    texts = [
        bsd.replace("use in", "use of it in").replace("permitted", "allowed"),
        bsd.replace("binary", "other"),
        "Redistribution and use in source and binary forms",
        bsd.replace("use in", f"use {random_prose(1, 20)} in"),
        *(
            f"{random_prose(2, 7)} {re.sub('[{}]', '', notice.text).upper()}"
            for notice in NOTICES
        ),
    ]
    edited_row, *rows = sorted(
        scan_licences(table(spark, "documents", enumerate(texts))).collect()
    )
    assert (edited_row.labels, edited_row.words) == (
        ["bsd"],
        "extra",
    ) and 0.8 < edited_row.score < 1
    assert [(row.labels, row.score) for row in rows[:3]] == [([], 0)] * 3
    for notice, row in zip(NOTICES, rows[3:], strict=True):
        assert (7, notice.label, 1) in [
            (match.start, match.label, match.score) for match in row.matches
        ]


def test_template_requires_words():
    with pytest.raises(ValueError, match="need words"):
        LicenceTemplate("none", "text {{ }}")


def test_empty_input(spark):
    assert scan_licences(table(spark, "documents", [])).collect() == []
