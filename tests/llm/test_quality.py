"""Tests for quality rules on synthetic prose and low-quality text."""

import random
from collections import Counter

from larder.llm.quality import LINE_RULES, apply_quality_rules, quality_verdicts
from tests.llm.support import (
    random_prose,
    read_stored_rows,
    table,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_tuples

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference(spark, as_if_large):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "\n", "\r\n", "#<", "\xe9\xa0", "\U0001f600 ", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    rows = with_edge_case_rows(
        [*texts, "one two three", "four five one two three four five"]
    )
    rows.append((-1, random_prose(1, 400_000) + "\n" + random_prose(1, 20)))
    result_df = apply_quality_rules(table(spark, "documents", rows))
    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_tuples(result_df, "doc_id", *METRIC_COLUMNS), expected
    )


def test_removes_failing_lines_and_rejects_docs_that_lose_too_much_text(spark):
    body = f"{random_prose(2, 80)}\n\n{random_prose(3, 80)} write to nobody@example.com"
    menu = "Start | Shop | Jobs | Help"
    cases = [
        (body, body, True, (0, 0, 0)),
        (f"{menu}\n{body}\n Read more...", body, True, (2, 0, 0)),
        (f"{body}\nAll Rights Reserved.", body, True, (0, 1, 0)),
        (
            f"cheap fast best\n{body}\nBUY!! NOW!! TODAY!!\nwin*** big###.",
            body,
            True,
            (0, 0, 3),
        ),
        (f"{random_prose(4, 60)} Read the privacy policy.", None, True, (0, 0, 0)),
        (
            "\n".join([random_prose(5, 12), random_prose(6, 30).replace(".", "")]),
            random_prose(5, 12),
            False,
            (0, 0, 1),
        ),
        ("Too short to keep.", None, False, (0, 0, 0)),
        (None, "", False, (0, 0, 0)),
    ]
    docs_df = table(spark, "documents", [(n, case[0]) for n, case in enumerate(cases)])
    rows = sorted(apply_quality_rules(docs_df).collect())
    for row, (text, clean_text, is_kept, failed_line_counts) in zip(
        rows, cases, strict=True
    ):
        assert (row.clean_text, row.kept) == (
            text if clean_text is None else clean_text,
            is_kept,
        )
        assert (
            tuple(row[f"n_{rule}_lines"] for rule in LINE_RULES) == failed_line_counts
        )
        assert (row.text, row.lines, row["a.b"]) == (text, "extra", "extra")


def test_verdicts_agree_with_quality_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    labelled_rows = [
        (rows_by_id[doc_id], quality)
        for doc_id, quality, _ in read_stored_rows(sample_dir, "labels")
    ]
    low_quality_kept = [row.kept for row, quality in labelled_rows if not quality]
    high_quality_kept = [
        row.kept for row, quality in labelled_rows if quality and not row.base_failed
    ]
    assert sum(low_quality_kept) <= 0.02 * len(low_quality_kept) and sum(
        high_quality_kept
    ) >= 0.99 * len(high_quality_kept)


def test_empty_input(spark):
    assert apply_quality_rules(table(spark, "documents", [])).collect() == []
