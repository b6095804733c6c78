"""Tests for language identification on the sample corpus and on synthetic languages."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.char_ngrams import N_FEATURES, count_ngrams, tf_idf
from larder.llm.ftrl import Ftrl, fit_temperature, log_softmax
from larder.llm.language_id import (
    TrainingConfig,
    identify_languages,
    language_predictions,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_dir,
    random_prose,
    read_stored_rows,
    table,
)
from tests.support import collect_sorted_tuples

LETTERS = {"aa": "aeiklmn", "oo": "oueklst", "ru": "абвгдео"}
LABELLED_DOCS = [
    (3 * n + lang_index, random_prose(n, 30, letters), lang)
    for n in range(40)
    for lang_index, (lang, letters) in enumerate(LETTERS.items())
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    true_langs = {
        doc_id: lang
        for doc_id, _, lang, *_ in read_stored_rows(sample_dir, "documents")
    }
    rows = language_predictions(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: is_held_out(n) for n in true_langs
    }
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out])
    assert accuracy > 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "leaked" if is_held_out(n) else lang)
        for n, text, lang in LABELLED_DOCS
    ]
    predictions_df = language_predictions(spark, data_dir(tmp_path, documents=rows))
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == [
        (n, lang) for n, _, lang in LABELLED_DOCS
    ]


def test_handles_edge_cases_and_scores_long_text_in_full(spark):
    mostly_ru_text = random_prose(1, 2000, LETTERS["aa"]) + random_prose(
        2, 200_000, LETTERS["ru"]
    )
    edge_case_rows = [
        (None, text, lang) for text in EDGE_CASE_TEXTS for lang in (None, "aa")
    ]
    docs_df = table(
        spark,
        "documents",
        [*LABELLED_DOCS, *LABELLED_DOCS[:5], *edge_case_rows, (-1, mostly_ru_text)],
    )
    model = train_language_model(docs_df, TrainingConfig(max_examples=90))
    rows = identify_languages(docs_df, model).collect()
    assert model.languages == tuple(LETTERS) and len(rows) == docs_df.count()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
        assert row.doc_id is None or row.lang_pred == (row.lang or "ru")

    retrained_model = train_language_model(
        docs_df.repartition(5), TrainingConfig(max_examples=90)
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_max_entries_limits_training_sample_without_changing_idf(spark):
    entry_counts = []

    class SpyFtrl(Ftrl):
        def fit(self, examples, *args):
            entry_counts.append(len(examples.features))
            return super().fit(examples, *args)

    docs_df = table(spark, "documents", LABELLED_DOCS)
    full_model = train_language_model(docs_df, TrainingConfig(optimiser=SpyFtrl()))
    capped_model = train_language_model(
        docs_df, TrainingConfig(max_entries=9000, optimiser=SpyFtrl())
    )
    assert entry_counts[1] < 9000 < entry_counts[0]
    assert np.array_equal(capped_model.idf, full_model.idf)
    predictions = collect_sorted_tuples(
        identify_languages(docs_df, capped_model), "doc_id", "lang_pred"
    )
    assert predictions == [(n, lang) for n, _, lang in LABELLED_DOCS]


@pytest.mark.parametrize("rows", [[], [(1, "No language is given.")]])
def test_predicts_undetermined_without_training_labels(spark, rows):
    docs_df = table(spark, "documents", rows)
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [
        ("und", 0.0)
    ] * len(rows)


@pytest.mark.parametrize("stretch", [3, 100])
def test_ngram_counts_match_reference(monkeypatch, stretch):
    monkeypatch.setattr("larder.llm.char_ngrams._STRETCH_CHARS", stretch)
    counts = count_ngrams(pa.array(["Abab, 12  \xe9!", "b"]))
    for row_index, text in enumerate([" abab \xe9 ", " b "]):
        expected = Counter(
            text[n : n + k] for k in (1, 2, 3) for n in range(len(text) - k + 1)
        )
        assert sorted(counts.take(np.array([row_index])).values) == sorted(
            expected.values()
        )


def test_l1_penalty_produces_sparse_weights():
    examples = tf_idf(
        pa.array([text for _, text, _ in LABELLED_DOCS]),
        np.ones(N_FEATURES, np.float32),
    )
    row_indices = np.arange(len(LABELLED_DOCS))
    classes = row_indices % 3
    dense, sparse = (
        Ftrl(l1=l1).fit(examples, classes, 3, row_indices) for l1 in (0, 1)
    )
    assert np.count_nonzero(sparse) < np.count_nonzero(dense) / 4
    assert np.array_equal(examples.times(sparse).argmax(axis=1), classes)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5000, 3))
    classes = rng.multinomial(1, np.exp(log_softmax(logits))).argmax(axis=1)
    assert fit_temperature(4 * logits, classes) == pytest.approx(4, rel=0.1)
