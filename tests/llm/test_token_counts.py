"""Tests for token counts against per-pre-token segmentation. The small vocabulary is synthetic."""

import random
from functools import cache

import pytest
import regex

from larder.llm.token_counts import (
    PreTokenTrie,
    count_tokens,
    document_token_counts,
    compute_unigram_scores,
)
from larder.llm.tokenizer_files import PRE_TOKEN_PATTERN, tokenizer_path
from tests.llm.support import random_prose, read_stored_rows, table, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_tuples

COUNT_COLUMNS = ["doc_id", "n_pre_tokens", "n_tokens", "log_prob"]


def compute_expected_counts(rows, scores):
    unknown_score = min(scores.values()) - 10
    scores = {bytes([byte]): unknown_score for byte in range(256)} | scores
    costs = {piece: round(-score * 2**16) / 2**16 for piece, score in scores.items()}
    max_piece_len = max(map(len, costs))

    @cache
    def viterbi(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            starts = [
                n
                for n in range(max(0, end - max_piece_len), end)
                if word[n:end] in costs
            ]
            best.append(
                min((best[n][0] + costs[word[n:end]], best[n][1] + 1) for n in starts)
            )
        return best[-1]

    for doc_id, text, *_ in rows:
        segmentations = [
            viterbi(word.encode())
            for word in regex.findall(PRE_TOKEN_PATTERN, text or "")
        ]
        yield doc_id, len(segmentations), sum(n for _, n in segmentations), -float(
            sum(cost for cost, _ in segmentations)
        )


def test_handles_ties_unknown_bytes_and_edge_cases(spark, as_if_large):
    rng = random.Random(1)
    scores = {
        b"a": -1.0,
        b"b": -1.0,
        b"ab": -2.0,
        b"aba": -4.0,
        b"baab": -2.5,
        b" a": -1.5,
    }
    texts = [
        "".join(rng.choices("aaabb \xe9\n", k=rng.randrange(60))) for _ in range(200)
    ]
    rows = with_edge_case_rows([*texts, random_prose(1, 100_000, "ab")])
    counts_df = count_tokens(table(spark, "documents", rows), scores)
    assert_same_rows(
        collect_sorted_tuples(counts_df, *COUNT_COLUMNS),
        compute_expected_counts(rows, scores),
    )


def test_sample_corpus_counts_match_reference(spark, sample_dir):
    scores = compute_unigram_scores(tokenizer_path("byte_bpe_50k.tiktoken"))
    expected = compute_expected_counts(
        read_stored_rows(sample_dir, "documents"), scores
    )
    assert_same_rows(
        collect_sorted_tuples(document_token_counts(spark, sample_dir), *COUNT_COLUMNS),
        expected,
    )


def test_trie_stores_shared_prefix_once():
    trie = PreTokenTrie([b"tea", b"team", b"teas", b"ten"])
    assert (trie.labels, list(trie.depths)) == (b"teamsn", [1, 2, 3, 4, 4, 3])


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_path("any.json")


def test_empty_input(spark):
    assert count_tokens(table(spark, "documents", []), {}).collect() == []
