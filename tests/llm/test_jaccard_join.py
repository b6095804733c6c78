"""Tests for the Jaccard join against a brute-force all-pairs reference, using synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from larder.llm import jaccard_join as join_module
from larder.llm.jaccard_join import (
    CELL_SHINGLES,
    jaccard_join,
    near_duplicate_components,
)
from larder.llm.prefix_signatures import SimilarityConfig, compute_prefix_signatures
from larder.settings import session_settings
from tests.llm.support import (
    ascii_lower,
    random_words,
    read_stored_rows,
    table,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from tests.test_lost_executors import simulate_executor_loss


def make_shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))


def reference_components(rows, width, percent):
    shingle_sets = [make_shingles(text, width) for _, text, *_ in rows]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(
        sorted(range(len(rows)), key=lambda n: len(shingle_sets[n])), 2
    ):
        passes_size_filter = 100 * len(shingle_sets[a]) >= percent * len(
            shingle_sets[b]
        )
        if (
            passes_size_filter
            and b not in components[a]
            and is_similar(shingle_sets[a], shingle_sets[b], percent)
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def reference_link_counts(rows, width, percent):
    shingle_sets = [make_shingles(text, width) for _, text, *_ in rows]
    n_links = Counter()
    for a, b in combinations(
        sorted(range(len(rows)), key=lambda n: len(shingle_sets[n])), 2
    ):
        if 100 * len(shingle_sets[a]) >= percent * len(shingle_sets[b]) and is_similar(
            shingle_sets[a], shingle_sets[b], percent
        ):
            n_links.update((a, b))
    return [n_links[n] for n in range(len(rows))]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def make_near_threshold_texts(rng):
    """Generate clusters, chains and shared passages with similarities near the threshold."""
    texts = []
    for n_words, n_copies, max_edits in [
        (60, 70, 2),
        (130, 40, 4),
        (9, 6, 1),
        (32, 12, 1),
    ]:
        original = random_words(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, max_edits))
            for _ in range(n_copies)
        ]
    chain = random_words(rng, 200)
    passage = random_words(rng, 50)
    texts += [chain[n : n + 64] for n in range(0, 130, 4)]
    texts += [passage + random_words(rng, rng.randint(3, 12)) for _ in range(60)]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, random_words(random.Random(1), 20_000), n)
        for n in (0, 50)
    ]
    rng.shuffle(texts)
    return [*map(" ".join, texts), "Same  WORDS", "same\nwords", "\xc9 x", "\xe9 x"]


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(percent):
    rng = random.Random(percent)
    config = SimilarityConfig(percent=percent, class_limits=(3, 12))
    token_sets = []
    for size in (1, 3, 7, 15, 31, 62, 130):
        tokens = [rng.getrandbits(64) for _ in range(size + size // 6 + 1)]
        token_sets += [
            set(rng.sample(tokens, rng.randint(size, len(tokens)))) for _ in range(14)
        ]
    frequencies = Counter(token for tokens in token_sets for token in tokens)
    signature_bounds = [
        compute_prefix_signatures(
            np.array(list(tokens), np.uint64),
            np.array([frequencies[token] for token in tokens]),
            config,
        )
        for tokens in token_sets
    ]
    assert any(
        signature % 2**64 not in frequencies
        for bounds in signature_bounds
        for signature in bounds
    )
    for (a, bounds_a), (b, bounds_b) in combinations(
        zip(token_sets, signature_bounds), 2
    ):
        if is_similar(a, b, percent):
            assert max(
                min(bounds_a[signature], bounds_b[signature])
                for signature in bounds_a.keys() & bounds_b
            ) >= len(a & b)


def test_components_with_small_tiles_and_executor_loss(spark, as_if_large, monkeypatch):
    original_written_table = join_module.written_table

    def write_with_executor_loss(rows, purpose):
        materialized = original_written_table(rows, purpose)
        simulate_executor_loss(spark)
        return materialized

    monkeypatch.setattr(join_module, "written_table", write_with_executor_loss)
    rows = with_edge_case_rows(make_near_threshold_texts(random.Random(2)))
    rows.append((0, "the same id with another text"))
    docs = table(spark, "documents", rows)
    with session_settings(spark, {CELL_SHINGLES.key: 8 * 1024}):
        result = jaccard_join(
            docs, SimilarityConfig(width=4, percent=85, class_limits=(4, 30))
        )
    expected = reference_components(rows, 4, 85)
    assert_same_rows(
        collect_sorted_tuples(
            result.label(docs), "doc_id", "n_shingles", "component_id"
        ),
        expected,
    )

    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    deduplicated = result.one_per_component(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_sorted_tuples(deduplicated, "doc_id", "text"), representatives
    )

    shingle_sets = {doc_id: make_shingles(text, 4) for doc_id, text in reversed(rows)}
    for a, b, similarity in result.links.collect():
        assert (
            similarity
            == len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            >= 0.85
        )


def test_every_link_is_counted_once(spark):
    texts = make_near_threshold_texts(random.Random(4))
    rows = with_edge_case_rows(texts + texts[:40] * 2)
    docs = table(spark, "documents", rows)
    with session_settings(spark, {CELL_SHINGLES.key: 16 * 1024}):
        result = jaccard_join(
            docs, SimilarityConfig(4, 85, class_limits=(4, 30)), count_links=True
        )
    expected = [
        (doc_id, n) for (doc_id, _), n in zip(rows, reference_link_counts(rows, 4, 85))
    ]
    assert_same_rows(
        collect_sorted_tuples(result.label(docs), "doc_id", "n_links"), expected
    )


def test_link_count_is_linear_for_large_near_duplicate_cluster(spark):
    rng = random.Random(3)
    original = random_words(rng, 60)
    rows = [
        (n, " ".join(apply_random_edits(rng, original, min(n, 1)))) for n in range(3000)
    ]
    docs = table(spark, "documents", rows)
    with session_settings(spark, {CELL_SHINGLES.key: 50 * 1024}):
        result = jaccard_join(docs)
    assert collect_sorted_tuples(result.texts.select("component_id").distinct()) == [
        (0,)
    ]
    assert result.links.count() < 3 * len(rows)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents")
    components = reference_components(rows, 4, 85)
    n_links = reference_link_counts(rows, 4, 85)
    expected = [(*row, n) for row, n in zip(components, n_links)]
    assert_same_rows(
        collect_sorted_tuples(near_duplicate_components(spark, sample_dir)), expected
    )


def test_handles_empty_table(spark):
    docs = table(spark, "documents", [])
    result = jaccard_join(docs)
    assert (
        result.label(docs).collect() == result.one_per_component(docs).collect() == []
    )
