"""Tests for source mixing against a sort-based reference, using synthetic sources."""

import math
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from larder.llm.columns import deterministic_uniform
from larder.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
    source_mix,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    read_stored_rows,
    table,
    split_words,
)
from tests.support import collect_sorted_tuples


def compute_expected_targets(rows):
    sizes = defaultdict(int)
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in weights.keys() - capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def group_by_source(df):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.source].append(row)
    return groups


def assert_near_targets(groups, targets):
    assert groups.keys() == targets.keys()
    for source, docs in groups.items():
        assert {doc.source_size for doc in docs} == {sum(doc.size for doc in docs)}
        assert all(doc.target == pytest.approx(targets[source]) for doc in docs)
        assert all(doc.taken == doc.n_copies * doc.size <= 2 * doc.size for doc in docs)
        abs_error = abs(sum(doc.taken for doc in docs) - targets[source])
        assert abs_error <= max(doc.size for doc in docs) / 2


def test_pareto_sampling_selects_prefix_closest_to_target(spark, either_size):
    rng = random.Random(1)
    sources = ["B", "a", "a", "a", "a", "b", "", "\uffff", "\U0001f600", None, None]
    rows = [
        (n, "w " * rng.randint(1, 99), None, rng.choice(sources)) for n in range(1500)
    ]
    rows += [(None, text, None, "b") for text in [*EDGE_CASE_TEXTS, "w " * 100_000]]
    rows += [(-1, "", None, "wordless")] * 2
    docs_df = table(spark, "documents", rows)
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df))
    assert_no_python_udfs(mixed_df)
    groups = group_by_source(
        mixed_df.withColumn("u", deterministic_uniform(F.lit(0), "doc_id", "text"))
    )
    assert_near_targets(groups, compute_expected_targets(rows))
    assert [doc.n_copies for doc in groups.pop("wordless")] == [0, 0]

    for group in groups.values():
        ranked = [doc for doc in group if doc.size]
        ranked.sort(key=lambda doc: doc.u / (1 - doc.u) / math.log(doc.size + 1))
        n_full_epochs, remainder = divmod(ranked[0].target, ranked[0].source_size)
        abs_errors = [
            abs(n - remainder)
            for n in accumulate((doc.size for doc in ranked), initial=0)
        ]
        n_sampled = abs_errors.index(min(abs_errors))
        expected = [n_full_epochs + (rank < n_sampled) for rank in range(len(ranked))]
        assert [doc.n_copies for doc in ranked] == expected


def test_handles_priorities_duplicate_rows_and_unlisted_sources(spark):
    rows = [(n, "w", None, "listed") for n in [*range(2000), *range(20)]]
    docs_df = table(spark, "documents", [*rows, (-1, "w", None, "unlisted")])
    weights_df = spark.createDataFrame(
        [("listed", 1), ("absent", 5)], "source string, weight int"
    )
    priority = F.get(
        F.array(F.lit(9), F.lit(1), F.lit(None)), (F.col("doc_id") % 3).cast("int")
    )
    mixed_df = mix_sources(docs_df, weights_df, epochs=1.3, priority=priority)
    copies = collect_sorted_tuples(explode_copies(mixed_df), "doc_id", "copy")
    assert len(copies) == pytest.approx(1.3 * 2021, abs=1) and copies[0] == (0, 1)
    upsampled_ids = [doc_id for doc_id, copy in copies if copy == 2]
    n_high, n_low, n_null = (
        sum(n % 3 == tier for n in upsampled_ids) for tier in range(3)
    )
    assert n_high > 2.5 * n_low > 0 == n_null
    assert {upsampled_ids.count(n) for n in range(20)} == {0, 2}


def test_sample_corpus_mix_is_close_to_targets(spark, sample_dir):
    targets = compute_expected_targets(read_stored_rows(sample_dir, "documents"))
    assert_near_targets(group_by_source(source_mix(spark, sample_dir)), targets)


def test_empty_input(spark):
    docs_df = table(spark, "documents", [])
    assert (
        explode_copies(mix_sources(docs_df, assign_cyclic_weights(docs_df))).collect()
        == []
    )
