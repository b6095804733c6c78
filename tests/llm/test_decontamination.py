"""Tests for benchmark decontamination. The questions and documents built here are synthetic."""

import re

from larder.llm.decontamination import benchmark_contamination, flag_contamination
from tests.llm.support import EDGE_CASE_TEXTS, random_prose, read_stored_rows, table
from tests.support import assert_same_rows, collect_sorted_tuples

QUESTION_TEMPLATE = (
    "{0} carries {2} {4} of flour to the mill and gives {3} {4} to {1}. Later {1} returns {3} {4}"
    " to {0}, who began with {2} {4}. How much flour does {0} carry home?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Orla", "Benno", "12", "5", "kg")
NUMERIC_ITEM = "17 + 25 = 42, 18 + 26 = 44, 19 + 27 = 46, 20 + 28 = ?"
SHORT_ITEM = "Why do herons stand still?"
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (2, NUMERIC_ITEM),
    (3, SHORT_ITEM),
    (4, BENCHMARK_ITEM),
    (5, "Yes"),
    (6, None),
    (7, ""),
]


def wrap_in_prose(passage):
    return f"{random_prose(1, 40)} {passage}\n{random_prose(2, 40)}"


def test_flags_copies_and_consistent_variants(spark, either_size):
    inconsistent_variant = (
        "Ada carries 1 g of flour to the mill and gives 2 oz to Bo. Later Cy returns 3 lb to Di,"
        " who began with 4 mg. How much flour does Ed carry home?"
    )
    cases = [
        (wrap_in_prose(BENCHMARK_ITEM), [1], False),
        (wrap_in_prose(BENCHMARK_ITEM.upper()), [1], False),
        (wrap_in_prose(BENCHMARK_ITEM.lower().replace(" ", " \n ")), [1], False),
        (wrap_in_prose(BENCHMARK_ITEM.replace("the mill", "the old mill")), [1], False),
        (random_prose(3, 300_000) + " " + BENCHMARK_ITEM, [1], False),
        (
            wrap_in_prose(
                QUESTION_TEMPLATE.format("Ines", "Tariq", "1,500.5", "nine", "pounds")
            ),
            [1],
            True,
        ),
        (wrap_in_prose(BENCHMARK_ITEM.replace("returns 5", "returns 6")), [1], True),
        (f"{SHORT_ITEM} {wrap_in_prose(NUMERIC_ITEM)}", [2, 3], False),
        (wrap_in_prose(inconsistent_variant), [], False),
        (wrap_in_prose(re.sub(r"\d+", "7", NUMERIC_ITEM)), [], False),
        (
            wrap_in_prose("Yes, she took the flour to the mill and gives it away."),
            [],
            False,
        ),
        *((text, [], False) for text in EDGE_CASE_TEXTS),
    ]
    doc_ids = [*range(len(cases)), 0, None]
    cases += [cases[0], cases[5]]
    docs = table(
        spark,
        "documents",
        [(doc_id, text) for doc_id, (text, _, _) in zip(doc_ids, cases)],
    )
    flagged = flag_contamination(docs, table(spark, "benchmark", BENCHMARK * 2))
    assert_same_rows(
        collect_sorted_tuples(
            flagged,
            "doc_id",
            "contaminated",
            "item_ids",
            "is_reparameterised",
            "fingerprint",
        ),
        [
            (doc_id, bool(item_ids), item_ids, is_variant, "extra")
            for doc_id, (_, item_ids, is_variant) in zip(doc_ids, cases)
        ],
    )


def test_sample_corpus_contamination_is_bounded_by_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text, width):
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[n : n + width]) for n in range(len(words) - width + 1)}

    def find_overlapping_docs(width):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(text, width)
                for _, text in read_stored_rows(sample_dir, "benchmark")
            )
        )
        return {
            row[0]
            for row in read_stored_rows(sample_dir, "documents")
            if extract_ngrams(row[1], width) & benchmark_ngrams
        }

    result = benchmark_contamination(spark, sample_dir).collect()
    assert (
        set()
        < find_overlapping_docs(13)
        <= {row.doc_id for row in result if row.contaminated}
        <= find_overlapping_docs(7)
    )


def test_handles_empty_tables_and_null_item_id(spark):
    docs, empty_docs = (
        table(spark, "documents", rows) for rows in ([(1, BENCHMARK_ITEM)], [])
    )
    null_id_items, empty_items = (
        table(spark, "benchmark", rows) for rows in ([(None, BENCHMARK_ITEM)], [])
    )
    assert collect_sorted_tuples(
        flag_contamination(docs, empty_items), "contaminated"
    ) == [(False,)]
    assert collect_sorted_tuples(
        flag_contamination(docs, null_id_items), "contaminated", "item_ids"
    ) == [(True, [])]
    assert flag_contamination(empty_docs, null_id_items).collect() == []
