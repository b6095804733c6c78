"""Tests for the corpus pipeline, using synthetic documents that trigger each filter stage."""

import pytest

import corpus_pipeline
from larder.workspace import written_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_dir,
    random_prose,
    table,
    split_words,
)

BENCHMARK_ITEM = random_prose("item", 30, "aeiklmn")
CLEAN_DOCS = [
    (
        n,
        random_prose(n, 80, ("aeiklmn", "oueklst")[n % 2]),
        ("aa", "oo")[n % 2],
        ("x", "y", None)[n % 3],
    )
    for n in range(60)
]


def test_each_stage_drops_only_its_invalid_rows(spark, tmp_path):
    valid_rows = [
        *CLEAN_DOCS,
        (60, "Home | Shop | Jobs\n" + random_prose(60, 80, "aeiklmn"), None, "x"),
        (61, random_prose(61, 20_000, "oueklst"), "oo", "z"),
        (None, random_prose(62, 80, "oueklst"), "oo", "x"),
    ]
    invalid_rows_by_stage = [
        [
            (100 + n, text, "aa")
            for n, text in enumerate([*EDGE_CASE_TEXTS, "buy now. " * 50])
        ],
        [(200, ". ".join(map(str, range(40))), "aa")],
        [
            CLEAN_DOCS[0],
            (300, CLEAN_DOCS[1][1], "oo"),
            (301, CLEAN_DOCS[2][1] + " Mail.", "aa"),
        ],
        [(400, f"{random_prose(400, 50, 'aeiklmn')} {BENCHMARK_ITEM}", "aa")],
    ]
    input_dir = data_dir(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    docs_df = table(spark, "documents", sum(invalid_rows_by_stage, valid_rows))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for n, (name, stage) in enumerate(filter_stages, 1):
        docs_df = written_table(stage(spark, docs_df, input_dir), name)
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        expected_ids = [
            str(row[0]) for row in sum(invalid_rows_by_stage[n:], valid_rows)
        ]
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            expected_ids
        )

    clean_text = random_prose(60, 80, "aeiklmn")
    assert docs_df.filter("doc_id = 60").first() == (
        60,
        clean_text,
        "aa",
        "x",
        len(clean_text),
    )
    mixed_rows = mix_stage(
        spark, docs_df.filter("source IS DISTINCT FROM 'z'"), input_dir
    ).collect()
    assert {row.copy for row in mixed_rows} == {1, 2}
    assert sum(len(split_words(row.text)) for row in mixed_rows) == pytest.approx(
        1.5 * 62 * 80, abs=120
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, random_prose(1, 50))]], ids=["empty", "unlabelled"]
)
def test_runs_end_to_end_on_minimal_input(spark, tmp_path, rows):
    mixed_df = corpus_pipeline.run(
        spark, data_dir(tmp_path, documents=rows, benchmark=[])
    )
    assert {row.doc_id for row in mixed_df.collect()} == {doc_id for doc_id, _ in rows}
