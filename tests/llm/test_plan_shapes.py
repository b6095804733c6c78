"""Tests for the query plan properties that the corpus operators rely on to scale."""

import numpy as np
import pytest

from larder.llm import tables
from larder.llm.language_id import LanguageModel, identify_languages
from larder.llm.licences import scan_licences
from larder.llm.main_text import extract_main_text
from larder.llm.quality import apply_quality_rules
from larder.llm.token_counts import count_tokens
from tests.support import get_query_plan
from tests.test_plan_shapes import count_nodes

EMPTY_MODEL = LanguageModel((), np.zeros(0), np.zeros(0))


@pytest.mark.parametrize(
    "operator, condition, n_python_calls",
    [
        (apply_quality_rules, "kept", 1),
        (scan_licences, "score = 0", 0),
        (
            lambda df: identify_languages(df, EMPTY_MODEL),
            "score > 0.5 AND lang_pred = 'en'",
            1,
        ),
        (lambda df: count_tokens(df, {}), "n_tokens > n_pre_tokens", 1),
        (
            lambda df: extract_main_text(df.withColumnRenamed("text", "html")),
            "n_chars > 0",
            1,
        ),
    ],
    ids=["quality", "licences", "languages", "tokens", "main_text"],
)
def test_filter_on_output_uses_one_column_pruned_scan_and_no_shuffle(
    spark, sample_dir, capsys, operator, condition, n_python_calls
):
    filtered_df = (
        operator(tables.documents(spark, sample_dir)).filter(condition).select("doc_id")
    )
    plan = get_query_plan(filtered_df, capsys)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    node_counts = [
        count_nodes(plan, name)
        for name in ("Scan parquet", "Exchange", "ArrowEvalPython")
    ]
    assert node_counts == [1, 0, n_python_calls]
