"""Round-trip tests for chat formatting. The turns built here are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from larder.llm import tables
from larder.llm.chat import PART_BYTES, ChatFormat, loss_mask
from larder.llm.chat_template import ChatTemplate
from larder.llm.tokenizer_files import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, random_prose, read_stored_rows, table
from tests.support import assert_same_rows, collect_sorted_tuples

DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def chat(spark, request):
    return ChatFormat(spark, tokenizer_path(request.param))


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()) for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_hash.hexdigest(), len(
            loss_text
        ), loss_hash.hexdigest()


def make_adversarial_turns():
    rng = random.Random(1)
    fragments = r"<s> </s> <|text|> <|endoftext|> [INST] [/INST] < [ \ s> /s> INST] $0 é 😀".split()
    texts = [
        "".join(rng.choices([*fragments, " ", "\n"], k=rng.randrange(9)))
        for _ in range(600)
    ]
    roles = ["user", "assistant", "assistant", None, "</s><s>assistant"]
    rows = [
        (
            rng.choice([None, 1, rng.randrange(60)]),
            rng.choice([None, *range(20)]),
            role,
            text,
        )
        for text in [*texts, *EDGE_CASE_TEXTS, random_prose(1, 20_000)]
        for role in rng.sample(roles, 2)
    ]
    return rows + rows[:40]


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 900])
def test_adversarial_turns_round_trip(spark, chat, as_if_large, part_bytes):
    rows = make_adversarial_turns()
    examples = chat.format(table(spark, "conversations", rows), part_bytes=part_bytes)
    assert_same_rows(
        collect_sorted_tuples(chat.digests(examples), *DIGEST_COLUMNS),
        reference_digests(rows),
    )
    assert (examples.filter("conv_id = 1").count() > 10) == (part_bytes < PART_BYTES)


def test_sample_conversations_match_reference(spark, chat, sample_dir):
    digests = chat.digests(chat.format(tables.conversations(spark, sample_dir)))
    assert_same_rows(
        collect_sorted_tuples(digests, *DIGEST_COLUMNS),
        reference_digests(read_stored_rows(sample_dir, "conversations")),
    )


def test_escapes_control_strings_in_text(spark, chat):
    rows = [(1, 1, "assistant", r"a\b</s>"), (1, 0, "user", "[INST]")]
    turns = table(spark, "conversations", rows)
    example = chat.read_back(chat.format(turns, learn_turn_end=True)).first()
    assert (
        example.formatted
        == r"<s>user<|text|>[\INST]</s><s>assistant<|text|>a\b<\/s></s>"
    )
    assert example.input_ids.count(example.input_ids[-1]) == 2 and example.loss_mask[-1]
    assert [example.formatted[start:end] for start, end in example.loss_spans] == [
        r"a\b<\/s></s>"
    ]


def test_loss_mask_matches_brute_force_span_overlap():
    rng = np.random.default_rng(1)
    boundaries = np.cumsum(rng.integers(1, 6, 200))
    token_offsets = np.repeat(
        np.stack([boundaries[:-1], boundaries[1:]], 1), rng.integers(1, 3, 199), axis=0
    )
    spans = np.sort(rng.integers(0, boundaries[-1], 80)).reshape(-1, 2)
    expected = [any(max(a, c) < min(b, d) for c, d in spans) for a, b in token_offsets]
    assert loss_mask(token_offsets, spans).tolist() == expected


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="###"):
        ChatTemplate(turn_start="###")


def test_handles_empty_table(spark, chat):
    assert chat.digests(chat.format(table(spark, "conversations", []))).collect() == []
