"""Parity tests for one vocabulary loaded from tiktoken and JSON files, using synthetic text."""

import random

import pytest

from larder.llm.offset_tokenizers import get_tokenizer_class
from larder.llm.tokenizer_files import read_tokenizer_file, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, random_prose

SPECIAL_TOKENS = ["<|endoftext|>", "<s>", "«end»"]


@pytest.fixture(scope="module")
def readers():
    paths = [
        tokenizer_path(f"byte_bpe_50k.{extension}")
        for extension in ("tiktoken", "json")
    ]
    return [
        get_tokenizer_class(path)(read_tokenizer_file(path), SPECIAL_TOKENS)
        for path in paths
    ]


def test_tokenizers_return_same_ids_and_offsets(readers):
    rng = random.Random(1)
    fragments = [
        *SPECIAL_TOKENS,
        " ",
        "\n",
        "it's",
        "42",
        "\xe9",
        "食",
        "\U0001f600",
        "<",
        "\\",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    for text in [*texts, *filter(None, EDGE_CASE_TEXTS), random_prose(1, 5000)]:
        (ids, spans), (json_ids, json_spans) = (
            tokenizer.encode(text) for tokenizer in readers
        )
        assert (ids.tolist(), spans.tolist()) == (
            json_ids.tolist(),
            json_spans.tolist(),
        )
        assert readers[0].decode(ids) == text


@pytest.mark.parametrize("character", " \na7!")
def test_round_trips_over_a_million_repeated_characters(readers, character):
    text = f"<s>{character * 1_100_000}x"
    ids, spans = readers[0].encode(text)
    assert readers[0].decode(ids) == text and spans[-1, 1] == len(text)
