"""Count tokens under a unigram model, using Viterbi segmentation over a trie.

A unigram tokenizer segments a pre-token into the vocabulary pieces that maximize the product of
their probabilities. The best segmentation of a prefix does not depend on what follows it, so a
batch's distinct pre-tokens are stored in a trie and each shared prefix is scored once. No shuffle
is needed.
"""

import math
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import tables
from larder.llm.columns import null_to_empty, with_struct_fields
from larder.llm.tokenizer_files import (
    PRE_TOKEN_PATTERN,
    parse_ranks,
    read_tokenizer_file,
    tokenizer_path,
)
from larder.llm.words import iter_text_slices, struct_array

# Approximate amount of text whose pre-tokens go into one trie.
TRIE_BYTES = 16 * 1024 * 1024

# A cost is a packed integer: the negative log probability in these units in the high bits, and the
# piece count in the low bits. Sums are exact, and ties go to the segmentation with fewer pieces.
_UNITS_PER_NAT = 1 << 16
_COUNT_BITS = 32
# Sentinel key under which a vocabulary trie node stores the cost of the piece that ends there.
_PIECE_KEY = -1


def compute_unigram_scores(rank_file: str) -> dict[bytes, float]:
    """Compute a log probability for each piece in a file of base64 pieces and their ranks.

    Probabilities are derived from the ranks using Zipf's law, so no training is needed.
    """
    ranks = parse_ranks(read_tokenizer_file(rank_file))
    log_total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - log_total for piece, rank in ranks.items()}


def count_tokens(
    docs: DataFrame,
    scores: Mapping[bytes, float],
    pre_token_pattern: str = PRE_TOKEN_PATTERN,
) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_prob`` for the best segmentation of ``text``.

    ``scores`` maps each piece to its log probability. An out-of-vocabulary byte counts as one token
    with a lower probability than any other. Ties go to the segmentation with the fewest tokens.
    Null or empty texts give zeros, and texts and pre-tokens are never truncated.
    Duplicate rows are preserved, and input columns named like the added columns are overwritten.
    Empty input gives empty output.
    """
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(scores))

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_trie = _build_piece_trie(broadcast_scores.value)
        for texts in batches:
            chunks = iter_text_slices(texts, TRIE_BYTES)
            yield pa.concat_arrays(
                [_count(chunk, pre_token_pattern, piece_trie) for chunk in chunks]
            )

    count_udf = F.arrow_udf(
        count_batch_tokens, "n_pre_tokens long, n_tokens long, log_prob double"
    )
    return with_struct_fields(docs, count_udf(null_to_empty("text")))


class PreTokenTrie:
    """A trie of distinct byte strings, stored as its nodes in depth-first order."""

    def __init__(self, sorted_pre_tokens: Iterable[bytes]):
        self.labels = bytearray()
        self.depths = array("i")
        self.is_terminal = bytearray()
        # Depths at which the trie branches.
        self.forks = set()
        previous = b""
        for pre_token in sorted_pre_tokens:
            prefix_len = len(os.path.commonprefix([previous, pre_token]))
            self.forks.add(prefix_len)
            self.labels += pre_token[prefix_len:]
            self.depths.extend(range(prefix_len + 1, len(pre_token) + 1))
            self.is_terminal += bytes(len(pre_token) - prefix_len - 1) + b"\1"
            previous = pre_token

    def terminal_costs(self, piece_trie: dict) -> Iterator[int]:
        """Yield the minimum segmentation cost of each pre-token, visiting every node once.

        A node's state lists the piece matches in progress, each as its node in ``piece_trie``
        and the minimum cost of the prefix before it.
        """
        state = [(piece_trie, 0)]
        state_at_branch, prev_depth = {0: state}, 0
        for label, depth, is_terminal in zip(
            self.labels, self.depths, self.is_terminal
        ):
            parent_state = state if depth > prev_depth else state_at_branch[depth - 1]
            state, best_cost = [], math.inf
            for node, prefix_cost in parent_state:
                if child := node.get(label):
                    state.append((child, prefix_cost))
                    if (
                        _PIECE_KEY in child
                        and prefix_cost + child[_PIECE_KEY] < best_cost
                    ):
                        best_cost = prefix_cost + child[_PIECE_KEY]
            state.append((piece_trie, best_cost))
            if depth in self.forks:
                state_at_branch[depth] = state
            if is_terminal:
                yield best_cost
            prev_depth = depth


def _build_piece_trie(scores: Mapping[bytes, float]) -> dict:
    unknown_score = min(scores.values(), default=0.0) - 10
    root: dict = {}
    for piece, score in (
        {bytes([byte]): unknown_score for byte in range(256)} | scores
    ).items():
        node = root
        for byte in piece:
            node = node.setdefault(byte, {})
        node[_PIECE_KEY] = (round(-score * _UNITS_PER_NAT) << _COUNT_BITS) + 1
    return root


def _count(texts: pa.Array, pre_token_pattern: str, piece_trie: dict) -> pa.StructArray:
    pattern = regex.compile(pre_token_pattern)
    pre_token_to_id: dict[str, int] = defaultdict(count().__next__)
    pre_token_ids, ends = array("i"), [0]
    for text in texts:
        pre_token_ids.extend(
            map(pre_token_to_id.__getitem__, pattern.findall(text.as_py()))
        )
        ends.append(len(pre_token_ids))

    # Strings sort by code point, which is also the order of their UTF-8 bytes.
    sorted_pre_tokens = sorted(filter(None, pre_token_to_id))
    costs = PreTokenTrie(map(str.encode, sorted_pre_tokens)).terminal_costs(piece_trie)
    neg_log_probs, n_tokens = np.zeros((2, len(pre_token_to_id)), np.int64)
    for pre_token_id, cost in zip(map(pre_token_to_id.get, sorted_pre_tokens), costs):
        neg_log_probs[pre_token_id], n_tokens[pre_token_id] = divmod(
            cost, 1 << _COUNT_BITS
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(
            values[np.asarray(pre_token_ids)], include_initial=True
        )
        return np.diff(prefix_sums[ends])

    return struct_array(
        n_pre_tokens=np.diff(ends),
        n_tokens=sum_per_text(n_tokens),
        log_prob=sum_per_text(-neg_log_probs) / _UNITS_PER_NAT,
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``source`` and its token count under a byte-level vocabulary."""
    docs = tables.documents(spark, data_dir).select("doc_id", "source", "text")
    return count_tokens(
        docs, compute_unigram_scores(tokenizer_path("byte_bpe_50k.tiktoken"))
    ).drop("text")
