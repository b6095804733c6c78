"""Lossless tokenizers that return the code point offsets of each token."""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from larder.llm.tokenizer_files import PRE_TOKEN_PATTERN, parse_ranks

# The regex engine backtracks over whitespace runs and overflows its stack on very long ones.
_BOUNDED_PRE_TOKEN_PATTERN = PRE_TOKEN_PATTERN.replace(
    r"\s+(?!\S)", r"\s{1,4096}(?!\S)"
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class OffsetTokenizer(Protocol):
    """Tokenizer built from a vocabulary file's contents and markers to add as special tokens."""

    special_tokens: list[str]

    def __init__(self, vocabulary: str, markers: Sequence[str]): ...

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the start and end offsets of the code points each overlaps."""

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""


def get_tokenizer_class(path: str) -> type[OffsetTokenizer]:
    """Return the tokenizer class for a vocabulary file, based on its extension."""
    return JsonTokenizer if path.endswith(".json") else ByteLevelBpeTokenizer


class ByteLevelBpeTokenizer:
    """Byte-level BPE tokenizer for a rank file. Offsets are cumulative sums of token lengths."""

    def __init__(self, vocabulary: str, markers: Sequence[str]):
        ranks = parse_ranks(vocabulary)
        special_ids = {
            marker: n for n, marker in enumerate(markers, max(ranks.values()) + 1)
        }
        self.special_tokens = list(special_ids)
        self._encoding = tiktoken.Encoding(
            "ranked",
            pat_str=_BOUNDED_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        pieces = ranks | {marker.encode(): n for marker, n in special_ids.items()}
        ids = np.array(list(pieces.values()))
        self._n_begun, self._n_continued = np.zeros((2, ids.max() + 1), np.int64)
        self._n_begun[ids] = [
            len(piece.translate(None, _CONTINUATION_BYTES)) for piece in pieces
        ]
        self._n_continued[ids] = [piece[0] in _CONTINUATION_BYTES for piece in pieces]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        n_lead_bytes = self._n_begun[ids]
        ends = np.cumsum(n_lead_bytes)
        return ids, np.stack([ends - n_lead_bytes - self._n_continued[ids], ends]).T

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist())


class JsonTokenizer:
    """Wrapper for any lossless tokenizer in ``tokenizers`` JSON format; about six times slower."""

    def __init__(self, vocabulary: str, markers: Sequence[str]):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens(list(markers))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.special_tokens = [str(token) for token in added_tokens if token.special]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), np.array(encoding.offsets).reshape(
            -1, 2
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
