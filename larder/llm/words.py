"""Vectorised tokenisation and n-gram hashing of text batches, using flat arrays within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName
from larder.llm.columns import null_to_empty

# Approximate amount of text a task processes at a time. A longer text is never split.
SLICE_BYTES = 2 * 1024 * 1024

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Word ``i`` is ``distinct[ids[i]]``, from text ``owner[i]``."""

    distinct: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(texts)), tokens.value_lengths().to_numpy()
        )
        is_word = ids != pc.index(encoded.dictionary, "").as_py()
        return cls(encoded.dictionary, ids[is_word], text_indices[is_word], len(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.ids]

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the word ``weights`` per text, or count the words if no weights are given."""
        return np.bincount(self.owner, weights, self.n_texts).astype(np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within one text."""
        end_text_indices = self.owner[width - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: ColumnOrName
) -> Column:
    """Apply ``func``, which returns one value per text, to bounded slices in an Arrow UDF.

    Null texts are passed as empty strings.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(process_batch, result_type)(null_to_empty(text))


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of whole texts, each of about ``n_bytes``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [0, *(np.flatnonzero(np.diff(end_offsets // n_bytes)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive ``hashes``."""
    n_windows = max(0, len(hashes) - width + 1)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all inputs."""
    for shift, multiplier in _MIX_STEPS:
        values = values ^ (values >> shift)
        values *= multiplier
    return values ^ (values >> 31)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)
