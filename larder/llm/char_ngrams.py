"""Encode texts as sparse vectors of hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.words import SLICE_BYTES, find_run_starts, iter_text_slices

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3

# Very long texts are processed in chunks of this length to bound memory usage.
_STRETCH_CHARS = 2 * SLICE_BYTES

# Knuth's multiplicative hashing constant.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format.

    Row ``i`` spans ``offsets[i]:offsets[i + 1]`` in ``features`` (column indices) and ``values``.
    """

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the given per-entry values by row."""
        sums = np.zeros(len(self))
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each row of ``weights``."""
        return np.stack(
            [self.row_sums(row[self.features] * self.values) for row in weights], 1
        )

    def take(self, row_ids: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[row_ids]
        offsets = np.cumulative_sum(lengths, include_initial=True)
        indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_ids] - offsets[:-1], lengths
        )
        return SparseRows(offsets, self.features[indices], self.values[indices])


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams per text, over lowercased letters and word boundaries."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r" *[^\pL\pM ][^\pL\pM]*|  +", " "
    )
    padded = [f" {text} " for text in pc.ascii_trim_whitespace(cleaned).to_pylist()]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    # Keys pack the text index into the high bits and the feature into the low bits.
    # 32-bit keys sort twice as fast as 64-bit keys.
    key_type = np.uint32 if len(texts) < 1 << (32 - FEATURE_BITS) else np.uint64
    base_keys = np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    row_keys = np.repeat(base_keys[:-1], [len(text) for text in padded])

    keys, counts = _count_keys(chars, row_keys)
    for start in range(_STRETCH_CHARS, len(chars), _STRETCH_CHARS):
        chunk_keys, chunk_counts = _count_keys(chars[start:], row_keys[start:])
        keys, inverse_indices = np.unique(
            np.concatenate([keys, chunk_keys]), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.concatenate([counts, chunk_counts]))
    features = (keys & (N_FEATURES - 1)).astype(np.int32)
    return SparseRows(
        np.searchsorted(keys, base_keys), features, counts.astype(np.float32)
    )


def _count_keys(
    chars: np.ndarray, row_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and counts of the n-grams that start in the first chunk."""
    chars, row_keys = (
        array[: _STRETCH_CHARS + MAX_NGRAM_LENGTH] for array in (chars, row_keys)
    )
    keys = []
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ chars[offset:]) * _HASH_MULTIPLIER
        end_row_keys = row_keys[offset:][:_STRETCH_CHARS]
        features = hashes[:_STRETCH_CHARS] >> (32 - FEATURE_BITS)
        keys.append(
            (end_row_keys | features)[end_row_keys == row_keys[: len(end_row_keys)]]
        )
    keys = np.concatenate(keys)
    keys.sort()
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def max_vector_entries(text_col: str) -> Column:
    """Return an upper bound on the non-zero entries in a text's vector, based on text length."""
    return MAX_NGRAM_LENGTH * F.least(
        F.length(text_col) + 2, F.lit(N_FEATURES // MAX_NGRAM_LENGTH + 1)
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency (1 + log count)."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(counts.row_sums(values * values)).astype(np.float32)
    return SparseRows(counts.offsets, counts.features, values / counts.per_entry(norms))


def compute_idf(docs: DataFrame, n_docs: int) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency over the ``text`` column."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                doc_freqs += np.bincount(
                    count_ngrams(texts).features, minlength=N_FEATURES
                )
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "n_texts": doc_freqs[features]})

    partial_counts_df = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, n_texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(N_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)
