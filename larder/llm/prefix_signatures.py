"""Shingle sets and multi-token prefix filter signatures (based on Wang et al., SIGMOD 2016).

Shingles, called tokens here, are ordered by ascending corpus frequency. Two similar sets must
overlap within a prefix of that order. A rare token is a signature on its own. A frequent token
would generate too many candidate pairs, so the prefix is extended until two similar sets must share
a pair or a triple of frequent tokens, and those combinations are used as signatures.

Texts are shuffled once, into blocks of bounded size. Each block sends its partial token counts to
reducer tasks and receives global counts only for tokens that occur in more than one text.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm.columns import WORD_PATTERN, fingerprint
from larder.llm.words import Words, find_run_starts, iter_text_slices, hash_windows
from larder.operators.summaries import total
from larder.settings import shuffle_partitions

BLOCK_BYTES = 8 * 1024 * 1024
_BYTES_PER_ROW = 256

# Tokens are counted by their first six bytes. A collision inflates both tokens' frequencies equally
# for every set, which changes the token order but not the result.
_COUNTED_BYTES = 6
_UNCOUNTED_BITS = 64 - 8 * _COUNTED_BYTES

_MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "receiver": pa.int64(),
        "tokens": pa.binary(),
        "counts": pa.binary(),
    }
)
_SIGNATURE_SET_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "fingerprint": pa.binary(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "n_unique": pa.int64(),
        "signatures": pa.list_(pa.int64()),
        "reaches": pa.list_(pa.int32()),
        "shingles": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``width``-word shingles are similar if their Jaccard index is ``percent`` or more."""

    width: int = 5
    percent: int = 80
    # Tokens with a document frequency above the first limit are combined in pairs, and above the
    # second in triples. The limits affect performance only, not the result.
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap between a set of ``size`` tokens and any similar set."""
        return -(-self.percent * size // 100)


def build_signature_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one row of signatures for each distinct text that contains a word.

    Each row has a unique ``node`` id, the text's ``fingerprint`` and minimum ``doc_id``, the set
    ``size``, the count ``n_unique`` of tokens found in no other text, and the ``signatures`` with
    their overlap bounds in ``reaches``. A set without signatures is not similar to any other set,
    and its ``shingles`` are null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.filter(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "fingerprint", fingerprint("text")
    )
    (n_bytes,) = texts.agg(total(F.octet_length("text") + _BYTES_PER_ROW)).first()
    n_blocks = max(
        shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / BLOCK_BYTES)
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _deduplicate_texts(pa.Table.from_batches([batch])).to_batches()

    def count_tokens(block: pa.Table) -> pa.Table:
        sets = shingle_sets(
            _deduplicate_texts(block)["text"].combine_chunks(), similarity.width
        )
        return _build_count_messages(
            block["block"][0].as_py(), np.concatenate(sets), n_blocks
        )

    def compute_signatures(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _compute_block_signatures(_deduplicate_texts(block), replies, similarity)

    blocks = (
        texts.mapInArrow(deduplicate_batches, texts.schema)
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.lit(n_blocks)))
        .repartition("block")
        .groupBy("block")
    )
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    partial_counts = blocks.applyInArrow(count_tokens, message_schema)
    replies = partial_counts.groupBy("receiver").applyInArrow(
        _build_reply_messages, message_schema
    )
    cogrouped = blocks.cogroup(replies.groupBy("receiver"))
    return cogrouped.applyInArrow(
        compute_signatures, from_arrow_schema(_SIGNATURE_SET_SCHEMA)
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Texts under ``width`` words yield one."""
    sets = []
    for text_slice in iter_text_slices(texts):
        words = Words.of(pc.ascii_lower(text_slice))
        word_hashes = words.hashes()
        window_hashes = hash_windows(word_hashes, width)
        ends = np.cumsum(words.per_text()).tolist()
        for start, end in zip([0, *ends], ends):
            if end - start >= width:
                shingles = np.sort(window_hashes[start : end - width + 1])
                sets.append(shingles[find_run_starts(shingles)])
            else:
                sets.append(hash_windows(word_hashes[start:end], max(1, end - start)))
    return sets


def compute_prefix_signatures(
    tokens: np.ndarray, frequencies: np.ndarray, similarity: SimilarityConfig
) -> dict[int, int]:
    """Compute a set's prefix signatures. Every similar set shares at least one of them.

    Each signature maps to an overlap upper bound (stored in ``reaches``): the maximum number of
    tokens that this set can share with a set that matches none of its earlier signatures.
    """
    order = np.lexsort((tokens, frequencies))
    tokens, frequencies, size = (
        tokens[order].view(np.int64),
        frequencies[order],
        len(tokens),
    )
    n_unique = int(np.searchsorted(frequencies, 1, "right"))
    shared_tokens = tokens[n_unique:].tolist()
    arities = (
        1 + np.searchsorted(similarity.class_limits, frequencies[n_unique:])
    ).tolist()

    # Both sets of a pair must partition the frequency classes identically. They use the larger
    # set's size, rounded to a power of two, so emit signatures for every size a larger match can have.
    max_match_size = size * 100 // similarity.percent
    overlap_bounds: dict[int, int] = {}
    for bits in range(size.bit_length(), max_match_size.bit_length() + 1):
        n_subclasses = _n_subclasses(1 << (bits - 1), similarity)
        subclass_tokens = defaultdict(list)
        max_overlap = size - n_unique
        min_overlap = similarity.least_overlap(size)
        for token, arity in zip(shared_tokens, arities if n_subclasses else [1] * size):
            if max_overlap < min_overlap:
                break
            seen_tokens = (
                subclass_tokens[arity, token % n_subclasses] if arity > 1 else []
            )
            for other_tokens in combinations(seen_tokens, arity - 1):
                signature = reduce(xor, other_tokens, token)
                overlap_bounds[signature] = max(
                    max_overlap, overlap_bounds.get(signature, 0)
                )
            # Sets with no common signature share fewer than ``arity`` tokens per subclass.
            max_overlap -= len(seen_tokens) >= arity - 1
            seen_tokens.append(token)
    return overlap_bounds


def _n_subclasses(size: int, similarity: SimilarityConfig) -> int:
    """Return the subclass count per frequent class, or 0 if sets are too small to combine tokens.

    Tokens combine only within a subclass, which keeps the signature count proportional to the
    prefix length. Each subclass extends the prefix, which must still fit the smallest similar set.
    """
    max_extension = similarity.least_overlap(similarity.least_overlap(size)) - 1
    extension = sum(range(len(similarity.class_limits) + 1))
    return min(
        size - similarity.least_overlap(size) + 1, max_extension // max(1, extension)
    )


def _deduplicate_texts(table: pa.Table) -> pa.Table:
    """Keep the row with the lowest ``doc_id`` for each ``fingerprint``, sorted by fingerprint."""
    order = pc.sort_indices(
        table, [("fingerprint", "ascending"), ("doc_id", "ascending")]
    )
    fingerprint_ids = (
        table["fingerprint"].take(order).combine_chunks().dictionary_encode().indices
    )
    return table.take(order.take(find_run_starts(fingerprint_ids.to_numpy())))


def _build_count_messages(
    block_id: int, tokens: np.ndarray, n_reducers: int
) -> pa.Table:
    """Count a block's tokens and range-partition the counts into one message per reducer."""
    tokens = np.sort(tokens >> _UNCOUNTED_BITS)
    run_starts = find_run_starts(tokens)
    tokens, counts = tokens[run_starts], np.diff(run_starts, append=len(tokens))
    reducer_ids = tokens // np.uint64(2 ** (8 * _COUNTED_BYTES) // n_reducers + 1)
    return _pack_messages(block_id, reducer_ids.view(np.int64), tokens, counts)


def _build_reply_messages(received: pa.Table) -> pa.Table:
    """Build each block's reply with the global counts of its tokens that occur more than once."""
    tokens, counts = _unpack_messages(received)
    lengths = pc.binary_length(received["tokens"]).to_numpy() // _COUNTED_BYTES
    order = np.argsort(tokens)
    run_starts = find_run_starts(tokens[order])
    sums = np.add.reduceat(counts[order], run_starts, dtype=np.float64)
    totals = np.empty(len(tokens))
    totals[order] = np.repeat(sums, np.diff(run_starts, append=len(tokens)))
    is_shared = totals > 1
    block_ids = np.repeat(received["sender"].to_numpy(), lengths)[is_shared]
    return _pack_messages(
        received["receiver"][0].as_py(), block_ids, tokens[is_shared], totals[is_shared]
    )


def _pack_messages(
    sender: int, receivers: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Serialize tokens and counts into one row for each run of equal ``receivers``."""
    starts = find_run_starts(receivers)
    runs = [slice(*run) for run in zip(starts, [*starts[1:], len(receivers)])]
    packed = tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_COUNTED_BYTES]
    counts = counts.astype("<f4")
    columns = {
        "sender": np.full(len(runs), sender),
        "receiver": receivers[starts],
        "tokens": [packed[run].tobytes() for run in runs],
        "counts": [counts[run].tobytes() for run in runs],
    }
    return pa.table(columns, schema=_MESSAGE_SCHEMA)


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(b"".join(messages["counts"].to_pylist()), "<f4")
    packed = np.frombuffer(b"".join(messages["tokens"].to_pylist()), np.uint8)
    tokens = np.zeros((len(counts), 8), np.uint8)
    tokens[:, :_COUNTED_BYTES] = packed.reshape(-1, _COUNTED_BYTES)
    return tokens.view("<u8").ravel(), counts


def _compute_block_signatures(
    block: pa.Table, replies: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    sets = shingle_sets(block["text"].combine_chunks(), similarity.width)
    shared_tokens, counts = _unpack_messages(replies)
    indices = pc.index_in(
        np.concatenate(sets) >> _UNCOUNTED_BITS, pa.array(shared_tokens)
    )
    all_frequencies = pa.array(counts).take(indices).fill_null(1).to_numpy()
    set_ends = np.cumsum([len(tokens) for tokens in sets])
    rows = block.drop_columns("text").to_pylist()
    for row_index, (row, tokens, frequencies) in enumerate(
        zip(rows, sets, np.split(all_frequencies, set_ends))
    ):
        size = len(tokens)
        n_unique = np.count_nonzero(frequencies == 1)
        row.update(node=row["block"] << 32 | row_index, size=size, n_unique=n_unique)
        if size - n_unique >= similarity.least_overlap(size):
            overlap_bounds = compute_prefix_signatures(tokens, frequencies, similarity)
            row.update(signatures=[*overlap_bounds], reaches=[*overlap_bounds.values()])
            row.update(shingles=tokens.tobytes())
    return pa.Table.from_pylist(rows, _SIGNATURE_SET_SCHEMA)
