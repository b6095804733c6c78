"""Chat formatting with loss masks aligned by character offsets.

Each conversation is rendered in full and tokenized once. The spans of the turns to train on are
then intersected with the token spans by binary search. The template markers are special tokens,
so no token crosses a turn's text boundary and the mask covers exactly the selected texts.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from larder.llm.chat_template import ChatTemplate
from larder.llm.columns import null_to_empty, with_struct_fields
from larder.llm.offset_tokenizers import OffsetTokenizer, get_tokenizer_class
from larder.llm.tokenizer_files import read_tokenizer_file
from larder.llm.words import struct_array
from larder.operators.joins import LookupTable
from larder.operators.slices import SlicedWindow, sum_preceding

# Conversations above this size, enough to fill any context window, are split into parts.
PART_BYTES = 1024 * 1024

_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]
_ENCODED_TYPE = pa.struct(
    {
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DECODED_TYPE = pa.struct(
    {"n_turns": pa.int64(), "transcript": pa.string(), "loss_text": pa.string()}
)


class ChatFormat:
    """A chat template paired with a lossless tokenizer loaded from a rank file or a JSON file."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        template: ChatTemplate = ChatTemplate(),
    ):
        tokenizer_cls = get_tokenizer_class(tokenizer_file)
        vocab = read_tokenizer_file(tokenizer_file)
        special_tokens = tokenizer_cls(vocab, template.markers).special_tokens
        self.template = replace(
            template, reserved=(*template.reserved, *special_tokens)
        )
        broadcast_vocab = spark.sparkContext.broadcast(vocab)
        self._load_tokenizer = lambda: tokenizer_cls(
            broadcast_vocab.value, template.markers
        )

    def format(
        self,
        turns_df: DataFrame,
        loss_roles: Sequence[str] = ("assistant",),
        learn_turn_end: bool = False,
        part_bytes: int = PART_BYTES,
    ) -> DataFrame:
        """Build one training example per ``conv_id`` from rows of ``turn``, ``role`` and ``text``.

        Each example has the ``formatted`` text, its ``input_ids``, the ``loss_spans`` (code point
        offsets of the texts from ``loss_roles``) and a ``loss_mask`` for the tokens in those spans.
        With ``learn_turn_end``, each span includes its end marker so the model learns to stop.

        A conversation larger than ``part_bytes`` is flagged ``is_split`` and split at turn
        boundaries. Concatenating its rows in ``part`` order reproduces the unsplit example.

        Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by
        role and then text, and duplicate rows are kept as repeated turns. Rows with a null
        ``conv_id`` form one conversation. A turn's text is never split or truncated. Other columns
        are ignored regardless of name, and empty input produces no examples.
        """
        template = self.template
        load_tokenizer = self._load_tokenizer
        turns_df = turns_df.select(
            "conv_id",
            F.isnull("turn").alias("is_unnumbered"),
            "turn",
            null_to_empty("role").alias("role"),
            null_to_empty("text").alias("text"),
        )
        parts_df = _split_conversations(
            turns_df, part_bytes, len("".join(template.markers))
        )
        sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
        turn_start = F.lit(template.turn_start)
        text_start = F.lit(template.text_start)
        pieces = F.transform(
            sorted_turns,
            lambda turn: F.struct(
                F.concat(turn_start, template.escape(turn["role"]), text_start).alias(
                    "head"
                ),
                template.escape(turn["text"]).alias("text"),
                turn["role"].isin(list(loss_roles)).alias("has_loss"),
            ),
        )

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = load_tokenizer()
            for batch in batches:
                encoded = [
                    _encode_conversation(
                        tokenizer, len(template.turn_end), learn_turn_end, **row.as_py()
                    )
                    for row in batch
                ]
                yield _to_encoded_structs(*zip(*encoded))

        rendered_turns = F.transform(
            "pieces",
            lambda piece: F.concat(
                piece["head"], piece["text"], F.lit(template.turn_end)
            ),
        )
        encoder_input = F.struct(
            "formatted",
            F.transform("pieces.head", lambda head: F.length(head)).alias(
                "head_lengths"
            ),
            F.transform("pieces.text", lambda text: F.length(text)).alias(
                "text_lengths"
            ),
            F.col("pieces.has_loss").alias("has_loss"),
        )
        conversations_df = (
            parts_df.groupBy("conv_id", "part", "is_split")
            .agg(pieces.alias("pieces"))
            .withColumn("formatted", F.array_join(rendered_turns, ""))
        )
        encoded = F.arrow_udf(encode_batches, from_arrow_type(_ENCODED_TYPE))(
            encoder_input
        )
        return with_struct_fields(conversations_df, encoded).drop("pieces")

    def read_back(self, examples_df: DataFrame) -> DataFrame:
        """Add columns decoded and unescaped using only ``input_ids`` and ``loss_mask``.

        The columns are ``n_turns``; ``transcript``, with a newline after each role and each text;
        and ``loss_text``, all text selected by the mask, concatenated without separators.
        """
        load_tokenizer = self._load_tokenizer
        turn_pattern = self.template.turn_pattern()
        unescape_pattern = self.template.unescaper()

        def decode_example(
            tokenizer: OffsetTokenizer, example: pa.StructScalar
        ) -> dict:
            ids, mask = (
                field.values.to_numpy(zero_copy_only=False)
                for field in example.values()
            )
            mask_runs = np.flatnonzero(
                np.diff(mask, prepend=False, append=False)
            ).reshape(-1, 2)
            loss_texts = (tokenizer.decode(ids[start:end]) for start, end in mask_runs)
            turns = turn_pattern.findall(tokenizer.decode(ids))
            lines = (
                unescape_pattern.sub("", field) for turn in turns for field in turn
            )
            return {
                "n_turns": len(turns),
                "transcript": "".join(f"{line}\n" for line in lines),
                "loss_text": "".join(
                    unescape_pattern.sub("", text) for text in loss_texts
                ),
            }

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = load_tokenizer()
            for batch in batches:
                yield pa.array(
                    [decode_example(tokenizer, row) for row in batch], _DECODED_TYPE
                )

        decode_udf = F.arrow_udf(decode_batches, from_arrow_type(_DECODED_TYPE))
        return with_struct_fields(
            examples_df, decode_udf(F.struct("input_ids", "loss_mask"))
        )

    def digests(self, examples_df: DataFrame) -> DataFrame:
        """Return lengths and SHA-256 digests of the ``read_back`` output for each conversation.

        Use these to audit a formatted dataset against its source without comparing full texts.
        """
        parts_df = self.read_back(examples_df).withColumn(
            "formatted_chars", F.length("formatted").cast("long")
        )
        unsplit_df = parts_df.filter(~F.col("is_split")).select(
            "conv_id",
            "n_turns",
            F.sha2("transcript", 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            "formatted_chars",
        )
        schema = to_arrow_schema(unsplit_df.schema)
        sorted_df = (
            parts_df.filter("is_split")
            .select(
                "conv_id",
                "part",
                "n_turns",
                "transcript",
                "loss_text",
                "formatted_chars",
            )
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
        )
        split_df = sorted_df.mapInArrow(
            lambda batches: _digest_parts(batches, schema), unsplit_df.schema
        )
        return unsplit_df.unionByName(split_df)


def loss_mask(token_spans: np.ndarray, loss_spans: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that overlap a loss span. Both inputs are sorted (start, end) rows."""
    loss_spans = loss_spans[loss_spans[:, 0] < loss_spans[:, 1]]
    starts = np.searchsorted(token_spans[:, 1], loss_spans[:, 0], "right")
    ends = np.searchsorted(token_spans[:, 0], loss_spans[:, 1], "left")
    mask = np.zeros(len(token_spans), bool)
    for start, end in zip(starts, ends):
        mask[start:end] = True
    return mask


def _encode_conversation(
    tokenizer: OffsetTokenizer,
    end_marker_length: int,
    learn_turn_end: bool,
    formatted: str,
    head_lengths: list[int],
    text_lengths: list[int],
    has_loss: list[bool],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the loss spans, token IDs and loss mask for one conversation."""
    turn_ends = np.cumsum(np.add(head_lengths, text_lengths) + end_marker_length)
    text_ends = turn_ends - end_marker_length
    spans = np.stack(
        [text_ends - text_lengths, turn_ends if learn_turn_end else text_ends], 1
    )
    ids, token_spans = tokenizer.encode(formatted)
    return spans[has_loss], ids, loss_mask(token_spans, spans[has_loss])


def _to_encoded_structs(
    spans: Sequence[np.ndarray], ids: Sequence[np.ndarray], masks: Sequence[np.ndarray]
) -> pa.StructArray:
    """Convert a batch of ``_encode_conversation`` results to an ``_ENCODED_TYPE`` array."""

    def to_list_array(
        rows: Sequence[np.ndarray], values: np.ndarray | pa.Array
    ) -> pa.ListArray:
        offsets = np.cumulative_sum([len(row) for row in rows], include_initial=True)
        return pa.ListArray.from_arrays(offsets, values)

    starts, ends = np.concatenate(spans).T
    return struct_array(
        loss_spans=to_list_array(spans, struct_array(start=starts, end=ends)),
        input_ids=to_list_array(ids, np.concatenate(ids)),
        loss_mask=to_list_array(masks, np.concatenate(masks)),
    )


def _split_conversations(
    turns_df: DataFrame, part_bytes: int, marker_bytes: int
) -> DataFrame:
    """Add ``part`` and ``is_split`` without sorting an oversized conversation in a single task."""
    n_bytes = F.octet_length("role") + F.octet_length("text") + marker_bytes
    sizes_df = turns_df.groupBy("conv_id").agg(
        F.sum(n_bytes).alias("n_bytes"), F.count("*").alias("n_rows")
    )
    oversized = LookupTable(
        sizes_df.filter(F.col("n_bytes") > part_bytes),
        ["conv_id"],
        "n_rows",
        n_long=F.count("*"),
    )
    unsplit_columns = {"part": F.lit(0).cast("long"), "is_split": F.lit(False)}
    if not oversized.measures["n_long"]:
        return turns_df.withColumns(unsplit_columns)
    window = SlicedWindow(["conv_id"], [*_TURN_ORDER, "origin"])
    # Duplicate rows are interchangeable, so salt them with their partition ID to avoid skew.
    salted_df = oversized.join_to(turns_df, "semi").withColumn(
        "origin", F.spark_partition_id()
    )
    offsets_df = window.with_columns(
        window.cut(salted_df), n_before=sum_preceding(n_bytes)
    )
    split_df = offsets_df.select(
        *turns_df.columns,
        F.floor(F.col("n_before") / part_bytes).alias("part"),
        F.lit(True).alias("is_split"),
    )
    return (
        oversized.join_to(turns_df, "anti")
        .withColumns(unsplit_columns)
        .unionByName(split_df)
    )


def _digest_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Compute each conversation's digests incrementally from its sorted parts."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in conv_parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            row["n_turns"] += part["n_turns"]
            row["loss_chars"] += len(part["loss_text"])
            row["formatted_chars"] += part["formatted_chars"]
        row.update(
            turns_sha256=turns_hash.hexdigest(), loss_sha256=loss_hash.hexdigest()
        )
        yield pa.RecordBatch.from_pylist([row], schema)
