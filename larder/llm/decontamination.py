"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Both sides are converted to ``templates``, whose word windows are joined by hash. A run of windows
matching at the same offset counts only if it fills the item's slots consistently: where the item
repeats a value, the text must repeat its substitute. A Bloom filter drops most corpus windows
before the join, so the shuffle scales with the amount of contamination rather than corpus size.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import tables
from larder.llm.bloom import BloomFilter
from larder.llm.columns import fingerprint, restore_input_columns, stash_input_columns
from larder.llm.templates import Templates, build_benchmark_lexicon
from larder.llm.words import list_array, struct_array, apply_text_udf
from larder.operators.joins import LookupTable
from larder.workspace import written_table

_WINDOWS_TYPE = (
    "array<struct<key long, start int, width int, n_words int, slots array<long>>>"
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Word overlap required for a text to match a benchmark item."""

    window: int = 8
    # Matching windows must cover either this many of the item's words or this fraction of them.
    enough_words: int = 13
    enough_share: float = 0.5
    # Items shorter than a window must match in full. Items shorter than this are too generic to use.
    min_item_words: int = 5


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return one row per distinct text ``fingerprint`` and matching ``item_id``.

    ``n_matched_words`` counts the item words covered, and ``is_reparameterised`` is true if any
    slot value differs. Items are deduplicated by text, keeping the lowest ID.
    """
    items_df = benchmark_df.groupBy("text").agg(F.min("item_id").alias("item_id"))
    lexicon = build_benchmark_lexicon(items_df)
    index = LookupTable(
        _build_item_windows(items_df, lexicon, thresholds),
        ["key"],
        widths=F.collect_set("item.width"),
    )
    widths = sorted({thresholds.window, *index.measures["widths"]})
    candidates_df = _find_candidate_windows(
        docs_df, lexicon, BloomFilter.of(index.table, "key"), widths
    )
    runs_df = _find_consistent_runs(
        index.expand(written_table(candidates_df, "suspect-windows"))
    )
    matches_df = runs_df.groupBy("fingerprint", "item_id", "item_text", "n_words").agg(
        F.size(_collect_distinct_elements("covered"))
        .cast("long")
        .alias("n_matched_words"),
        F.bool_or("is_reparameterised").alias("is_reparameterised"),
    )
    min_words = F.least(
        F.lit(thresholds.enough_words), thresholds.enough_share * F.col("n_words")
    )
    return matches_df.filter(F.col("n_matched_words") >= min_words).drop(
        "item_text", "n_words"
    )


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Add ``contaminated``, matched ``item_ids``, ``n_matched_words`` and ``is_reparameterised``.

    ``n_matched_words`` is the maximum over the matched items. Matching ignores case, punctuation
    and whitespace. Null or empty texts are never flagged, and null or empty items match nothing.
    Rows are keyed by text, so duplicate texts get the same result, and long texts are scanned in
    full. Input columns with the same names as the added ones are replaced. Empty input produces
    empty output, and an empty benchmark flags nothing.
    """
    matches_df = (
        find_benchmark_matches(docs_df, benchmark_df, thresholds)
        .groupBy("fingerprint")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("n_matched_words").alias("n_matched_words"),
            F.bool_or("is_reparameterised").alias("is_reparameterised"),
        )
    )
    stashed_df = stash_input_columns(docs_df, fingerprint("text").alias("fingerprint"))
    return restore_input_columns(
        LookupTable(matches_df, ["fingerprint"]).join_to(stashed_df, "left"),
        F.isnotnull("item_ids").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("n_matched_words").alias("n_matched_words"),
        F.coalesce("is_reparameterised", F.lit(False)).alias("is_reparameterised"),
    )


def _build_item_windows(
    items_df: DataFrame, lexicon: BloomFilter, thresholds: OverlapThresholds
) -> DataFrame:
    def extract_windows(texts: pa.Array) -> pa.Array:
        templates = Templates.of(texts, lexicon)
        item_widths = np.minimum(templates.words.per_text(), thresholds.window)[
            templates.words.owner
        ]
        selected_windows = []
        for width in range(
            min(thresholds.min_item_words, thresholds.window), thresholds.window + 1
        ):
            starts, keys = templates.windows(width)
            matches_width = item_widths[starts] == width
            selected_windows.append((width, starts[matches_width], keys[matches_width]))
        return _to_window_lists(templates, selected_windows)

    window = F.explode(apply_text_udf(extract_windows, _WINDOWS_TYPE, "text")).alias(
        "item"
    )
    windows_df = items_df.select(
        "item_id", fingerprint("text").alias("item_text"), window
    )
    return windows_df.withColumn("key", F.col("item.key"))


def _find_candidate_windows(
    docs_df: DataFrame, lexicon: BloomFilter, item_keys: BloomFilter, widths: list[int]
) -> DataFrame:
    """Return the windows that may match a benchmark item, once per distinct text."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        templates = Templates.of(texts, lexicon)
        selected_windows = []
        for width in widths:
            starts, keys = templates.windows(width)
            is_candidate = item_keys.may_hold(keys)
            selected_windows.append((width, starts[is_candidate], keys[is_candidate]))
        return _to_window_lists(templates, selected_windows)

    windows_df = docs_df.select(
        fingerprint("text").alias("fingerprint"),
        apply_text_udf(extract_windows, _WINDOWS_TYPE, "text").alias("windows"),
    )
    # With a non-outer generator, Spark would evaluate the UDF again to filter out empty arrays.
    return (
        windows_df.select("fingerprint", F.inline_outer("windows"))
        .dropna(subset="key")
        .distinct()
    )


def _to_window_lists(
    templates: Templates, selected_windows: Iterable[tuple[int, np.ndarray, np.ndarray]]
) -> pa.ListArray:
    """Group ``selected_windows`` into one ``_WINDOWS_TYPE`` list per text."""
    words = templates.words
    word_counts = words.per_text()
    text_offsets = np.cumsum(word_counts) - word_counts
    text_index_chunks, windows = [], []
    for width, starts, keys in selected_windows:
        text_index_chunks.append(words.owner[starts])
        windows.append(
            struct_array(
                key=keys.view(np.int64),
                start=(starts - text_offsets[text_index_chunks[-1]]).astype(np.int32),
                width=np.full(len(starts), width, np.int32),
                n_words=word_counts[text_index_chunks[-1]].astype(np.int32),
                slots=templates.slot_values(starts, width),
            )
        )
    text_indices = np.concatenate(text_index_chunks)
    order = np.argsort(text_indices, kind="stable")
    return list_array(
        pa.concat_arrays(windows).take(order), text_indices[order], words.n_texts
    )


def _find_consistent_runs(joined_df: DataFrame) -> DataFrame:
    """Return the item words ``covered`` by windows that share an offset and pass the slot check.

    A run contains each item window at most once, so its arrays are bounded by the item's length.
    """
    slot_pair_hashes = F.zip_with(
        "item.slots", "slots", lambda old, new: F.xxhash64(old, new)
    )
    unchanged_slots = F.zip_with(
        "item.slots", "slots", lambda old, new: F.when(old == new, old)
    )
    shift = (F.col("start") - F.col("item.start")).alias("shift")
    item_cols = ["item_id", "item_text", "item.n_words", "item.width"]
    runs_df = joined_df.groupBy("fingerprint", *item_cols, shift).agg(
        F.collect_set("item.start").alias("starts"),
        F.size(_collect_distinct_elements(F.col("item.slots"))).alias("n_values"),
        F.size(_collect_distinct_elements(slot_pair_hashes)).alias("n_fillings"),
        F.size(_collect_distinct_elements(F.array_compact(unchanged_slots))).alias(
            "n_kept"
        ),
    )
    is_consistent = F.col("n_fillings") == F.col("n_values")
    # A copy with a typo in one slot fails the consistency check but should still match.
    is_mostly_verbatim = 2 * F.col("n_kept") > F.col("n_fillings")
    return (
        runs_df.filter(is_consistent | is_mostly_verbatim)
        .withColumn("is_reparameterised", F.col("n_kept") < F.col("n_fillings"))
        .withColumn("start", F.explode("starts"))
        .withColumn("covered", F.sequence("start", F.col("start") + F.col("width") - 1))
    )


def _collect_distinct_elements(array_col: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination status and comma-separated matching item IDs."""
    docs_df = tables.documents(spark, data_dir).select("doc_id", "text")
    flagged_df = flag_contamination(docs_df, tables.benchmark(spark, data_dir))
    item_ids_csv = F.array_join(F.col("item_ids").cast("array<string>"), ",")
    return flagged_df.withColumn("item_ids", item_ids_csv).drop("text")
