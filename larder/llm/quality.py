"""Rule-based quality filtering: remove failing lines, then reject documents that lose too much text.

Each document is evaluated independently, so no shuffle is needed.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import tables
from larder.llm.columns import (
    WORD_PATTERN,
    count_matches,
    null_to_empty,
    restore_input_columns,
    stash_input_columns,
    with_struct_fields,
)
from larder.llm.words import Words, mix64, struct_array, apply_text_udf, hash_windows
from larder.operators.columns import with_columns_computed_once

LINE_RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 5

# Menu entries and link labels that appear alone on a line.
NAVIGATION_LINES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)

# Phrases from legal and technical notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "use of cookies",
    "uses cookies",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|\z)|[。！？।؟]"""
_NOISE_PATTERN = r"[#*$%&|<>~^]|[!?](?=[!?])"
_MENU_SEPARATOR_PATTERN = r"[|»›>•·](?=\s)"
# Characters used by the two patterns above. Java regex is fastest on Latin-1 character classes.
_LATIN_MARK, _OTHER_MARKS = r"[#*$%&|<>~^!?»·]", "›•"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # A menu has at least two separators and at most this many words per separator.
    menu_words_per_separator: int = 5
    # Longer lines are treated as prose, even if they contain a boilerplate phrase.
    max_notice_chars: int = 200
    # Symbols and repeated "!" or "?", as a fraction of a line's characters.
    max_noise_share: float = 0.08
    # Characters in removed lines, as a fraction of those in all lines that contain a word.
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove failing lines from each ``text`` and flag whether the document passes the filters.

    Adds:

    - ``clean_text``, the text without its failed lines, and ``lost_share``, the fraction removed;
    - ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``, the counts of
      removed lines by first failed rule;
    - metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
      (duplicates of an earlier line) and ``n_repeat_words`` (words in a repeated 5-gram);
    - ``base_failed``, true if the text is too short or too repetitive, and ``kept``.

    Lines without words are neither checked nor removed. A null text is treated as empty: its counts
    are 0 and it is rejected. Every row is evaluated independently and in full, duplicates included.
    Input columns named like the added columns are overwritten. Empty input gives empty output.
    """
    df = stash_input_columns(docs, null_to_empty("text").alias("text"))
    metrics_schema = "n_words long, word_chars long, n_repeat_words long"
    df = with_struct_fields(
        df, apply_text_udf(_compute_word_metrics, metrics_schema, "text")
    )
    checked_lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(
            line.alias("text"),
            line.rlike(WORD_PATTERN).alias("has_word"),
            F.when(line.rlike(WORD_PATTERN), first_failed_rule(line, rules)).alias(
                "failed"
            ),
        ),
    )
    df = with_columns_computed_once(df, {"lines": checked_lines})

    word_lines = F.filter("lines", lambda line: line["has_word"])["text"]
    removed_lines = F.filter("lines", lambda line: line["failed"].isNotNull())["text"]
    clean_lines = F.filter("lines", lambda line: line["failed"].isNull())["text"]
    removed_ratio = F.zeroifnull(
        F.try_divide(_total_length(removed_lines), _total_length(word_lines))
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    return restore_input_columns(
        df,
        "n_words",
        "word_chars",
        count_matches("text", _SYMBOL_PATTERN).alias("n_symbols"),
        (F.size(word_lines) - F.size(F.array_distinct(word_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (removed_ratio <= rules.max_lost_share)).alias("kept"),
        *(_count_failed_lines(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
        removed_ratio.alias("lost_share"),
        F.array_join(clean_lines, "\n").alias("clean_text"),
    )


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes all."""
    n_separators = count_matches(line, _MENU_SEPARATOR_PATTERN)
    is_menu = (n_separators >= 2) & (
        count_matches(line, WORD_PATTERN)
        <= rules.menu_words_per_separator * n_separators
    )
    is_short = F.length(line) <= rules.max_notice_chars
    is_nav_label = is_short & line.rlike(
        rf"(?iU)^\W*+{_build_alternation_pattern(rules.navigation_lines)}\W*+$"
    )
    is_boilerplate = is_short & line.rlike(
        rf"(?iU)\b{_build_alternation_pattern(rules.boilerplate_phrases)}\b"
    )
    is_noisy = count_matches(line, _NOISE_PATTERN) > F.greatest(
        rules.max_noise_share * F.length(line), F.lit(2)
    )

    def evaluate_rules(is_menu: Column | bool, is_noisy: Column | bool) -> Column:
        return (
            F.when(is_nav_label | is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )

    # Most lines have no noise or separator characters, so a cheap pre-check skips the counting.
    has_mark = reduce(or_, map(line.contains, _OTHER_MARKS), line.rlike(_LATIN_MARK))
    return F.when(has_mark, evaluate_rules(is_menu, is_noisy)).otherwise(
        evaluate_rules(False, False)
    )


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _count_failed_lines(rule: str) -> Column:
    return F.size(F.filter("lines", lambda line: line["failed"] == rule)).cast("long")


def _total_length(lines: Column) -> Column:
    return F.aggregate(
        lines, F.lit(0).cast("long"), lambda acc, line: acc + F.length(line)
    )


def _compute_word_metrics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    starts = words.window_starts(REPEAT_WINDOW)
    # Salt each hash with its text's index so that windows match only within the same text.
    window_hashes = hash_windows(words.hashes(), REPEAT_WINDOW)[starts]
    window_hashes ^= mix64(np.arange(words.n_texts, dtype=np.uint64))[
        words.owner[starts]
    ]
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[inverse] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return struct_array(
        n_words=words.per_text(),
        word_chars=words.per_text(pc.utf8_length(words.distinct).to_numpy()[words.ids]),
        n_repeat_words=words.per_text(is_repeated),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and ``kept`` flag."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    checked_docs = apply_quality_rules(docs)
    clean_chars = F.length("clean_text").cast("long")
    return checked_docs.withColumn("clean_chars", clean_chars).drop(
        "text", "clean_text"
    )
