"""Main text extraction from web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block by its length, link density and stop-word density. The second
resolves ambiguous blocks using the labels of their nearest good or bad neighbours. Pages are
processed independently, so no shuffle is required.
"""

import re
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress, groupby
from operator import not_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import tables
from larder.llm.columns import restore_input_columns, stash_input_columns
from larder.llm.html_blocks import Block, extract_blocks
from larder.llm.stop_words import STOP_WORDS
from larder.llm.words import apply_text_udf
from larder.operators.columns import with_columns_computed_once

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"

_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments?|replies|comentarios|commentaires|kommentare)( \(\d+\))?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)
# Captions that sites use to label adverts.
_ADVERT_LABEL_PATTERN = re.compile(
    r"advert(isement)?|sponsored( content)?|anzeige|publicidad|publicité", re.IGNORECASE
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_words: float = 0.10
    high_stop_words: float = 0.18
    max_link_density: float = 0.35
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``, the article blocks from ``html`` joined by blank lines, and ``n_chars``.

    Pages that are null, empty or have no article yield an empty string. Malformed HTML never
    raises, and long pages are not truncated. Duplicate rows are preserved, existing columns with
    the output names are overwritten, and empty input yields empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, rules) for html in html_batch.to_pylist()], pa.string()
        )

    text = apply_text_udf(extract_batch, "string", "html")
    rows = with_columns_computed_once(
        stash_input_columns(pages, "html"), {"text": text}
    )
    return restore_input_columns(
        rows, "text", F.length("text").cast("long").alias("n_chars")
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page.

    If the markup identifies an article, good blocks outside it are kept only when their container
    is marked as the article body. Other text outside it is just as likely an advert or a comment.
    """
    blocks = _remove_adverts(extract_blocks(html))
    has_article = any(block.in_article for block in blocks)
    paragraphs = []
    for in_article, section in groupby(
        _merge_title_into_article(blocks), lambda block: block.in_article
    ):
        section = _truncate_at_comments(list(section))
        if has_article and not in_article:
            section = [block for block in section if block.in_body]
        labels = resolve_ambiguous_labels(
            section, [classify_block(block, rules) for block in section], in_article
        )
        paragraphs += [
            block.text for block, label in zip(section, labels) if label == GOOD
        ]
    return "\n\n".join(paragraphs)


def classify_block(block: Block, rules: BlockRules) -> str:
    """Classify a block independently of its neighbours (first pass).

    Inside a marked article, low stop-word density does not reject a block, since articles can
    contain tables, code and other languages. Nor do links embedded in a plain-text sentence.
    """
    length = len(block.text)
    if block.link_density > rules.max_link_density:
        has_enough_plain_text = length * (1 - block.link_density) >= rules.short_length
        is_sentence = block.link_density < 1 and block.text.endswith((".", "!", "?"))
        may_be_content = (
            has_enough_plain_text or is_sentence or block.heading_level == 1
        )
        return SHORT if block.in_article and may_be_content else BAD
    if "©" in block.text and length < rules.long_length and not block.in_article:
        return BAD
    if length < rules.short_length:
        return SHORT
    density = stop_word_density(block.text, rules.stop_words)
    if density >= rules.high_stop_words and length >= rules.long_length:
        return GOOD
    if density >= rules.low_stop_words or block.in_article:
        return NEAR_GOOD
    return BAD if length >= rules.long_length else SHORT


def resolve_ambiguous_labels(
    blocks: Sequence[Block], labels: Sequence[str], in_article: bool
) -> list[str]:
    """Resolve each ambiguous block using its nearest good or bad neighbours (second pass).

    If both neighbours agree, the block takes their label. Otherwise it is good if it is near good,
    is a heading for the good text, or shares the good block's container. The boundary of a marked
    article counts as good, and the page boundary as bad.
    """
    if not in_article and GOOD not in labels:
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    boundary_label = GOOD if in_article else BAD
    preceding = _find_previous_classified(blocks, labels, boundary_label)
    following = _find_previous_classified(blocks[::-1], labels[::-1], boundary_label)[
        ::-1
    ]
    resolved_labels = []
    for block, label, *neighbours in zip(blocks, labels, preceding, following):
        if label in (NEAR_GOOD, SHORT):
            good_neighbours = [
                neighbour
                for neighbour_label, neighbour in neighbours
                if neighbour_label == GOOD
            ]
            if len(good_neighbours) != 1:
                is_good = bool(good_neighbours)
            elif block.heading_level:
                is_good = neighbours[1][0] == GOOD or (
                    in_article and block.heading_level == 1
                )
            else:
                is_good = in_article or good_neighbours[0].container == block.container
                is_good |= label == NEAR_GOOD and block.link_density == 0
            label = GOOD if is_good else BAD
        resolved_labels.append(label)
    return resolved_labels


def stop_word_density(text: str, stop_words: frozenset[str]) -> float:
    """Return the fraction of words that are stop words. ``text`` must have at least one word."""
    words = text.lower().split()
    return sum([word.strip(string.punctuation) in stop_words for word in words]) / len(
        words
    )


def _find_previous_classified(
    blocks: Sequence[Block], labels: Sequence[str], boundary_label: str
) -> list[tuple[str, Block | None]]:
    """Return the nearest preceding good or bad block for each block, as (label, block) pairs."""
    neighbours, previous = [], (boundary_label, None)
    for block, label in zip(blocks, labels):
        neighbours.append(previous)
        if label in (GOOD, BAD):
            previous = (label, block)
    return neighbours


def _merge_title_into_article(blocks: list[Block]) -> list[Block]:
    """Mark a title that immediately precedes an untitled article as part of that article."""
    start = next((i for i, block in enumerate(blocks) if block.in_article), 0)
    has_title = any(block.in_article and block.heading_level == 1 for block in blocks)
    if not start or has_title or blocks[start - 1].heading_level != 1:
        return blocks
    return [
        *blocks[: start - 1],
        replace(blocks[start - 1], in_article=True),
        *blocks[start:],
    ]


def _remove_adverts(blocks: list[Block]) -> list[Block]:
    """Drop advert captions and the blocks they label.

    A block counts as an advert if it is the only other block in a caption's container and holds
    at most half of the page's non-caption text.
    """
    is_caption = [
        not block.heading_level and _ADVERT_LABEL_PATTERN.fullmatch(block.text)
        for block in blocks
    ]
    if not any(is_caption):
        return blocks
    caption_containers = {block.container for block in compress(blocks, is_caption)}
    non_captions = list(compress(blocks, map(not_, is_caption)))
    block_counts = Counter(block.container for block in non_captions)
    n_chars = sum(len(block.text) for block in non_captions)
    advert_containers = {
        container for container in caption_containers if block_counts[container] == 1
    }
    return [
        block
        for block in non_captions
        if block.container not in advert_containers or 2 * len(block.text) > n_chars
    ]


def _truncate_at_comments(blocks: list[Block]) -> list[Block]:
    """Return the blocks before the heading of the reader comments section, if there is one.

    Inside an article, a single-word heading such as "Comments" counts only if it is the last
    heading and the only block in its container.
    """
    heading_indices = [i for i, block in enumerate(blocks) if block.heading_level > 1]
    for i in heading_indices:
        heading = blocks[i]
        if _COMMENTS_HEADING_PATTERN.fullmatch(heading.text):
            in_same_container = (
                block.container == heading.container for block in blocks
            )
            is_standalone_last_heading = (
                i == heading_indices[-1] and sum(in_same_container) == 1
            )
            if (
                " " in heading.text
                or not heading.in_article
                or is_standalone_last_heading
            ):
                return blocks[:i]
    return blocks


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's ``url``, main ``text`` and text length."""
    pages = tables.pages(spark, data_dir).select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")
