"""Licence detection with a positional index of rare words, using only built-in Spark functions.

The first pass over the corpus computes the inverse document frequency (IDF) of each template word.
The second looks up only the highest-IDF anchor words to find candidate templates and their start
positions. Each candidate is scored by intersecting the template's postings with the text at the
same relative positions, and is accepted only if all of the template's key phrases are present.

Only the counts of template words are shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import tables
from larder.llm.columns import (
    ascii_lower,
    null_to_empty,
    restore_input_columns,
    stash_input_columns,
)
from larder.llm.licence_templates import (
    BASE_PHRASES,
    LICENCE_WORD_PATTERN,
    NOTICES,
    LicenceTemplate,
)
from larder.operators.columns import with_columns_computed_once
from larder.operators.summaries import value_counts

_INDEX_TYPE = "map<string, array<struct<template int, offset int>>>"
_TEMPLATES_TYPE = """array<struct<
    label string,
    postings array<struct<word string, offset int, weight double>>,
    key_phrases array<struct<words array<string>, offset int, slack int>>
>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = (*BASE_PHRASES, *NOTICES),
    min_score: float = 0.6,
    slack: int = 3,
) -> DataFrame:
    """Find all matches of ``templates`` in each ``text``.

    Adds ``n_words``; ``matches``, each with its zero-based word offset ``start``, ``template``
    index, ``label`` and ``score``; the sorted distinct ``labels``; and the highest ``score``, or 0.
    A score is the IDF-weighted fraction of template words found within ``slack`` words of their
    expected position. Overlapping matches are all returned. Null texts are treated as empty and
    have no matches, and long texts are not truncated. Duplicate rows are preserved and count
    towards the IDF, existing columns with the output names are overwritten, and empty input yields
    empty output.
    """
    words = F.regexp_extract_all(
        ascii_lower(null_to_empty("text")), F.lit(LICENCE_WORD_PATTERN), 0
    )
    tokenized = with_columns_computed_once(
        stash_input_columns(docs, "text"), {"words": words}
    )
    idf = _compute_idf(
        tokenized, {word for template in templates for word in template.words}
    )
    index, template_records = _build_template_index(templates, idf, slack)
    index_column = _nested_literal(index, _INDEX_TYPE)
    templates_column = _nested_literal(template_records, _TEMPLATES_TYPE)

    def score_candidates_at(position: Column) -> Column:
        return F.transform(
            index_column[F.get("words", position)],
            lambda entry: _verify_template_match(
                entry["template"], templates_column, position - entry["offset"], slack
            ),
        )

    anchor_positions = F.array_compact(
        F.transform(
            "words", lambda word, position: F.when(word.isin(list(index)), position)
        )
    )
    candidates = F.flatten(F.transform(anchor_positions, score_candidates_at))
    matches = F.sort_array(
        F.filter(candidates, lambda match: match["score"] >= min_score)
    )
    return restore_input_columns(
        with_columns_computed_once(tokenized, {"matches": matches}),
        F.size("words").cast("long").alias("n_words"),
        "matches",
        _distinct_labels(F.col("matches")).alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )


def _compute_idf(tokenized: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all rows."""
    matched_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(sorted(vocabulary)))
    )
    # Append an empty-string sentinel to every row, so that its count is the total row count.
    postings = tokenized.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    doc_freqs = defaultdict(int, value_counts(postings, ["word"]).collect())
    return {
        word: 1 + math.log((1 + doc_freqs[""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


def _build_template_index(
    templates: Sequence[LicenceTemplate], idf: Mapping[str, float], slack: int
) -> tuple[dict[str, list[dict]], list[dict]]:
    """Build the index (``_INDEX_TYPE``) and the template records (``_TEMPLATES_TYPE``).

    Each template is indexed by its anchor, the rarest word in its key phrases. Every match must
    contain that word, so the index yields each match as a candidate exactly once.
    """
    index, template_records = defaultdict(list), []
    for template_id, template in enumerate(templates):
        words, phrases = template.words, template.key_phrases
        required_offsets = [
            offset + i for offset, phrase in phrases for i in range(len(phrase))
        ]
        anchor = max(required_offsets, key=[idf[word] for word in words].__getitem__)
        index[words[anchor]].append({"template": template_id, "offset": anchor})
        total_idf = sum(idf[word] for word in words)
        postings = [
            {"word": word, "offset": offset, "weight": idf[word] / total_idf}
            for offset, word in enumerate(words)
        ]
        key_phrases = [
            {
                "words": phrase,
                "offset": offset,
                "slack": 0 if offset <= anchor < offset + len(phrase) else slack,
            }
            for offset, phrase in phrases
        ]
        template_records.append(
            {"label": template.label, "postings": postings, "key_phrases": key_phrases}
        )
    return index, template_records


def _verify_template_match(
    template_id: Column, templates: Column, start: Column, slack: int
) -> Column:
    """Return the scored match of a template at ``start``, or null if a key phrase is missing."""
    template = templates[template_id]

    def occurs_near(words: Column, offset: Column, max_distance: Column) -> Column:
        return F.exists(
            F.sequence(start + offset - max_distance, start + offset + max_distance),
            lambda position: (position >= 0)
            & (F.slice("words", position + 1, F.size(words)) == words),
        )

    has_key_phrases = F.forall(
        template["key_phrases"],
        lambda phrase: occurs_near(phrase["words"], phrase["offset"], phrase["slack"]),
    )
    missing_postings = F.filter(
        template["postings"],
        lambda posting: ~occurs_near(
            F.array(posting["word"]), posting["offset"], F.lit(slack)
        ),
    )
    score = F.aggregate(
        missing_postings, F.lit(1.0), lambda acc, posting: acc - posting["weight"]
    )
    return F.when(
        has_key_phrases,
        F.struct(
            F.greatest(start, F.lit(0)).cast("long").alias("start"),
            template_id.alias("template"),
            template["label"].alias("label"),
            score.alias("score"),
        ),
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Convert nested lists and dicts to a constant column, parsed once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _distinct_labels(matches: Column) -> Column:
    return F.array_sort(F.array_distinct(matches["label"]))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``BASE_PHRASES`` match positions and labels, and all labels found."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licences(docs, (*BASE_PHRASES, *NOTICES)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(_distinct_labels(base_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
