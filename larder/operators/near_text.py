"""Fuzzy matching of texts at edit distance 1, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import LookupTable


def find_one_edit_pairs(
    texts: DataFrame, id_column: str, text_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return all ``(id_a, id_b)`` at edit distance 1 in the same ``within`` group, lower id first.

    An edit inserts, deletes or replaces one code point. ``texts`` must be deduplicated by text in
    each ``within`` group, and is scanned more than once.

    Two texts are one edit apart exactly when they share the prefix and suffix around one position.
    Each text is therefore keyed by a hash of each single-character deletion. Matching keys give
    candidate pairs, and a final Levenshtein check removes false positives from hash collisions.
    """
    pairs = _build_candidate_keys(
        _split_into_segments(texts, id_column, text_column, within)
    )
    for side in ("a", "b"):
        side_texts = texts.select(id_column, F.struct(*within), text_column)
        side_texts = side_texts.toDF(f"id_{side}", f"group_{side}", f"text_{side}")
        pairs = LookupTable(pairs, [f"id_{side}"]).expand(side_texts)
    is_one_edit = F.levenshtein("text_a", "text_b", threshold=1) == 1
    return pairs.filter((F.col("group_a") == F.col("group_b")) & is_one_edit).select(
        "id_a", "id_b"
    )


def _split_into_segments(
    texts: DataFrame, id_column: str, text_column: str, within: Sequence[str]
) -> DataFrame:
    """Split each text into a few segments, each with a hash of the text before and after it.

    Each text is split twice: at its own length, and (``is_short``) as if the segment held one
    extra character. Longer texts get more segments, which keeps the cost well below quadratic in
    the text length.
    """
    text = F.col(text_column)
    length = F.col("_length")
    start = F.col("_start")
    full_length = length + F.col("is_short").cast("int")
    n_segments = F.greatest(F.lit(3), F.ceil(F.sqrt(full_length) / 3))
    width = F.ceil(full_length / n_segments).cast("int")
    end = F.least(start + width, full_length) - F.col("is_short").cast("int")
    prefix = text.substr(F.lit(1), start)
    suffix = text.substr(end + 1, length)
    return (
        texts.withColumn("_length", F.length(text))
        .withColumn("is_short", F.explode(F.lit([False, True])))
        .filter(full_length > 0)
        .withColumn("_start", F.explode(F.sequence(F.lit(0), full_length - 1, width)))
        .select(
            F.col(id_column).alias("id"),
            "is_short",
            F.xxhash64(*within, full_length, prefix, suffix).alias("surroundings"),
            text.substr(start + 1, end - start).alias("stretch"),
        )
    )


def _build_candidate_keys(segments: DataFrame) -> DataFrame:
    """Find candidate id pairs, expanding only segments that share a context with another text."""
    shared_contexts = (
        segments.groupBy("surroundings")
        .agg(F.count("*").alias("n_texts"), F.min("is_short").alias("all_short"))
        .filter((F.col("n_texts") > 1) & ~F.col("all_short"))
        .drop("all_short")
    )
    candidates = LookupTable(shared_contexts, ["surroundings"], "n_texts").join_to(
        segments, "semi"
    )

    n_positions = F.length("stretch") + F.col("is_short").cast("int")
    deletion_variant = F.overlay("stretch", F.lit(""), "position", 1)
    variant = F.when(F.col("is_short"), F.col("stretch")).otherwise(deletion_variant)
    keys = candidates.withColumn(
        "position", F.explode(F.sequence(F.lit(1), n_positions))
    ).select(F.xxhash64("surroundings", "position", variant), "id")
    matches = keys.toDF("key", "id_a").join(
        keys.toDF("key", "id_b").hint("merge"), "key"
    )
    return (
        matches.filter(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()
    )
