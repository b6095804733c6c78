"""Predict a product's category from its name.

The model is a decision list (Yarowsky, ACL 1994). Each feature, a word or a pair of nearby words,
maps to its most frequent category, and a name is classified by its highest-confidence feature.
Unlike a model with one weight per word and category, it needs only one row per feature, regardless
of the number of categories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import is_filled
from larder.operators.joins import LookupTable
from larder.operators.summaries import top_rows, value_counts
from larder.plans.models.holdout import (
    evaluate_predictions,
    is_training_row,
    with_holdout_flag,
)
from larder.reporting import JobResult
from larder.schema import ROW_ID
from larder.sources import tables

# Maximum distance, in words, between the two words of a pair feature.
PAIR_SPAN = 2

# Pseudocount for smoothing a feature's confidence: support / (n_rows + SMOOTHING_ROWS).
SMOOTHING_ROWS = 2

# A feature seen only once with a category is treated as noise.
MIN_SUPPORT = 2


def propose_categories(dump: DataFrame) -> JobResult:
    """Return ``predicted_categories`` for named rows, defaulting to the most frequent category."""
    label = F.when(is_filled("categories"), F.col("categories")).alias(
        "known_categories"
    )
    named = dump.filter(is_filled("product_name")).select(ROW_ID, "product_name", label)
    df = with_holdout_flag(named, "known_categories")
    train_df = df.filter(is_training_row("known_categories"))

    categories = LookupTable(
        value_counts(train_df, ["known_categories"], "n_rows").select(
            F.xxhash64("known_categories").alias("category_id"),
            F.col("known_categories").alias("predicted_categories"),
            "n_rows",
        ),
        ["category_id"],
    )
    default_category_id = (
        top_rows(categories.table, "n_rows", 1).select("category_id").scalar()
    )
    # Each name explodes into many feature rows, so use a numeric category ID to keep them small.
    label_id = F.xxhash64("known_categories").alias("known_id")
    label_lookup = LookupTable(
        df.select(label_id, "known_categories").distinct(), ["known_id"]
    )
    features = _with_hashed_features(
        df.select(ROW_ID, "product_name", label_id, "held_out")
    )
    predicted_ids = (
        LookupTable(_fit_feature_weights(train_df), ["clue"])
        .join_sparingly(features, "left", weight="n_rows")
        .groupBy(ROW_ID, "known_id", "held_out")
        .agg(F.max_by("category_id", "strength").alias("category_id"))
        .withColumn("category_id", F.coalesce("category_id", default_category_id))
    )
    predictions = categories.join_to(label_lookup.join_to(predicted_ids), "left")
    return evaluate_predictions(
        "propose_categories", predictions, "known_categories", "predicted_categories"
    )


def _fit_feature_weights(train_df: DataFrame) -> DataFrame:
    """Return each feature (``clue``) with its top ``category_id``, ``strength`` and ``n_rows``.

    ``strength`` packs the confidence into the high bits and part of the category ID into the low
    bits, so ties between equally confident features are broken deterministically.
    """
    labeled = train_df.select(
        "product_name", F.xxhash64("known_categories").alias("category_id")
    )
    counts = value_counts(
        _with_hashed_features(labeled), ["clue", "category_id"], "n_rows"
    )
    feature_stats = counts.groupBy("clue").agg(
        F.max(F.struct("n_rows", "category_id")).alias("winner"),
        F.sum("n_rows").alias("n_rows"),
    )
    support = F.col("winner.n_rows")
    category = F.col("winner.category_id")
    confidence = support / (F.col("n_rows") + SMOOTHING_ROWS)
    strength = F.shiftleft(F.floor(confidence * 2**15), 48) + F.shiftrightunsigned(
        category, 16
    )
    frequent_features = feature_stats.filter(support >= MIN_SUPPORT)
    return frequent_features.select(
        "clue", category, strength.alias("strength"), "n_rows"
    )


def _with_hashed_features(df: DataFrame) -> DataFrame:
    """Explode ``product_name`` into hashed features (``clue``). Names with no words share one."""
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{M}]+"), 0)
    index, offset = F.col("place"), F.col("gap")
    return (
        df.withColumn("words", words)
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.lit(PAIR_SPAN))))
        .filter((offset == 0) | (index + offset < F.size("words")))
        .withColumn(
            "clue",
            F.xxhash64("word", F.when(offset > 0, F.get("words", index + offset))),
        )
        .drop("product_name", "words", "place", "word", "gap")
    )


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every named row, so uncategorized rows do not have to be dropped."""
    return propose_categories(tables.product_dump(spark, data_dir)).rows
