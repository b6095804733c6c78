"""Detect miscategorized products from their names and nutrients.

Categories that end in the same word, such as all kinds of biscuits, form a *family*. Product names
cannot distinguish categories within a family, so only products in the wrong family are flagged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.nutrition import fits_in_100g
from larder.functions.text import normalize_unicode
from larder.operators.joins import LookupTable
from larder.operators.ranks import medians
from larder.operators.summaries import value_counts
from larder.plans.products import cleaned_products
from larder.schema import ENERGY_COLUMNS, ROW_ID
from larder.workspace import written_table

# Pseudocount for smoothing a word's confidence: n_in_family / (n_products + SMOOTHING_PRODUCTS).
SMOOTHING_PRODUCTS = 3

# Minimum confidence for a word to count as predictive of a family.
MIN_CONFIDENCE = 0.6

# Factor by which one signal must be stronger than another to override it.
MIN_EVIDENCE_RATIO = 2


def detect_miscategorized(products: DataFrame) -> DataFrame:
    """Return each product's ``categories``, ``is_misfiled`` flag and ``suggested_categories``.

    A product is flagged if its name predicts another family much more strongly than its own,
    unless its sugars, fat and proteins are much closer to its own family's medians. The suggestion
    is the category in the predicted family where the most predictive word occurs most often.
    """
    family = F.coalesce(F.try_element_at(_tokenize("categories"), F.lit(-1)), F.lit(""))
    words = F.array_distinct(_tokenize("product_name"))
    tokenized = products.withColumns({"family": family, "words": words})
    products = written_table(
        tokenized.select(ROW_ID, "categories", "family", "words", *ENERGY_COLUMNS),
        "filed",
    )
    candidates = _find_family_mismatches(products)
    family_medians = LookupTable(_compute_family_medians(products), ["family"])
    for family_col in ("family", "other_family"):
        joined = family_medians.join_to(candidates, "left", on=[family_col])
        candidates = joined.withColumn(
            f"from_{family_col}", _distance_from_medians()
        ).drop("usual")
    is_closer_to_own = MIN_EVIDENCE_RATIO * F.col("from_family") < F.col(
        "from_other_family"
    )
    miscategorized = candidates.filter(~is_closer_to_own).select(
        ROW_ID, "suggested_categories"
    )
    is_miscategorized = F.isnotnull("suggested_categories").alias("is_misfiled")
    result = LookupTable(miscategorized, [ROW_ID]).join_sparingly(products, "left")
    return result.select(
        ROW_ID, "categories", is_miscategorized, "suggested_categories"
    )


def _find_family_mismatches(products: DataFrame) -> DataFrame:
    """Return the products whose name predicts an ``other_family``, with a suggested category.

    Only products with a word that predicts another family need to have their full name scored.
    """
    product_words = _explode_words(products)
    grouped = value_counts(product_words, ["word", "family", "categories"]).groupBy(
        "word", "family"
    )
    word_family_stats = LookupTable(
        grouped.agg(
            F.sum("count").alias("n_in_family"),
            F.max(F.struct("count", "categories"))["categories"].alias("commonest"),
        ),
        ["word", "family"],
        "n_in_family",
    )
    word_stats = LookupTable(
        word_family_stats.table.groupBy("word").agg(
            F.sum("n_in_family").alias("n_products"),
            F.max(F.struct("n_in_family", "family", "commonest")).alias("home"),
        ),
        ["word"],
        "n_products",
    )
    top_features = LookupTable(
        _get_strongest_features(product_words, word_stats.table), [ROW_ID]
    )
    candidates = written_table(top_features.join_sparingly(products), "suspects")
    evidence = word_stats.join_to(word_family_stats.join_to(_explode_words(candidates)))

    # Exclude the product from its own family's count. A name containing the family word scores 1.
    own_score = F.when(F.col("word") == F.col("family"), 1.0).otherwise(
        _confidence(F.col("n_in_family") - 1)
    )
    return (
        candidates.join(
            evidence.groupBy(ROW_ID).agg(F.max(own_score).alias("for_own")), ROW_ID
        )
        .filter(F.col("clue.sureness") >= MIN_EVIDENCE_RATIO * F.col("for_own"))
        .withColumn("other_family", F.col("clue.family"))
        .withColumn("suggested_categories", F.col("clue.commonest"))
    )


def _get_strongest_features(
    product_words: DataFrame, word_stats: DataFrame
) -> DataFrame:
    """Return each product's highest-confidence feature (``clue``) for another family, if any."""
    confidence = _confidence(F.col("home.n_in_family"))
    feature = F.struct(
        confidence.alias("sureness"), "home.family", "home.commonest"
    ).alias("clue")
    predictors = word_stats.filter(
        (confidence >= MIN_CONFIDENCE) & (F.col("home.family") != "")
    )
    return (
        LookupTable(
            predictors.select("word", "n_products", feature), ["word"], "n_products"
        )
        .join_sparingly(product_words)
        .filter(F.col("clue.family") != F.col("family"))
        .groupBy(ROW_ID)
        .agg(F.max("clue").alias("clue"))
    )


def _explode_words(products: DataFrame) -> DataFrame:
    return products.select(
        ROW_ID, "categories", "family", F.explode("words").alias("word")
    )


def _confidence(n_in_family: Column) -> Column:
    return n_in_family / (F.col("n_products") + SMOOTHING_PRODUCTS)


def _compute_family_medians(products: DataFrame) -> DataFrame:
    """Return a map (``usual``) from nutrient column to median for each family."""
    amounts = products.unpivot("family", list(ENERGY_COLUMNS), "nutrient", "amount")
    medians_df = medians(
        amounts.filter(fits_in_100g("amount")), ["family", "nutrient"], "amount"
    )
    median_map = F.map_from_entries(F.collect_list(F.struct("nutrient", "median")))
    return medians_df.groupBy("family").agg(median_map.alias("usual"))


def _distance_from_medians() -> Column:
    """Return the L1 distance in grams from the medians, ignoring null or out-of-range amounts."""
    return sum(
        F.zeroifnull(
            F.when(fits_in_100g(name), F.abs(F.col(name) - F.col("usual")[name]))
        )
        for name in ENERGY_COLUMNS
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(normalize_unicode(text_col, "NFC")), F.lit(r"\p{L}+"), 0
    )


def misfiled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the cleaned products that are miscategorized and suggest a category for them."""
    return detect_miscategorized(cleaned_products(spark, data_dir))
