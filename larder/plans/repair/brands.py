"""Resolve free-text brand values to canonical brand names.

A value may list several brands. Each entry is normalized to a lowercase key without accents,
punctuation or legal suffixes. A rare key that is one edit away from a more frequent key is treated
as a typo of it. The most frequent spelling becomes the canonical name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import comma_entries, normalize_unicode
from larder.operators.joins import LookupTable
from larder.operators.near_text import find_one_edit_pairs
from larder.operators.rows import get_first_per_key
from larder.operators.summaries import value_counts
from larder.plans.products import clean_products, cleaned_products
from larder.sources import tables
from larder.workspace import checkpoint

# Legal entity suffixes that are not considered part of a brand name.
LEGAL_SUFFIXES = "ag bv co company corp corporation gmbh inc limited llc ltd nv plc sa sarl sas spa srl".split()

# Minimum ratio of the correct key's product count to the typo's. Distinct brands often differ by
# a substitution but rarely by an insertion or deletion, so the latter has a lower threshold.
SUBSTITUTION_RATIO = 5
INSERTION_RATIO = 2

# A typo that occurs more than once may account for at most this share of a brand's products.
TYPO_MAX_SHARE = 0.02

# Shorter keys are too likely to be one edit apart by chance for reliable typo detection.
TYPO_MIN_LENGTH = 5


def resolve_spellings(
    products_df: DataFrame, raw_df: DataFrame | None = None
) -> DataFrame:
    """Map each ``spelling`` to its canonical ``brand``, with ``product_count`` and ``is_typo``.

    Spellings found only in ``raw_df`` are also resolved. Their product count is zero, so they do
    not affect other spellings. An entry with no alphanumeric characters has a null brand.
    """
    mentions_df = _explode_spellings(products_df)
    if raw_df is not None:
        mentions_df = mentions_df.union(
            _explode_spellings(raw_df).withColumn("product_count", F.lit(0))
        )
    spellings_df = _with_brand_keys(mentions_df)
    empty_keys_df = spellings_df.filter(F.col("key") == "").select(
        "spelling", "product_count", F.lit(False).alias("is_typo")
    )
    return _resolve_brand_keys(spellings_df).unionByName(
        empty_keys_df, allowMissingColumns=True
    )


def resolve_brand_cells(products_df: DataFrame) -> DataFrame:
    """Map each resolvable ``brands`` value to its ``real_brands`` and ``product_count``."""
    mentions_df = _explode_spellings(products_df)
    brand_lookup = LookupTable(
        _resolve_brand_keys(_with_brand_keys(mentions_df)).select("spelling", "brand"),
        ["spelling"],
    )
    grouped = brand_lookup.join_to(mentions_df).groupBy("brands", "product_count")
    return grouped.agg(F.sort_array(F.collect_set("brand")).alias("real_brands"))


def count_by_canonical_brand(products_df: DataFrame) -> DataFrame:
    """Count the products and distinct spellings of each canonical ``brand``.

    A product counts once for every brand it lists.
    """
    mentions_df = _explode_spellings(products_df)
    brand_lookup = LookupTable(
        _resolve_brand_keys(_with_brand_keys(mentions_df)).select("spelling", "brand"),
        ["spelling"],
    )
    resolved_df = (
        brand_lookup.join_to(mentions_df)
        .select("brand", "brands", "product_count")
        .distinct()
    )
    return (
        resolved_df.unionByName(brand_lookup.table, allowMissingColumns=True)
        .groupBy("brand")
        .agg(
            F.sum("product_count").alias("product_count"),
            F.count("spelling").alias("n_spellings"),
        )
    )


def _explode_spellings(products_df: DataFrame) -> DataFrame:
    """Count products per distinct ``brands`` value and explode to one row per ``spelling``."""
    counts_df = value_counts(products_df, ["brands"], "product_count")
    return checkpoint(
        counts_df.withColumn("spelling", F.explode(comma_entries("brands")))
    )


def _with_brand_keys(mentions_df: DataFrame) -> DataFrame:
    """Count products per spelling and add normalized ``words`` and a possibly empty ``key``."""
    counts_df = mentions_df.groupBy("spelling").agg(
        F.sum("product_count").alias("product_count")
    )
    normalized_df = counts_df.withColumn("words", _normalize_words("spelling"))
    return checkpoint(normalized_df.withColumn("key", _brand_key("words")))


def _resolve_brand_keys(spellings_df: DataFrame) -> DataFrame:
    """Correct misspelled keys and choose a canonical brand name for each key."""
    spellings_df = spellings_df.filter(F.col("key") != "")
    corrected_df = LookupTable(_find_typos(spellings_df), ["key"]).join_to(
        spellings_df, "left"
    )
    corrected_df = corrected_df.withColumn("key", F.coalesce("meant", "key"))
    spelling = F.col("spelling")
    is_single_case = (spelling == F.lower(spelling)) | (spelling == F.upper(spelling))
    tie_breakers = [is_single_case, F.length(spelling), spelling]
    sort_order = [F.isnotnull("meant"), F.desc("product_count"), *tie_breakers]
    canonical_df = get_first_per_key(corrected_df, ["key"], sort_order).select(
        "key", spelling.alias("brand")
    )
    return (
        LookupTable(canonical_df, ["key"])
        .join_to(corrected_df)
        .select(
            "spelling", "brand", "product_count", F.isnotnull("meant").alias("is_typo")
        )
    )


def _find_typos(spellings_df: DataFrame) -> DataFrame:
    """Map each misspelled ``key`` to its correction (``meant``).

    Both the keys and the full normalized names are compared, because a typo in a legal suffix
    prevents that suffix from being stripped.
    """
    key_counts_df = spellings_df.groupBy("key").agg(
        F.sum("product_count").alias("size")
    )
    with_counts_df = LookupTable(key_counts_df, ["key"]).join_to(spellings_df)
    variants_df = with_counts_df.filter(
        (F.col("product_count") > 0) | (F.col("size") == 0)
    ).select(
        F.explode(F.array("key", "words")).alias("form"),
        F.struct("size", "key").alias("owner"),
    )
    variants_df = variants_df.filter(F.length("owner.key") >= TYPO_MIN_LENGTH)
    variants_df = checkpoint(
        variants_df.groupBy("form").agg(F.max("owner").alias("owner"))
    )

    # The ``owner`` structs sort by product count, so ``id_a`` is the less frequent key of a pair.
    rare_count = F.greatest("id_a.size", F.lit(1))
    common_count = F.col("id_b.size")
    is_same_length = F.length("id_a.key") == F.length("id_b.key")
    min_ratio = F.when(is_same_length, SUBSTITUTION_RATIO).otherwise(INSERTION_RATIO)
    is_typo = (common_count >= min_ratio * rare_count) & (
        (rare_count == 1) | (rare_count <= TYPO_MAX_SHARE * common_count)
    )
    typos_df = (
        find_one_edit_pairs(variants_df, "owner", "form")
        .filter(is_typo)
        .groupBy("id_a.key")
        .agg(F.max("id_b")["key"].alias("meant"))
    )
    # Drop corrections whose target is itself a typo.
    typos_df = checkpoint(typos_df)
    return LookupTable(typos_df.select("key"), ["key"]).join_to(
        typos_df, "anti", on=["meant"]
    )


def _normalize_words(column: str) -> Column:
    """Normalize text to lowercase, unaccented alphanumeric words separated by single spaces."""
    decomposed = F.lower(normalize_unicode(column, "NFKD"))
    stripped = F.regexp_replace(decomposed, r"[\u0300-\u036f.'\u2019]", "")
    return F.trim(F.regexp_replace(stripped, r"[^\p{L}\p{M}\p{N}]+", " "))


def _brand_key(column: str) -> Column:
    """Build a key from normalized words by removing trailing legal suffixes and all spaces."""
    suffix_pattern = rf"(?:(?: and)? (?:{'|'.join(LEGAL_SUFFIXES)}))+\z"
    return F.replace(F.regexp_replace(column, suffix_pattern, ""), F.lit(" "))


def canonical_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned products per canonical brand, across all spelling variants."""
    return count_by_canonical_brand(cleaned_products(spark, data_dir))


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling in the dump to its canonical brand, for review or as a lookup table."""
    raw_df = tables.product_dump(spark, data_dir)
    return resolve_spellings(clean_products(raw_df), raw_df)
