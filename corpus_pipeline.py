"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return only ``DOCUMENT_COLUMNS``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import tables
from larder.llm.decontamination import flag_contamination
from larder.llm.jaccard_join import jaccard_join
from larder.llm.language_id import identify_languages, train_language_model
from larder.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from larder.llm.prefix_signatures import SimilarityConfig
from larder.llm.quality import apply_quality_rules
from larder.workspace import written_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    valid_df = apply_quality_rules(docs.select(*DOCUMENT_COLUMNS)).filter("kept")
    cleaned_cols = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("long"),
    }
    return valid_df.withColumns(cleaned_cols).select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and impute null ``lang`` values.

    The model is trained on the input's labels. Without labels, every document that contains a
    letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    valid_df = identify_languages(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return valid_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, and all rows without words."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return jaccard_join(docs, SimilarityConfig(width=5, percent=80)).one_per_component(
        docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty documents are kept."""
    flagged_df = flag_contamination(
        docs.select(*DOCUMENT_COLUMNS), tables.benchmark(spark, sf_dir)
    )
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, with one row per ``copy``. Documents without words are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs))
    return explode_copies(mixed_df).select(*DOCUMENT_COLUMNS, "copy")


STAGES = [
    ("quality_rules", clean_lines),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``.

    Each stage's output is written to the shared directory as Parquet.
    """
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir), name)
    return docs
