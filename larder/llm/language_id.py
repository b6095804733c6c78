"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted with ``ftrl`` on
a bounded sample, and probabilities are calibrated by temperature scaling on a held-out split of
that sample. Prediction uses the full text and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm import tables
from larder.llm.char_ngrams import (
    N_FEATURES,
    SparseRows,
    compute_idf,
    max_vector_entries,
    tf_idf,
)
from larder.llm.columns import deterministic_uniform, with_struct_fields
from larder.llm.ftrl import Ftrl, fit_temperature, log_softmax
from larder.llm.words import struct_array, apply_text_udf

UNDETERMINED = "und"

# Each language adds at most 1 MiB to the model.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and optimiser settings for training and calibration."""

    # Maximum number of distinct texts to sample, split evenly across languages.
    max_examples: int = 6000
    # Stop sampling early if long texts could produce this many vector entries (8 bytes each).
    max_entries: int = 48_000_000
    # Hold out every nth text of each language for calibration.
    calibrate_every: int = 5
    # Augment each text with an excerpt of up to this length, so the model also learns short texts.
    excerpt_chars: int = 80
    optimiser: Ftrl = Ftrl()


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier with one row of ``weights`` per entry in ``languages``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language of each text and its probability."""
        predicted_classes = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            logits = tf_idf(texts.filter(has_letter), self.idf).times(self.weights)
            predicted_classes[has_letter] = logits.argmax(axis=1)
            scores[has_letter] = np.exp(
                log_softmax(logits / self.temperature).max(axis=1)
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        return struct_array(lang_pred=labels.take(predicted_classes), score=scores)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    If no rows remain, the model has no languages. Duplicate texts count as one example.
    """
    labelled = (
        docs.select("lang", "text").dropna().filter(F.col("text").rlike(r"\p{L}"))
    )
    lang_counts = labelled.groupBy("lang").agg(
        F.count("*").alias("n_docs"), F.approx_count_distinct("text").alias("n_texts")
    )
    lang_counts = sorted(lang_counts.take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang")
    idf = compute_idf(labelled, sum(row.n_docs for row in lang_counts))
    languages = tuple(row.lang for row in lang_counts)
    if not languages:
        return LanguageModel(languages, idf, np.zeros((0, N_FEATURES), np.float32))

    sample = _sample_by_language(
        labelled, {row.lang: row.n_texts for row in lang_counts}, config
    )
    examples, classes, train_indices, holdout_indices = _vectorize_sample(
        sample, idf, languages
    )
    weights = config.optimiser.fit(examples, classes, len(languages), train_indices)
    temperature = fit_temperature(
        examples.take(holdout_indices).times(weights), classes[holdout_indices]
    )
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the first language in code point order. Long texts are not
    truncated. Duplicate rows are preserved, existing columns with the output names are
    overwritten, and empty input yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(**broadcast_model.value).predict(texts)

    return with_struct_fields(
        docs, apply_text_udf(predict, "lang_pred string, score double", "text")
    )


def _sample_by_language(
    labelled: DataFrame, text_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Deterministically sample distinct texts per language, each in full and as an excerpt."""
    quota = max(1, config.max_examples // len(text_counts))
    # Downsample first, with a generous margin, to reduce the data to shuffle and sort.
    fractions = [F.lit((1.5 * quota + 30) / max(1, n)) for n in text_counts.values()]
    fraction = F.map_from_arrays(F.lit(list(text_counts)), F.array(*fractions))[
        F.col("lang")
    ]
    downsampled = labelled.filter(deterministic_uniform("text") < fraction).distinct()
    lang_window = Window.partitionBy("lang").orderBy("draw")
    preceding_window = lang_window.rowsBetween(Window.unboundedPreceding, -1)
    n_entries = F.zeroifnull(F.sum(max_vector_entries("text")).over(preceding_window))
    is_within_budget = n_entries < config.max_entries / len(text_counts)
    sample = (
        downsampled.withColumn("draw", deterministic_uniform("text"))
        .withColumn("place", F.row_number().over(lang_window))
        .filter(F.col("place") <= quota)
        .withColumn("has_room", is_within_budget)
        .filter("has_room")
    )

    length = F.ceil(
        config.excerpt_chars
        * (0.1 + 0.9 * deterministic_uniform("text", F.lit("length")))
    )
    max_offset = F.greatest(F.length("text") - length, F.lit(0))
    start = 1 + F.floor(max_offset * deterministic_uniform("text", F.lit("start")))
    excerpt = F.substr("text", start.cast("int"), length.cast("int"))
    return sample.select(
        "lang",
        "place",
        (F.col("place") % config.calibrate_every == 0).alias("is_held_back"),
        F.posexplode(F.array("text", excerpt)).alias("form", "text"),
    )


def _vectorize_sample(
    sample: DataFrame, idf: np.ndarray, languages: tuple[str, ...]
) -> tuple[SparseRows, np.ndarray, np.ndarray, np.ndarray]:
    """Return TF-IDF vectors, classes, and deterministically ordered train and holdout indices."""

    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = tf_idf(texts, idf)
        return struct_array(
            features=pa.ListArray.from_arrays(vectors.offsets, vectors.features),
            values=pa.ListArray.from_arrays(vectors.offsets, vectors.values),
        )

    vector = apply_text_udf(
        vectorize, "features array<int>, values array<float>", "text"
    )
    table = with_struct_fields(sample, vector).drop("text").toArrow()
    lengths = pc.list_value_length(table["features"]).to_numpy()
    entries = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    examples = SparseRows(np.cumulative_sum(lengths, include_initial=True), *entries)
    classes = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    order = pc.sort_indices(
        table, [(name, "ascending") for name in ("lang", "place", "form")]
    )
    is_holdout = table["is_held_back"].take(order).to_numpy()
    return (
        examples,
        classes,
        order.to_numpy()[~is_holdout],
        order.to_numpy()[is_holdout],
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a fixed quarter ``held_out`` from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = tables.documents(spark, data_dir).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).drop("text", "lang")
