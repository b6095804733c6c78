"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.bloom import BloomFilter
from larder.llm.stop_words import STOP_WORDS
from larder.llm.words import (
    Words,
    hash_strings,
    list_array,
    apply_text_udf,
    hash_windows,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# A template with fewer literal words would match any numeric table, so it is hashed verbatim.
MIN_LITERALS = 3

# Numbers that are commonly spelled out in questions.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, money and proportion. Full names also match with a plural s.
_UNIT_NAMES = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint
    quart gallon second minute hour day week month year cent dollar euro rupee degree""".split()
_UNIT_SYMBOLS = """mm cm m km inch inches foot feet ft yd mi mph kph mg g kg oz lb lbs ml l sec min h
    hr hrs $ € £ ¥ usd eur gbp yen % percent °""".split()
UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_SYMBOLS]

# Regex replacements applied before splitting on whitespace. "1,000.5" stays one word, "5kg" becomes
# two, and in scripts without spaces each character becomes a word.
_SPACING_RULES = (
    (r"(\d)[.,](\d)", r"\1·\2"),
    (r"(\d)(\pL)", r"\1 \2"),
    (r"[\p{Sc}%°\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "),
    (r"[^\pL\pM\pN\p{Sc}%°· ]+", " "),
)


@dataclass(frozen=True)
class Templates:
    """The words of a batch of texts, with each word's kind and the hash of its lowercase form."""

    words: Words
    kinds: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lexicon: BloomFilter) -> "Templates":
        """Classify the words in ``texts`` using a lexicon from ``build_benchmark_lexicon``.

        A name is a word that never appears in lowercase in the benchmark and is capitalised in the
        text or the benchmark. Each benchmark word therefore keeps its kind if a copy changes case.
        """
        words, lowered, hashes, is_capitalised = _build_vocabulary(texts)
        is_common_word = lexicon.may_hold(hashes) | _is_in(lowered, sorted(STOP_WORDS))
        is_name = ~is_common_word & (is_capitalised | lexicon.may_hold(~hashes))
        starts_with_digit = _to_numpy_mask(
            pc.utf8_is_numeric(pc.utf8_slice_codeunits(lowered, 0, 1))
        )
        is_number = starts_with_digit | _is_in(lowered, NUMBER_WORDS)
        kinds = np.select(
            [is_number, _is_in(lowered, UNITS), is_name], [NUMBER, UNIT, NAME]
        )
        return cls(words, kinds.astype(np.uint8)[words.ids], hashes[words.ids])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and template hash of each window of ``width`` words."""
        starts = self.words.window_starts(width)
        is_literal = self.kinds == LITERAL
        literal_cumsum = np.cumulative_sum(
            is_literal, dtype=np.int32, include_initial=True
        )
        has_min_literals = (
            literal_cumsum[starts + width] - literal_cumsum[starts] >= MIN_LITERALS
        )
        template_hashes = hash_windows(
            np.where(is_literal, self.values, self.kinds), width
        )
        verbatim_hashes = hash_windows(self.values, width)
        return starts, np.where(
            has_min_literals, template_hashes[starts], verbatim_hashes[starts]
        )

    def slot_values(self, starts: np.ndarray, width: int) -> pa.ListArray:
        """Return the hashes of the words that fill each window's placeholders."""
        indices = starts[:, None] + np.arange(width)
        window, offset = np.nonzero(self.kinds[indices] != LITERAL)
        return list_array(
            self.values[indices[window, offset]].view(np.int64), window, len(starts)
        )


def build_benchmark_lexicon(items: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the word hashes in ``text``, bit-inverted for capitalised words."""

    def extract_entries(texts: pa.Array) -> pa.Array:
        words, _, hashes, is_capitalised = _build_vocabulary(texts)
        cased_hashes = np.where(is_capitalised, ~hashes, hashes).view(np.int64)
        return list_array(cased_hashes[words.ids], words.owner, words.n_texts)

    entries = items.select(
        F.explode(apply_text_udf(extract_entries, "array<long>", "text")).alias("entry")
    )
    return BloomFilter.of(entries, "entry")


def _build_vocabulary(
    texts: pa.Array,
) -> tuple[Words, pa.Array, np.ndarray, np.ndarray]:
    """Return the words, plus each distinct word's lowercase form, hash and capitalisation flag."""
    for pattern, replacement in _SPACING_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = Words.of(texts)
    # Case-fold via uppercase so that "ß" and final sigma match their uppercase spellings.
    lowered = pc.replace_substring(
        pc.utf8_lower(pc.utf8_upper(words.distinct)), "ß", "ss"
    )
    is_capitalised = _to_numpy_mask(
        pc.utf8_is_upper(pc.utf8_slice_codeunits(words.distinct, 0, 1))
    )
    return words, lowered, hash_strings(lowered), is_capitalised


def _is_in(words: pa.Array, value_set: list[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(words, pa.array(value_set, words.type)))


def _to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
