"""Identify languages with bit-sliced Bloom filters of their n-grams.

Each language has a Bloom filter of its typical byte n-grams. The filters are stored transposed: a slot holds one bit
per language, so ANDing an n-gram's slots gives a bitmask of all languages that contain it. A document's matches are
counted per language and corrected for that filter's false positive rate, and the highest-scoring language is predicted.
N-grams are counted over all training documents, and the filters are sized to hold every typical n-gram.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wishlens.llm import arrays
from wishlens.llm.corpus import text_or_empty
from wishlens.scaling.scratch import materialize, release

UNDETERMINED = "und"
NGRAM_SIZES = (3, 5)

# Each filter has at least 2 ** 21 bits, and at least ``BITS_PER_GRAM`` per n-gram of the language with the most n-grams.
SLOT_BITS, BITS_PER_GRAM = 21, 8

# An n-gram's slots are the low bits of its 64-bit hash, rotated by a further ``SLOT_BITS`` for each probe.
NUM_HASHES = 3

# An n-gram, however rare, is typical of a language unless its relative frequency in another is at least this many
# times as high. This filters out quotations and boilerplate.
DOMINANCE_RATIO = 4

# Each language adds a filter of 256 KiB or more to the model.
MAX_LANGUAGES = 256

# Maps all non-letter ASCII bytes to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters. Bit ``i % 8`` of ``slices[i // 8, slot]`` belongs to language ``i``."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageFilters:
    """Fit one Bloom filter per language on all (text, lang) rows with a non-null label. Duplicate rows each count.

    Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled = docs.filter("lang IS NOT NULL").select("lang", text_or_empty())
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = sorted(counts.groupBy("lang").agg(F.sum("count")).take(max_languages + 1))
    if len(totals) > max_languages:
        raise ValueError(f"More than {max_languages} languages")

    language_lookup = docs.sparkSession.createDataFrame(
        [(index, *total) for index, total in enumerate(totals)],
        "language int, lang string, total bigint",
    )
    typical_ngrams = materialize(
        counts.join(F.broadcast(language_lookup), "lang")
        .withColumn("share", F.expr("count / total"))
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .filter(f"share * {DOMINANCE_RATIO} > top_share")
        .select("language", "gram")
    )
    max_ngrams = max(
        (count for _, count in typical_ngrams.groupBy("language").count().collect()),
        default=1,
    )
    num_slots = 2 ** max(SLOT_BITS, (BITS_PER_GRAM * max_ngrams - 1).bit_length())
    shifts = [probe * SLOT_BITS for probe in range(NUM_HASHES)]
    slot_exprs = [
        f"(shiftrightunsigned(gram, {shift}) | shiftleft(gram, {-shift % 64})) & {num_slots - 1}"
        for shift in shifts
    ]
    bitmap_words = (
        typical_ngrams.selectExpr(
            "language", f"explode(array({', '.join(slot_exprs)})) AS slot"
        )
        .groupBy("language", F.expr("slot >> 6 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits"))
        .toArrow()
    )
    release(counts, typical_ngrams)
    return _build_bit_sliced_filters(
        [lang for lang, _ in totals], bitmap_words, num_slots
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each row, classified independently on its full text.

    The score is the fraction of the text's n-grams that are typical of the language, corrected for false positives.
    Ties are broken by language name, ascending. Texts that are null or have no letters get ``und`` with a score of 0,
    as do all texts if the model has no languages. Ids are passed through, even if null or duplicated. Other columns
    are ignored, and empty input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    schema = "doc_id bigint, lang_pred string, score double"
    return texts.mapInArrow(
        functools.partial(_identify_batches, filters=filters), schema
    )


def estimate_ngram_containment(
    filters: LanguageFilters, strings: pa.Array
) -> np.ndarray:
    """Return an unbiased estimate of the fraction of each text's n-grams contained in each language."""
    hits = np.zeros((len(strings), len(filters.languages)))
    totals = np.zeros((len(strings), 1))
    for hashes, offsets in _grams(strings):
        totals[:, 0] += np.diff(offsets)
        slots = [
            _rotate_right(hashes, probe * SLOT_BITS) & (filters.slices.shape[1] - 1)
            for probe in range(NUM_HASHES)
        ]
        masks = functools.reduce(
            np.bitwise_and, (filters.slices.take(slot, axis=1) for slot in slots)
        )
        for lang_index in range(len(filters.languages)):
            hits[:, lang_index] += _popcounts(
                masks[lang_index // 8] & (1 << lang_index % 8), offsets
            )
    return (hits / np.maximum(totals, 1) - filters.false_positive_rates) / (
        1 - filters.false_positive_rates
    )


def _rotate_right(hashes: np.ndarray, shift: int) -> np.ndarray:
    return (hashes >> shift | hashes << -shift % 64).view(np.int64)


def _build_bit_sliced_filters(
    languages: list[str], bitmap_words: pa.Table, num_slots: int
) -> LanguageFilters:
    filters = np.zeros((len(languages), num_slots // 64), "<i8")
    filters[bitmap_words["language"].to_numpy(), bitmap_words["word"].to_numpy()] = (
        bitmap_words["bits"].to_numpy()
    )
    slices = np.zeros((-(-len(languages) // 8), num_slots), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_index, packed in enumerate(filters):
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        slices[lang_index // 8] |= bits << lang_index % 8
        fill_ratios[lang_index] = bits.mean()
    return LanguageFilters(languages, slices, fill_ratios**NUM_HASHES)


def _grams(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, offsets) for each n-gram size, after lower-casing words and surrounding them with single spaces."""
    texts = arrays.to_text_buffer(pc.utf8_lower(strings))
    data = np.insert(_BYTE_NORMALIZATION_TABLE.take(texts.data), texts.bounds, 0x20)
    repeated_spaces = np.flatnonzero((data[:-1] == 0x20) & (data[1:] == 0x20))
    # Adjacent texts share the space that separates them.
    text_offsets = texts.bounds + np.arange(len(texts.bounds))
    text_offsets -= np.searchsorted(repeated_spaces, text_offsets)
    byte_windows = arrays.uint64_windows(np.delete(data, repeated_spaces))
    for length in NGRAM_SIZES:
        counts = np.maximum(np.diff(text_offsets) + 2 - length, 0)
        ngrams = arrays.concat_slices(
            byte_windows << 64 - 8 * length, text_offsets[:-1], counts
        )
        yield arrays.mix64(ngrams | length), arrays.sizes_to_offsets(counts)


def _popcounts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the nonzero flags in each segment delimited by ``offsets``."""
    packed = np.append(np.packbits(flags, bitorder="little"), np.uint8(0))
    full_byte_counts = arrays.sizes_to_offsets(np.bitwise_count(packed))[offsets >> 3]
    return np.diff(
        full_byte_counts
        + np.bitwise_count(packed[offsets >> 3] & ((1 << (offsets & 7)) - 1))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            chunks = arrays.split_text_batches(
                [batch.filter(pc.equal(batch["lang"], lang))]
            )
            ngrams = (
                hashes.view(np.int64)
                for chunk in chunks
                for hashes, _ in _grams(chunk["text"])
            )
            for counts in arrays.compute_partial_counts(ngrams, "gram"):
                yield counts.add_column(0, "lang", pa.repeat(lang, len(counts)))


def _identify_batches(
    batches: Iterator[pa.RecordBatch], filters: LanguageFilters
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([UNDETERMINED, *filters.languages])
    for batch in arrays.split_text_batches(batches):
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.column_stack(
            [
                np.where(has_letter, -np.inf, np.inf),
                estimate_ngram_containment(filters, batch["text"]),
            ]
        )
        top_score = np.where(has_letter, scores.max(axis=1).clip(0, 1), 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(scores.argmax(1)),
                "score": top_score,
            }
        )
