import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_sorted_by_id,
    add_conflicting_columns,
    make_documents,
)
from wishlens.llm.language import (
    NUM_HASHES,
    SLOT_BITS,
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    estimate_ngram_containment,
)

# Synthetic languages. There are more than eight, so each Bloom filter slot needs more than one byte.
ALPHABETS = [
    "abc",
    "cde",
    "efg",
    "ghi",
    "ijk",
    "klm",
    "mno",
    "opq",
    "äöü",
    "абв",
    "日本語",
]


def generate_text(lang_index, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[lang_index], k=4)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(index, 500) + " " + generate_text(0, 20), f"l{index:02}")
        for index in range(len(ALPHABETS))
    ]
    rows += [
        (None, "l00"),
        ("", "mute"),
        ("zzz", None),
        ("twin", "t2"),
        ("twin", "t1"),
        ("twin", "t1"),
    ]
    return add_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_identifies_language_of_typical_and_edge_case_texts(spark, training):
    cases = [
        *(
            (generate_text(index, 5, seed=1).upper(), f"l{index:02}")
            for index in range(len(ALPHABETS))
        ),
        (generate_text(1, 20_000) + " " + generate_text(2, 200_000), "l02"),
        ("Twin!", "t1"),
        *((text, "und") for text in (None, "", " \n", "123 !? 😀 €")),
    ]
    rows = [*enumerate(text for text, _ in cases), (None, "twin"), (None, "twin")]
    predictions = collect_sorted_by_id(
        identify_languages(make_documents(spark, rows), fit_language_filters(training))
    )
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases] + [
        "t1",
        "t1",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )


def test_bloom_filters_grow_to_retain_rare_ngrams(spark):
    random_text = "".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=400_000)
    )
    rows = [(f"{random_text} абвгд", "varied"), (generate_text(8, 100), "other")]
    filters = fit_language_filters(
        spark.createDataFrame(rows, "text string, lang string")
    )
    predictions = collect_sorted_by_id(
        identify_languages(
            make_documents(spark, [(0, "абвгд"), (1, random_text)]), filters
        )
    )
    assert [row[1:] for row in predictions] == [("varied", 1), ("varied", 1)]
    assert (
        filters.slices.shape[1] > 2**SLOT_BITS
        and filters.false_positive_rates.max() < 0.04
    )


def test_containment_estimate_corrects_for_false_positives():
    rng = np.random.default_rng(0)
    fill_ratios = np.array([0.1, 0.8])
    slices = np.packbits(
        rng.random((2, 2**SLOT_BITS)) < fill_ratios[:, None], axis=0, bitorder="little"
    )
    text = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 50_000))
    containment = estimate_ngram_containment(
        LanguageFilters(["sparse", "full"], slices, fill_ratios**NUM_HASHES),
        pa.array([text]),
    )
    assert containment[0] == pytest.approx([0, 0], abs=0.02)


def test_fit_raises_when_max_languages_is_exceeded(training):
    with pytest.raises(ValueError, match="languages"):
        fit_language_filters(training, max_languages=3)
