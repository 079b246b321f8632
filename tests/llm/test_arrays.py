from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wishlens.llm import arrays

TEXTS = st.lists(st.text("ab\x00é \n\x0b\x1c", max_size=40), min_size=1, max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(strings):
    texts = arrays.to_text_buffer(pa.array(["sliced off", *strings])[1:])
    words = arrays.find_words(texts)
    expected = [string.encode().split() for string in strings]
    actual = [
        texts.data[start:stop].tobytes()
        for start, stop in zip(words.starts, words.stops)
    ]
    assert actual == [word for text_words in expected for word in text_words]
    assert np.diff(words.bounds).tolist() == [
        len(text_words) for text_words in expected
    ]
    hashes = arrays.hash_words(texts, words).tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 2), min_size=4, max_size=60))
def test_rolling_hash_depends_only_on_window_contents(numbers):
    starts = np.arange(len(numbers) - 3)
    hashes = arrays.rolling_hashes(
        arrays.mix64(np.array(numbers, np.uint64)), starts, 4, 0x9E3779B97F4A7C15
    ).tolist()
    windows = [tuple(numbers[start : start + 4]) for start in starts]
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_batch_splitting_keeps_texts_intact(strings):
    batches = arrays.split_text_batches([pa.record_batch({"text": strings})], budget=16)
    assert [text for batch in batches for text in batch["text"].to_pylist()] == strings


def test_partial_counts_sum_to_totals_when_counter_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(arrays, "HELD_COUNTERS", 50)
    chunks = np.random.default_rng(0).integers(200, size=(30, 40))
    totals = Counter()
    for batch in arrays.compute_partial_counts(chunks, "value"):
        totals.update(dict(zip(batch["value"].to_pylist(), batch["count"].to_pylist())))
    assert totals == Counter(chunks.ravel().tolist())
