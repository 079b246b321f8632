import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    make_documents,
)
from wishlens.llm import substring_dedup
from wishlens.llm.substring_dedup import remove_repeated_passages


def brute_force_substring_dedup(texts, width):
    tokenized = [(text or "").encode().split() for text in texts]
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for words, doc_windows in zip(tokenized, windows):
        removed = {
            pos
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for pos in range(i, i + width)
        }
        yield len(words), sorted(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


@pytest.fixture(params=["few buckets", "many buckets", "buckets split in the tasks"])
def layout(request, monkeypatch):
    if request.param != "few buckets":
        monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_BUCKET", 10_000)
    if request.param == "buckets split in the tasks":
        monkeypatch.setattr(substring_dedup, "MOST_DIRECT_BUCKETS", 8)


@pytest.mark.usefixtures("layout")
@pytest.mark.parametrize("width", [8, 35])
def test_removed_words_match_brute_force(spark, width):
    rng = random.Random(width)
    shared_passage = prose(0, width)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(["a", "A", "é\n"], k=60)) for _ in range(30)),
        *(
            " ".join(prose(seed, seed % 4) + shared_passage + prose(-seed, seed % 3))
            for seed in range(1, 30)
        ),
        " ".join(shared_passage[:-1]),
        "x " * width,
        "y " * (width + 1),
        " ".join(prose(99, 120_000) + shared_passage),
    ]
    rng.shuffle(texts)
    rows = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), width)
    )
    for row, expected in zip(
        rows, brute_force_substring_dedup(texts, width), strict=True
    ):
        removed = [pos for start, stop in row.spans for pos in range(start, stop)]
        assert (row.n_words, removed, row.text.encode().split()) == expected
        assert row.n_removed == len(removed)
        assert all(
            left.stop < right.start for left, right in zip(row.spans, row.spans[1:])
        )


def test_preserves_whitespace_and_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "p q r"),
        (1, "p q r"),
        (2, " one\n\na b\tc  two\n"),
        (3, None),
        (None, "three a b c"),
    ]
    assert [
        (row.doc_id, row.text)
        for row in collect_sorted_by_id(
            remove_repeated_passages(make_documents(spark, rows), 3)
        )
    ] == [
        (1, ""),
        (1, ""),
        (2, " one\n\ntwo\n"),
        (3, ""),
        (None, "three "),
    ]
