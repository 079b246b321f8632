import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_conflicting_columns,
    documents,
    prose,
    make_documents,
)
from wishlens.llm.decontamination import drop_contaminated, find_contamination, winnow


def benchmark(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) - width + 1):
            if width and tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("window", [13, 6])
def test_contamination_matches_brute_force_with_many_near_matches(spark, window):
    rng = random.Random(window)
    random_texts = [
        " ".join(rng.choices(["a", "B,"], k=length))
        for length in [*range(5, 40, 2), *[120] * 60]
    ]
    items = [
        *enumerate([*random_texts[:18], *EDGE_CASE_TEXTS, "x " * 30, "y z", "z y x"]),
        (None, "q r s"),
        (3, random_texts[3]),
    ]
    texts = [
        *random_texts,
        *EDGE_CASE_TEXTS,
        "x " * 12,
        "x " * 13,
        "X-" * 50,
        "z y z y x",
        "p Q_R_S t",
        "éa éA İ ß ẞ K",
    ]
    actual = collect_sorted_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, items), window)
    )
    assert len(actual) == len(texts)
    for row, text in zip(actual, texts):
        hit_positions = [
            position for start, stop in row.spans for position in range(start, stop)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            text, items, window
        )
        assert row.n_hit == len(hit_positions)
        assert all(
            left.stop < right.start for left, right in zip(row.spans, row.spans[1:])
        )


def test_winnowing_selects_few_ngrams_but_covers_every_window(spark):
    words_df = spark.createDataFrame(
        [(prose(1, 2000), 13)], "words array<string>, guarantee int"
    )
    positions = sorted(
        row.position for row in winnow(words_df).select("position").collect()
    )
    assert len(positions) < 2000 / 3
    assert all(
        0 < right - left <= 6
        for left, right in zip([-1, *positions], [*positions, 2000 - 7])
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item_words = prose(0, 13)
    texts = [
        " ".join(prose(1, filler_length) + item_words)
        for filler_length in (247, 248, 300_000)
    ]
    docs = documents(spark, texts)
    benchmark_df = benchmark(spark, [(7, " ".join(item_words))])
    assert [
        (row.n_hit, row.contaminated)
        for row in collect_sorted_by_id(find_contamination(docs, benchmark_df))
    ] == [
        (13, True),
        (13, False),
        (13, False),
    ]
    assert (
        collect_sorted_by_id(drop_contaminated(docs, benchmark_df))
        == collect_sorted_by_id(docs)[1:]
    )


def test_rows_are_evaluated_independently(spark):
    docs = make_documents(
        spark, [(1, "leak"), (1, "leak"), (2, "fine"), (None, "a leak")]
    )
    actual = collect_sorted_by_id(
        find_contamination(docs, benchmark(spark, [(5, "leak")]))
    )
    assert [row[:3] for row in actual] == [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 0),
        (None, 2, 1),
    ]
    assert collect_sorted_by_id(
        drop_contaminated(docs, benchmark(spark, []))
    ) == collect_sorted_by_id(docs)


def test_detects_frequent_passage_without_broadcast_join(spark_without_broadcasts):
    items = [(1, " ".join(prose(0, 20))), (2, "short leak")]
    texts = [
        " ".join(prose(seed, 30) + prose(0, 10 + seed % 10)) for seed in range(1, 60)
    ] + ["a short leak"]
    docs = documents(spark_without_broadcasts, texts)
    benchmark_df = benchmark(spark_without_broadcasts, items)
    for row, text in zip(
        collect_sorted_by_id(find_contamination(docs, benchmark_df)), texts, strict=True
    ):
        n_words, hit_positions, item_ids = brute_force_contamination(text, items, 13)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
