import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    make_documents,
)
from wishlens.llm.minhash import MinHash
from wishlens.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_near_dedup(texts, is_candidate_pair=lambda left_id, right_id: True):
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for (left_id, left), (right_id, right) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
            and is_candidate_pair(left_id, right_id)
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(count):
    """Generate texts by inserting a few words into earlier ones, so many pairs are near the Jaccard threshold."""
    rng, variants = random.Random(1), [prose(0, 90)]
    for index in range(count):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(1, 4)):
            words.insert(rng.randrange(len(words)), f"edit{index}")
        variants.append(words)
    rng.shuffle(variants)
    return [" ".join(words) for words in variants]


def test_connected_components_match_brute_force(spark):
    base = prose(1, 44)
    long_doc = prose(2, 100_000)
    boilerplate = prose(3, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(120),
        *(
            " ".join(words)
            for words in (base, base[:34], base[11:], long_doc, long_doc[9000:])
        ),
        *(" ".join(boilerplate + prose(seed, seed // 3)) for seed in range(10, 100)),
    ]
    assert collect_sorted_by_id(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_near_dedup(texts)


def test_star_edges_preserve_connectivity_within_lsh_buckets(spark):
    texts = generate_near_duplicates(150)
    minhash = MinHash(bands=1, rows=1)
    buckets = minhash.buckets(minhash.shingle_sets(pa.array(texts)))[:, 0]
    bucket_components = brute_force_near_dedup(
        texts, lambda left_id, right_id: buckets[left_id] == buckets[right_id]
    )
    true_labels = [label for _, _, label, _ in brute_force_near_dedup(texts)]
    actual_labels = [
        row.component_id
        for row in collect_sorted_by_id(
            find_near_duplicates(documents(spark, texts), minhash)
        )
    ]
    assert all(
        actual_labels[doc_id] == actual_labels[label]
        for doc_id, _, label, _ in bucket_components
    )
    assert all(
        true_labels[doc_id] == true_labels[label]
        for doc_id, label in enumerate(actual_labels)
    )


def test_preserves_columns_repeated_rows_and_null_ids(spark):
    docs = make_documents(
        spark, [(1, "a b"), (1, "a b"), (2, "A  b"), (3, ""), (4, None), (None, "a b")]
    )
    assert collect_sorted_by_id(drop_near_duplicates(docs)) == [
        row for row in collect_sorted_by_id(docs) if row.doc_id != 2
    ]


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    minhash = MinHash(shingle_words=1)
    word_lists = [
        [f"{pair_id}-{index}" for index in range(size)] for pair_id in range(60)
    ]
    texts = [
        " ".join(words[:length])
        for words in word_lists
        for length in (size, size * 3 // 4)
    ]
    shingle_sets = minhash.shingle_sets(pa.array(texts))
    signatures = minhash.signatures(shingle_sets)
    buckets = minhash.buckets(shingle_sets)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.02)
    assert not np.any(signatures[:-2] == signatures[2:])
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def test_sharding_preserves_large_exact_and_near_duplicate_clusters(
    spark_without_broadcasts,
):
    original = prose(1, 200)
    duplicate_text = " ".join(prose(2, 50))
    variants = [
        " ".join([*original[:index], "changed", *original[index + 1 :]])
        for index in range(0, 200, 4)
    ]
    texts = [
        *variants,
        *[duplicate_text] * 40,
        *[None] * 30,
        *(" ".join(prose(seed, 30)) for seed in range(3, 13)),
    ]
    rows = collect_sorted_by_id(
        find_near_duplicates(documents(spark_without_broadcasts, texts), shard_rows=2)
    )
    assert [row.component_id for row in rows] == [0] * 50 + [50] * 40 + list(
        range(90, 130)
    )
