import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    make_documents,
)
from wishlens.llm import context_mixing
from wishlens.llm.lm_scoring import (
    MAX_FREQUENT_NGRAMS,
    fit_context_model,
    compute_ngram_costs,
    score_documents,
)
from wishlens.llm.unigram import unigram_scores

TRAINING = [
    *EDGE_CASE_TEXTS,
    "x" * 50,
    *(" ".join(prose(seed, 400, vocabulary=300)) for seed in range(40)),
]


def normalize_text(text):
    return (
        b"".join(word + b" " for word in (text or "").encode().lower().split()) + b"\n"
    )


def reference_ngrams(text):
    padded = b"\n" * 5 + normalize_text(text)
    return np.array(
        [
            int.from_bytes(padded[start : start + 6], "little")
            for start in range(len(padded) - 5)
        ]
    )


def compute_local_bit_costs(model, ngrams):
    """Compute bit costs in a single process, using n-gram counts from all training texts."""
    ngram_counts = np.unique(
        np.concatenate([reference_ngrams(text) for text in TRAINING]),
        return_counts=True,
    )
    return context_mixing.compute_bit_costs(
        context_mixing.count_contexts(*ngram_counts, range(6)), model.mixer, ngrams
    )


def get_bit_contexts(ngram):
    """Return (context, leading bits, bit) for each bit of the n-gram's last byte and each context length."""
    *history, byte = int(ngram).to_bytes(6, "little")
    bits = f"{byte:08b}"
    return [
        [(bytes(history[start:]), bits[:index], int(bits[index])) for start in range(6)]
        for index in range(8)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(documents(spark, TRAINING))


def test_model_counts_all_training_ngrams(model):
    assert dict(model.grams.collect()) == Counter(
        ngram for text in TRAINING for ngram in reference_ngrams(text).tolist()
    )


def test_context_counts_do_not_collide(spark):
    # Use synthetic random letters so that nearly every long context is unique.
    letters = "".join(
        np.random.default_rng(0).choice(list("abcdefghijklmnopqrstuvwxyz"), 20_500)
    )
    training_text = letters[:20_000]
    texts = [letters[:500], letters[20_000:]]
    counts = Counter(
        key
        for ngram in reference_ngrams(training_text)
        for keys in get_bit_contexts(ngram)
        for key in keys
    )

    def compute_cost(keys):
        odds = [
            (counts[*context, bit] + 0.3) / (counts[*context, 1 - bit] + 0.3)
            for *context, bit in keys
        ]
        return math.log2(1 + math.prod(odds) ** (-1 / 6))

    equal_weight_model = fit_context_model(documents(spark, [training_text]))._replace(
        mixer=context_mixing.init_mixer()
    )
    expected = [
        sum(
            compute_cost(keys)
            for ngram in reference_ngrams(text)
            for keys in get_bit_contexts(ngram)
        )
        for text in texts
    ]
    scores = collect_sorted_by_id(
        score_documents(documents(spark, texts), equal_weight_model)
    )
    assert [row.bits for row in scores] == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("context", [b"\n\n\n\n\n", b"w12 w", b"never"])
def test_next_byte_probabilities_sum_to_one(spark, model, context):
    ngrams = [
        (int.from_bytes(context + bytes([byte]), "little"),) for byte in range(256)
    ]
    costs = compute_ngram_costs(
        spark.createDataFrame(ngrams, "gram bigint"), model
    ).collect()
    assert sum(2**-row.bits for row in costs) == pytest.approx(1, abs=1e-4)


def test_online_learning_approaches_source_entropy_on_unseen_text(model):
    ngrams = reference_ngrams(" ".join(prose(1000, 5000, vocabulary=300)))
    trained_bits_per_word = compute_local_bit_costs(model, ngrams).sum() / 5000
    baseline_bits_per_word = (
        compute_local_bit_costs(
            model._replace(mixer=context_mixing.init_mixer()), ngrams
        ).sum()
        / 5000
    )
    assert (
        math.log2(300)
        < trained_bits_per_word
        < min(baseline_bits_per_word, 1.1 * math.log2(300))
    )


@pytest.mark.parametrize("frequent_grams", [300, MAX_FREQUENT_NGRAMS])
def test_document_scores_sum_all_ngram_costs(spark, model, frequent_grams):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "w1 W2\n" * 200_000 + "the end"]),
        (None, "w7"),
        (None, "w7"),
    ]
    scores = collect_sorted_by_id(
        score_documents(make_documents(spark, rows), model, frequent_grams)
    )
    for row, (doc_id, text) in zip(scores, rows, strict=True):
        ngrams, counts = np.unique(reference_ngrams(text), return_counts=True)
        bits = compute_local_bit_costs(model, ngrams) @ counts
        n_bytes = len(normalize_text(text))
        assert row[:2] == (doc_id, n_bytes)
        assert row[2:] == pytest.approx(
            (bits, bits / n_bytes, -bits * math.log10(2)), rel=1e-5
        )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores_df = score_documents(
        documents(spark, EDGE_CASE_TEXTS), fit_context_model(documents(spark, []))
    )
    assert {row.bits_per_byte for row in scores_df.collect()} == {8}


@pytest.mark.parametrize(
    "training, frequent_words", [(TRAINING, 300), (TRAINING, 2**21), ([], 300)]
)
def test_unigram_scores_match_brute_force(spark, training, frequent_words):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training for token in tokenize(text))
    rows = [*enumerate([*TRAINING[:12], "W1 unseen w1"]), (None, "w2"), (None, "w2")]
    scores = collect_sorted_by_id(
        unigram_scores(
            make_documents(spark, rows), documents(spark, training), frequent_words
        )
    )
    for row, (doc_id, text) in zip(scores, rows, strict=True):
        token_counts = [counts[token] for token in tokenize(text)]
        assert row[:4] == (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        probabilities = [
            (count + 1) / (counts.total() + len(counts) + 1) for count in token_counts
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, probabilities)))
