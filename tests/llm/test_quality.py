import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_conflicting_columns,
    documents,
    prose,
    make_documents,
)
from wishlens.llm import arrays, convnet
from wishlens.llm.quality import drop_low_quality, fit_quality_model, score_quality


def generate_text(seed, good, length=80):
    """Generate synthetic text, adding punctuation noise when ``good`` is false."""
    return (" " if good else "!! ").join(prose(seed, length))


def labels(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, quality int")
    )


@pytest.mark.parametrize("size", [0, 1, 68, 69, 70, 133, 134, 1000])
def test_chunks_cover_every_convolution_window(size):
    data = (
        np.random.default_rng(size).integers(255, size=size).astype(np.uint8).tobytes()
    )
    chunks, bounds = convnet.chunk_texts(
        arrays.to_text_buffer(pa.array([b"before", data, b"after"]))
    )
    doc_chunks = [
        chunk.tobytes().rstrip(b"\xff") for chunk in chunks[bounds[1] : bounds[2]]
    ]
    assert doc_chunks and all(chunk in data for chunk in doc_chunks)
    assert all(
        any(data[i : i + convnet.FILTER_BYTES] in chunk for chunk in doc_chunks)
        for i in range(size)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = convnet.ConvNet(
        *(
            param + 0.1 * rng.normal(size=param.shape)
            for param in convnet.init_weights(rng)
        )
    )
    chunks = rng.integers(256, size=(6, convnet.CHUNK_BYTES)).astype(np.uint8)
    texts = arrays.TextBuffer(chunks.ravel(), np.arange(7) * convnet.CHUNK_BYTES)
    targets = np.array([0, 1] * 3)

    def compute_loss(name, delta):
        scores = convnet.predict_proba(
            net._replace(**{name: getattr(net, name) + delta}), texts
        )
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, grad in convnet.compute_gradients(net, chunks, targets)._asdict().items():
        step = 1e-3 * grad / np.linalg.norm(grad)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * np.sum(grad * step), rel=0.03
        )


def test_model_trains_deterministically_and_scores_full_documents(spark):
    texts = [generate_text(seed, good=seed % 2) for seed in range(60)] + [None]
    labels_df = labels(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(61)),
            (0, 0),
            (1, None),
            (None, 1),
            (99, 1),
        ],
    )
    model = fit_quality_model(
        documents(spark, texts), labels_df, sample_documents=40, steps=100
    )
    refit_model = fit_quality_model(
        documents(spark, texts, partitions=1), labels_df, sample_documents=40, steps=100
    )
    assert all(map(np.array_equal, model, refit_model))

    noisy_tail_text = generate_text(70, True, 5000) + generate_text(71, False, 200_000)
    rows = [
        (0, generate_text(72, True)),
        (0, generate_text(72, True)),
        (1, noisy_tail_text),
        (None, generate_text(73, False)),
    ]
    docs = make_documents(spark, rows)
    assert [
        row.predicted for row in collect_sorted_by_id(score_quality(docs, model))
    ] == [1, 1, 0, 0]
    assert (
        collect_sorted_by_id(drop_low_quality(docs, model))
        == collect_sorted_by_id(docs)[:2]
    )

    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_quality(documents(spark, EDGE_CASE_TEXTS), model)
        )
    ]
    assert scores[0] == pytest.approx(scores[1]) and all(
        0 <= score <= 1 for score in scores
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert {
        row[1:]
        for row in score_quality(
            docs, fit_quality_model(docs, labels(spark, []))
        ).collect()
    } == {(0.5, 1)}
