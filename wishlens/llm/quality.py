"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its 3,000 weights are then serialized with the
tasks, which score every document in full in a single pass with no shuffle.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wishlens.llm import arrays, convnet
from wishlens.llm.corpus import text_or_empty
from wishlens.scaling.ranking import first_per_group

SAMPLE_DOCUMENTS = 8192
SAMPLE_CHUNKS = 32
TRAINING_STEPS = 800


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chunks: int = SAMPLE_CHUNKS,
    steps: int = TRAINING_STEPS,
) -> convnet.ConvNet:
    """Train a classifier on (doc_id, quality) labels, where 1 is good and 0 is bad. Text is the only feature.

    Samples up to ``sample_documents`` labelled documents by ID hash, and up to ``sample_chunks`` evenly spaced
    chunks from the full text of each (at most 18 MB with the defaults). The model is independent of the input
    partitioning.

    Null labels and IDs are ignored. If an ID has multiple labels or texts, the minimum of each is used. With no
    training data, the model scores every document 0.5.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_documents)
    )
    labelled_docs = docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = (
        first_per_group(labelled_docs, ["doc_id"], [F.col("text")])
        .mapInArrow(
            functools.partial(_sample_chunks, most=sample_chunks),
            "doc_id bigint, quality int, chunks binary",
        )
        .collect()
    )
    sample.sort()
    chunks = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, convnet.CHUNK_BYTES)
        for row in sample
    ]
    return convnet.train(
        chunks, np.array([row.quality for row in sample], np.float32), steps
    )


def quality_score(model: convnet.ConvNet) -> Column:
    """Return the probability that ``text`` is high quality. Supports any text length and treats null as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = arrays.split_text_batches([pa.record_batch({"text": texts})])
        scores = [
            convnet.predict_proba(model, arrays.to_text_buffer(batch["text"]))
            for batch in batches
        ]
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return score(text_or_empty())


def score_quality(docs: DataFrame, model: convnet.ConvNet) -> DataFrame:
    """Score each row independently and return (doc_id, score, predicted).

    ``predicted`` is 1 if the score is at least 0.5. Null text is treated as empty, and texts are never truncated.
    IDs are passed through, including nulls and duplicates. Extra columns are ignored, and empty input produces
    empty output.
    """
    scored = docs.select("doc_id", quality_score(model).alias("score"))
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def drop_low_quality(
    docs: DataFrame, model: convnet.ConvNet, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with all input columns."""
    return docs.filter(quality_score(model) >= min_score)


def _sample_chunks(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        chunks, offsets = convnet.chunk_texts(arrays.to_text_buffer(batch["text"]))
        sampled_chunks = [
            doc_chunks[
                np.linspace(0, len(doc_chunks) - 1, min(most, len(doc_chunks)))
                .round()
                .astype(int)
            ].tobytes()
            for doc_chunks in np.split(chunks, offsets[1:-1])
        ]
        yield batch.select(["doc_id", "quality"]).append_column(
            "chunks", pa.array(sampled_chunks, pa.binary())
        )
