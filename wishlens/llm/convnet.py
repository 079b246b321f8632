"""A small byte-level convolutional network, implemented in NumPy.

Each text is split into overlapping chunks. The bytes of each chunk are embedded, convolved with learned filters and
max-pooled. A hidden layer maps the pooled features to a chunk logit, and the text's logit is the mean over its
chunks. Pooling per chunk also lets the network detect repetition, since repeated words activate few filters.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wishlens.llm import arrays

EMBEDDING = 4
FILTER_BYTES = 6
FILTERS = 32
HIDDEN = 32

# Adjacent chunks overlap enough that every window of ``FILTER_BYTES`` bytes falls within a single chunk.
CHUNK_STRIDE = 64
CHUNK_BYTES = CHUNK_STRIDE + FILTER_BYTES - 1

# Pads texts that are shorter than a chunk. This byte never occurs in UTF-8.
_PADDING = 0xFF

# Bytes in a class start with similar embeddings, so a few examples generalize to all uppercase or punctuation.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    string.punctuation,
    chr(_PADDING),
)

_CHUNKS_PER_STEP = 256
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02


class ConvNet(NamedTuple):
    """The network's weights, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def chunk_texts(texts: arrays.TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks, one per row, and per-text offsets. Each text's last chunk is aligned to its end."""
    sizes = np.diff(texts.bounds)
    last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    starts = np.minimum(
        arrays.concat_ranges(0, counts, CHUNK_STRIDE), np.repeat(last_starts, counts)
    )
    padded = np.concatenate([texts.data, np.full(CHUNK_BYTES, _PADDING, np.uint8)])
    chunks = sliding_window_view(padded, CHUNK_BYTES)[
        starts + np.repeat(texts.bounds[:-1], counts)
    ]
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(sizes, counts)[:, None]] = _PADDING
    return chunks, arrays.sizes_to_offsets(counts)


def predict_proba(net: ConvNet, texts: arrays.TextBuffer) -> np.ndarray:
    """Predict the probability of label 1 for each text, using all of its chunks."""
    chunks, offsets = chunk_texts(texts)
    logits = []
    for block in np.array_split(chunks, len(chunks) // 2048 + 1):
        pooled = np.full((FILTERS, len(block)), -np.inf, np.float32)
        for window in _embedding_windows(net, block):
            np.maximum(pooled, net.filters @ window, out=pooled)
        logits.append(net.output @ _hidden_activations(net, pooled) + net.output_bias)
    return arrays.sigmoid(
        np.add.reduceat(np.concatenate(logits), offsets[:-1], dtype=np.float64)
        / np.diff(offsets)
    )


def train(
    samples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
) -> ConvNet:
    """Fit the network with Adam, giving each chunk its text's label. With no samples, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    net = init_weights(rng)
    if not len(samples):
        return net
    chunks = np.concatenate(samples)
    offsets = arrays.sizes_to_offsets(np.array([len(sample) for sample in samples]))
    first_moments = [np.zeros_like(param) for param in net]
    second_moments = [np.zeros_like(param) for param in net]
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(samples), size=_CHUNKS_PER_STEP)
        chunk_indices = rng.integers(offsets[text_indices], offsets[text_indices + 1])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        grads = compute_gradients(net, chunks[chunk_indices], labels[text_indices])
        for param, grad, first_moment, second_moment in zip(
            net, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return net


def init_weights(rng: np.random.Generator) -> ConvNet:
    """Initialize the weights randomly, with the biases and output layer set to zero."""
    class_ids = np.zeros(256, int)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        class_ids[list(map(ord, chars))] = class_id
    class_embeddings = rng.normal(size=(EMBEDDING, len(_BYTE_CLASSES) + 1))
    params = (
        0.5 * class_embeddings[:, class_ids] + 0.3 * rng.normal(size=(EMBEDDING, 256)),
        rng.normal(size=(FILTERS, FILTER_BYTES * EMBEDDING))
        / np.sqrt(FILTER_BYTES * EMBEDDING),
        rng.normal(size=(HIDDEN, FILTERS)) / np.sqrt(FILTERS),
        np.zeros((HIDDEN, 1)),
        np.zeros(HIDDEN),
        np.zeros(1),
    )
    return ConvNet(*(param.astype(np.float32) for param in params))


def compute_gradients(net: ConvNet, chunks: np.ndarray, labels: np.ndarray) -> ConvNet:
    """Compute the gradients of the mean log loss over the chunks."""
    feature_maps = net.filters @ _embedding_windows(net, chunks)
    pooled = feature_maps.max(axis=0)
    max_positions = feature_maps.argmax(axis=0)
    hidden = _hidden_activations(net, pooled)

    grad_logits = (
        arrays.sigmoid(net.output @ hidden + net.output_bias) - labels
    ) / len(chunks)
    grad_hidden = np.outer(net.output, grad_logits) * (hidden > 0)
    grad_pooled = net.hidden.T @ grad_hidden
    # Max pooling propagates gradients only to the bytes in each filter's argmax window.
    max_windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
        np.arange(len(chunks)), max_positions
    ]
    bins = max_windows + 256 * np.arange(FILTERS * FILTER_BYTES).reshape(
        FILTERS, 1, FILTER_BYTES
    )
    grad_by_byte = np.bincount(
        bins.ravel(), np.repeat(grad_pooled, FILTER_BYTES), FILTERS * FILTER_BYTES * 256
    )
    grad_by_byte = grad_by_byte.reshape(FILTERS * FILTER_BYTES, 256)
    return ConvNet(
        embedding=net.filters.reshape(-1, EMBEDDING).T @ grad_by_byte,
        filters=(grad_by_byte @ net.embedding.T).reshape(FILTERS, -1),
        hidden=grad_hidden @ pooled.T,
        hidden_bias=grad_hidden.sum(axis=1, keepdims=True),
        output=hidden @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _embedding_windows(net: ConvNet, chunks: np.ndarray) -> np.ndarray:
    """Return a sliding-window view of the embedded bytes, with shape (positions, filter inputs, chunks)."""
    embedded = (
        net.embedding.take(chunks.T, axis=1)
        .transpose(1, 0, 2)
        .reshape(CHUNK_BYTES * EMBEDDING, len(chunks))
    )
    return sliding_window_view(embedded, FILTER_BYTES * EMBEDDING, axis=0)[
        ::EMBEDDING
    ].transpose(0, 2, 1)


def _hidden_activations(net: ConvNet, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(net.hidden @ pooled + net.hidden_bias, 0)
