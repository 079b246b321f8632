"""NumPy views of Arrow text, for the operators that work on bytes and words inside their tasks.

Many short sequences are held end to end in one array, with ``bounds``: sequence i is ``bounds[i]:bounds[i + 1]``.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that is worked on at once. A task's memory follows from this or from its longest text, not from its input.
SLICE_BYTES = 2**19

# About as many counters are held by a task before it passes them on.
HELD_COUNTERS = 2**20


class TextBuffer(NamedTuple):
    """The bytes of several texts."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Where the words of some texts start and stop in their bytes, and which words belong to which text."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Consecutive slices of the items, each within the budget but for its last item."""
    group = sizes_to_offsets(sizes + 1)[:-1] // budget
    firsts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    return [
        slice(first, stop) for first, stop in itertools.pairwise([*firsts, len(sizes)])
    ]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``budget`` bytes in the column ``text``. No text is cut."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), budget):
            yield batch[rows]
            pa.default_memory_pool().release_unused()


def to_text_buffer(strings: pa.Array) -> TextBuffer:
    """The bytes of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary(texts: TextBuffer) -> pa.Array:
    """The reverse of :func:`to_texts`."""
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int64, copy=False)),
        pa.py_buffer(texts.data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts.bounds) - 1, buffers
    ).cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """One list for each sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers of all lists, end to end."""
    return pc.list_flatten(lists).to_numpy()


def compute_partial_counts(
    pieces: Iterable[np.ndarray], name: str
) -> Iterator[pa.RecordBatch]:
    """Partial (name, count) rows for a stream of 64-bit numbers, to be summed after a shuffle."""
    values = counts = np.zeros(0, np.int64)
    for block in _coalesce_arrays(pieces, 2 * HELD_COUNTERS):
        block.sort()
        new, bounds = run_length_encode(block)
        values = np.concatenate([values, new])
        counts = np.concatenate([counts, np.diff(bounds)])
        merged = np.argsort(values, kind="stable")
        values, bounds = run_length_encode(values[merged])
        counts = np.diff(sizes_to_offsets(counts[merged])[bounds])
        if len(values) > HELD_COUNTERS:
            yield pa.record_batch({name: values, "count": counts})
            values = counts = np.zeros(0, np.int64)
    yield pa.record_batch({name: values, "count": counts})


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of sequences with these sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each run of equal neighbours, and the runs' bounds."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    bounds = np.flatnonzero(changes)
    return values[bounds[:-1]], bounds


def concat_slices(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """One or more long slices of the values, end to end."""
    return np.concatenate(
        [
            values[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
    )


def concat_ranges(
    starts: np.ndarray | int, sizes: np.ndarray, step: int = 1
) -> np.ndarray:
    """Several arithmetic ranges, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - step * bounds[:-1], sizes) + np.arange(
        0, step * bounds[-1], step
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """At each position, the eight bytes from there on as a little-endian number. Zeros follow the last byte."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the constants of the SplitMix64 finalizer."""
    mixed = values >> 30
    mixed ^= values
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The probabilities of some log odds, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes are not space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_words(texts: TextBuffer) -> WordSpans:
    """The runs of bytes between white space."""
    inside = non_whitespace_mask(texts.data)
    continues = np.zeros(len(inside) + 1, bool)
    continues[1:-1] = inside[:-1] & inside[1:]
    continues[texts.bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(inside & ~continues[1:]) + 1,
        np.searchsorted(starts, texts.bounds),
    )


def hash_words(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """A 64-bit hash of each whole word: the sum of its eight-byte pieces, each scrambled with its place."""
    pieces = (words.stops - words.starts + 7) >> 3
    at = concat_ranges(words.starts, pieces, 8)
    left = (np.repeat(words.stops, pieces) - at).view(np.uint64)
    own_bytes = uint64_windows(texts.data)[at] << (64 - 8 * np.minimum(left, 8))
    return np.diff(
        _prefix_sums(mix64(mix64(own_bytes) + left))[sizes_to_offsets(pieces)]
    )


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, base: int
) -> np.ndarray:
    """The Rabin-Karp hashes of ``values[start:start + width]``, as polynomials in an odd base modulo 2 ** 64.

    Each is the difference of two prefix hashes, so its cost does not depend on the width.
    """
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    prefixes = _prefix_sums(values * powers)
    return mix64(
        (prefixes[starts + widths] - prefixes[starts]) * inverse_powers[starts]
    )


def _coalesce_arrays(pieces: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    waiting: list[np.ndarray] = []
    for piece in pieces:
        waiting.append(piece)
        if sum(map(len, waiting)) >= size:
            block, waiting = np.concatenate(waiting), []
            yield block
    if waiting:
        yield np.concatenate(waiting)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums
