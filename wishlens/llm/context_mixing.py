"""A bitwise context-mixing language model, implemented in NumPy.

Follows Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression", with logistic mixing. Each bit
of a byte is predicted from the counts of zeros and ones seen after the same 0, 1, ... ``ORDER`` bytes and the same
leading bits. The logits are summed with weights gated on how often the longest context was seen, and an adaptive
probability map (APM) refines the sum. The weights and the APM are learned online from each prediction's error.

The model operates on n-grams: a byte and the ``ORDER`` bytes before it, packed into one integer with the oldest byte
least significant.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wishlens.llm import arrays

ORDER = 5
PREDICTORS = ORDER + 1

# Text is normalized to lowercase words, each followed by a space, then one END marker. It is also left-padded with END.
SPACE, END = 0x20, 0x0A

_COUNT_LEVELS = 8
_PSEUDO_COUNT = np.float32(0.3)
_MAP_KNOTS = 25
_MAX_LOGIT = 16
_WEIGHT_RATE, _MAP_RATE = 0.06, 0.05
_GRAMS_PER_STEP, _GRAMS_PER_BLOCK = 512, 2048
_NGRAM_SENTINEL = -1

_BIT_DEPTHS = np.arange(8)[:, None]


class Mixer(NamedTuple):
    """Mixing weights indexed by predictor and gate, and APM logit corrections indexed by bit depth and knot."""

    weights: np.ndarray
    corrections: np.ndarray


class ContextCounts(NamedTuple):
    """The distinct (context, byte) pairs of one context length as sorted integers, and prefix sums of their counts."""

    pairs: np.ndarray
    sums: np.ndarray


class _BitCounts(NamedTuple):
    """One predictor's match and mismatch counts per distinct pair and bit, and each n-gram's index into the pairs."""

    counts: np.ndarray
    places: np.ndarray


class _Prediction(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    knots: np.ndarray
    fractions: np.ndarray
    mixed: np.ndarray
    refined: np.ndarray


def init_mixer() -> Mixer:
    """Create a mixer with uniform weights and zero corrections."""
    n_gates = (PREDICTORS + 1) * _COUNT_LEVELS
    return Mixer(
        np.full((PREDICTORS, n_gates), 1 / PREDICTORS, np.float32),
        np.zeros(8 * _MAP_KNOTS, np.float32),
    )


def extract_ngrams(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for every byte of each normalized text, and the per-text offsets."""
    texts = arrays.to_text_buffer(
        pc.binary_join_element_wise(pc.ascii_lower(strings.cast(pa.string())), "", " ")
    )
    words = arrays.find_words(texts)
    sizes = words.stops - words.starts + 1
    normalized = texts.data.copy()
    keep_mask = arrays.non_whitespace_mask(texts.data)
    normalized[words.stops], keep_mask[words.stops] = SPACE, True
    offsets = arrays.sizes_to_offsets(sizes)[words.bounds]
    stream = np.insert(normalized[keep_mask], np.repeat(offsets, ORDER), END)
    starts = offsets[:-1] + ORDER * np.arange(len(strings))
    counts = np.diff(offsets) + 1
    ngrams = arrays.concat_slices(arrays.uint64_windows(stream), starts, counts) & (
        256**PREDICTORS - 1
    )
    return ngrams.view(np.int64), arrays.sizes_to_offsets(counts)


def count_contexts(
    ngrams: np.ndarray, occurrences: np.ndarray, orders: Iterable[int]
) -> list[ContextCounts]:
    """Compute exact next-byte counts per context, for each context length in ``orders``."""
    contexts = []
    for order in orders:
        pairs = _context_byte_pairs(ngrams, order)
        sort_order = np.argsort(pairs)
        unique_pairs, offsets = arrays.run_length_encode(pairs[sort_order])
        contexts.append(
            ContextCounts(
                unique_pairs, arrays.sizes_to_offsets(occurrences[sort_order])[offsets]
            )
        )
    return contexts


def compute_bit_costs(
    contexts: Sequence[ContextCounts], mixer: Mixer, ngrams: np.ndarray
) -> np.ndarray:
    """Compute the negative log-likelihood, in bits, of each n-gram's last byte."""
    bit_counts = _compute_bit_counts(contexts, ngrams)
    bits = np.zeros(len(ngrams))
    for block in np.array_split(
        np.arange(len(ngrams)), len(ngrams) // _GRAMS_PER_BLOCK + 1
    ):
        logits = _predict(mixer, bit_counts, ngrams, block, own_count=0).refined.astype(
            np.float64
        )
        bits[block] = np.log2(1 + np.exp(-_bit_signs(ngrams[block]) * logits)).sum(
            axis=0
        )
    return bits


def fit_mixer(
    contexts: Sequence[ContextCounts], ngrams: np.ndarray, occurrences: np.ndarray
) -> Mixer:
    """Fit a mixer with one online AdaGrad pass over n-grams that are already counted in ``contexts``.

    Predictions use leave-one-out counts; otherwise the longest context would always dominate.
    """
    bit_counts = _compute_bit_counts(contexts, ngrams)
    mixer = init_mixer()
    weights, corrections = mixer
    weight_sq_grads = np.ones(weights.shape)
    correction_sq_grads = np.ones(corrections.shape)
    shuffled = np.argsort(arrays.mix64(ngrams.view(np.uint64)))
    for batch in np.array_split(shuffled, len(ngrams) // _GRAMS_PER_STEP + 1):
        pred = _predict(mixer, bit_counts, ngrams, batch, own_count=1)
        targets = _bit_signs(ngrams[batch]) > 0

        errors = occurrences[batch] * (targets - arrays.sigmoid(pred.mixed))
        grads = np.stack(
            [
                _sum_by_index(pred.gates, errors * inputs, weights.shape[1])
                for inputs in pred.inputs
            ]
        )
        weight_sq_grads += grads**2
        weights += _WEIGHT_RATE * grads / np.sqrt(weight_sq_grads)

        errors = occurrences[batch] * (targets - arrays.sigmoid(pred.refined))
        grads = _sum_by_index(
            pred.knots, errors * (1 - pred.fractions), len(corrections)
        )
        grads += _sum_by_index(
            pred.knots + 1, errors * pred.fractions, len(corrections)
        )
        correction_sq_grads += grads**2
        corrections += _MAP_RATE * grads / np.sqrt(correction_sq_grads)
    return mixer


class NgramCostTable:
    """A linear-probing hash table that maps up to ``capacity`` distinct n-grams to their costs in bits."""

    def __init__(self, ngrams: np.ndarray, bits: np.ndarray, capacity: int):
        self._mask = 2 ** (2 * capacity - 1).bit_length() - 1
        self._grams = np.full(self._mask + 1, _NGRAM_SENTINEL, np.int64)
        self._bits = np.zeros(self._mask + 1, np.float32)
        slots = self._first_places(ngrams)
        while len(ngrams):
            is_empty = self._grams[slots] == _NGRAM_SENTINEL
            self._grams[slots[is_empty]] = ngrams[is_empty]
            inserted = self._grams[slots] == ngrams
            self._bits[slots[inserted]] = bits[inserted]
            ngrams = ngrams[~inserted]
            bits = bits[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost of each n-gram (0 if missing) and the sorted indices of the missing n-grams."""
        slots = self._first_places(ngrams)
        slot_keys = self._grams.take(slots)
        pending = np.flatnonzero(slot_keys != ngrams)
        while len(pending := pending[slot_keys[pending] != _NGRAM_SENTINEL]):
            slots[pending] = next_slots = (slots[pending] + 1) & self._mask
            slot_keys[pending] = next_keys = self._grams.take(next_slots)
            pending = pending[next_keys != ngrams[pending]]
        return self._bits.take(slots), np.flatnonzero(slot_keys == _NGRAM_SENTINEL)

    def _first_places(self, ngrams: np.ndarray) -> np.ndarray:
        return arrays.mix64(ngrams.view(np.uint64)).view(np.int64) & self._mask


def _context_byte_pairs(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Pack each n-gram's last byte into the low 8 bits, with the ``order`` preceding bytes in the higher bits."""
    return (ngrams & (256**ORDER - 1)) >> 8 * (ORDER - order) << 8 | ngrams >> 8 * ORDER


def _compute_bit_counts(
    contexts: Sequence[ContextCounts], ngrams: np.ndarray
) -> list[_BitCounts]:
    """Count matches and mismatches for each bit of each n-gram's last byte, per context length.

    Bytes with the same context and leading bits are contiguous in sort order, so each further bit splits their range.
    """
    bit_counts = []
    for order, (pairs, sums) in enumerate(contexts):
        keys, inverse = np.unique(
            _context_byte_pairs(ngrams, order), return_inverse=True
        )
        low = sums[pairs.searchsorted(keys & ~255)]
        high = sums[pairs.searchsorted(keys | 255, "right")]
        counts = np.empty((len(keys), 2, 8), np.float32)
        for depth, shift in enumerate(reversed(range(8))):
            middle = sums[pairs.searchsorted((keys >> shift | 1) << shift)]
            is_one = (keys >> shift & 1) > 0
            total = high - low
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
            counts[:, 0, depth], counts[:, 1, depth] = high - low, total - (high - low)
        bit_counts.append(_BitCounts(counts, inverse))
    return bit_counts


def _predict(
    mixer: Mixer,
    bit_counts: Sequence[_BitCounts],
    ngrams: np.ndarray,
    indices: np.ndarray,
    own_count: int,
) -> _Prediction:
    batch_counts = np.stack(
        [counts[inverse[indices]] for counts, inverse in bit_counts]
    )
    matches, mismatches = np.ascontiguousarray(batch_counts.transpose(2, 0, 3, 1))
    matches -= own_count
    inputs = _bit_signs(ngrams[indices]) * np.log(
        (matches + _PSEUDO_COUNT) / (mismatches + _PSEUDO_COUNT)
    )

    totals = matches + mismatches
    is_seen = totals > 0
    longest_total = np.where(is_seen, totals, totals[0]).min(axis=0)
    gates = is_seen.sum(axis=0) * _COUNT_LEVELS + np.minimum(
        np.frexp(longest_total)[1], _COUNT_LEVELS - 1
    )
    mixed = (
        (mixer.weights.take(gates, axis=1) * inputs)
        .sum(axis=0)
        .clip(-_MAX_LOGIT, _MAX_LOGIT)
    )

    knot_pos = (mixed + _MAX_LOGIT) * ((_MAP_KNOTS - 2) / (2 * _MAX_LOGIT))
    knots = _BIT_DEPTHS * _MAP_KNOTS + knot_pos.astype(np.int64)
    fractions = knot_pos - np.floor(knot_pos)
    lower = mixer.corrections.take(knots)
    upper = mixer.corrections.take(knots + 1)
    return _Prediction(
        inputs,
        gates,
        knots,
        fractions,
        mixed,
        mixed + lower + fractions * (upper - lower),
    )


def _bit_signs(ngrams: np.ndarray) -> np.ndarray:
    """Map each bit of each n-gram's last byte to 1 (set) or -1 (unset), most significant bit first."""
    return ((ngrams >> (8 * ORDER + 7 - _BIT_DEPTHS)) & 1).astype(np.float32) * 2 - 1


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices.ravel(), values.ravel(), size)
