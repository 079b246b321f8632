"""Compute shingle sets and one-permutation MinHash LSH buckets for a batch of texts."""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wishlens.llm import arrays

_SHINGLE_BASE = 0x9E3779B97F4A7C15
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts with Jaccard similarity s share no bucket with probability (1 - s ** rows) ** bands. With the defaults,
    this false negative rate is 2e-6 at the threshold and 5e-9 at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5

    def shingle_sets(self, strings: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        texts = arrays.to_text_buffer(pc.ascii_lower(strings))
        words = arrays.find_words(texts)
        word_counts = np.diff(words.bounds)
        widths = np.clip(word_counts, 1, self.shingle_words)
        shingle_counts = word_counts - widths + 1
        starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
        word_hashes = arrays.hash_words(texts, words)
        hashes = arrays.rolling_hashes(
            word_hashes, starts, np.repeat(widths, shingle_counts), _SHINGLE_BASE
        )
        return [
            arrays.run_length_encode(np.sort(shingles))[0]
            for shingles in np.split(
                hashes.view(np.int64), np.cumsum(shingle_counts)[:-1]
            )
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a signature of ``bands * rows`` bins for each set. Each shingle is hashed once, into one bin.

        Each empty bin is filled from the first non-empty bin in its own random probe sequence, which is the same for
        all sets (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing").
        """
        num_bins = self.bands * self.rows
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = np.concatenate(shingle_sets).view(np.uint64)
        bin_indices = np.repeat(np.arange(len(shingle_sets)) * num_bins, sizes) + (
            (hashes >> 32) * num_bins >> 32
        ).view(np.int64)
        min_hashes = np.full(len(shingle_sets) * num_bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(min_hashes, bin_indices, hashes >> 1)

        densified = min_hashes.copy()
        empty_bins = np.flatnonzero(
            (min_hashes == _EMPTY_BIN) & np.repeat(sizes > 0, num_bins)
        )
        for probe_offsets in self._donor_hops:
            if not len(empty_bins):
                break
            densified[empty_bins] = probed_hashes = min_hashes[
                empty_bins + probe_offsets[empty_bins % num_bins]
            ]
            empty_bins = empty_bins[probed_hashes == _EMPTY_BIN]
        return densified.reshape(len(shingle_sets), num_bins)

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per band for each set."""
        banded = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self.rows, self.bands
        )
        keys = arrays.mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.rows):
            keys = arrays.mix64(keys + banded[:, row])
        return keys.view(np.int64)

    @functools.cached_property
    def _donor_hops(self) -> np.ndarray:
        """Offsets from each bin to the bin it probes during densification, indexed by (attempt, bin)."""
        num_bins = self.bands * self.rows
        sort_keys = arrays.mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
        ).reshape(num_bins, num_bins)
        return np.argsort(sort_keys, axis=0) - np.arange(num_bins)
