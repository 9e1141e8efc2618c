"""Word shingling and MinHash LSH banding using one-permutation hashing.

Each shingle is hashed once. The hash selects a signature bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, "One permutation hashing", 2012). An empty bin copies the first non-empty
bin in its own random probe sequence (Shrivastava, "Optimal densification for fast and accurate
minwise hashing", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clicksieve.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    expand_run_lengths,
    make_struct_array,
    dictionary_encode_words,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a Jaccard similarity threshold of ``percent``.

    Texts are similar if their shingle sets satisfy ``100 * intersection >= percent * union``.
    A pair with similarity ``s`` shares no bucket (a false negative) with a probability of about
    ``(1 - s ** rows) ** bands``: by default 1 in 80,000 at 0.8, and 1 in 100 million at 0.85.
    """

    percent: int = 80
    words: int = 5
    bands: int = 48
    rows: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.words, self.bands, self.rows) < 1:
            raise ValueError(
                "percent must be 1 to 100, and the other settings positive"
            )

    def shingle_sets(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the distinct shingles of each text as 64-bit hashes."""
        sets = self._sorted_sets(texts)
        hashes = np.concatenate([np.empty(0, np.uint64), *sets])
        return make_list_array(
            hashes.view(np.int64),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    def signatures(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's ``n_shingles`` and ``buckets`` (one per band, empty if no words)."""
        sets = self._sorted_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        signatures = np.array(
            [self.signature(shingles) for shingles in sets if len(shingles)], np.uint64
        )
        banded = signatures.reshape(-1, self.bands, self.rows)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            buckets = _mix64(buckets * _GOLDEN_GAMMA + banded[:, :, row])
        bucket_lists = make_list_array(
            buckets.ravel().view(np.int64), lengths_to_offsets((sizes > 0) * self.bands)
        )
        return make_struct_array(n_shingles=sizes, buckets=bucket_lists)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the densified signature of a sorted, non-empty set of shingle hashes."""
        bin_edges, probes, probe_ranks = _build_densification_tables(
            self.bands * self.rows
        )
        bin_starts = shingles.searchsorted(bin_edges)
        is_filled = bin_starts < np.append(bin_starts[1:], len(shingles))
        source_bins = probes[
            probe_ranks[is_filled].min(axis=0), np.arange(len(bin_edges))
        ]
        return shingles[bin_starts[source_bins]]

    def _sorted_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        vocabulary, indices, offsets = dictionary_encode_words(pc.ascii_lower(texts))
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # Zero-pad each text so that one with too few words still yields a single, shorter shingle.
        lengths = np.diff(offsets)
        starts = lengths_to_offsets(lengths + self.words)
        text_indices, positions = expand_run_lengths(lengths)
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[starts[text_indices] + positions] = word_hashes[indices]
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.words):
            hashes = _mix64(hashes + padded[shift : shift + len(hashes)])
        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        return [
            _sorted_unique(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@lru_cache(maxsize=4)
def _build_densification_tables(bins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bins' lower edges, their probe sequences, and the inverse of each sequence.

    Column ``b`` of the last two arrays belongs to bin ``b``, which probes itself first.
    """
    bin_edges = np.array([(index << 64) // bins for index in range(bins)], np.uint64)
    random_keys = _mix64(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * _GOLDEN_GAMMA
    ).reshape(bins, bins)
    np.fill_diagonal(random_keys, 0)
    probes = random_keys.argsort(axis=0)
    return bin_edges, probes, probes.argsort(axis=0).astype(np.int16)
