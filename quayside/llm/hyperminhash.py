"""HyperMinHash sketches of sets of word shingles (Yu and Weber, "HyperMinHash", 2017).

Each shingle hash is assigned to one of ``N_BUCKETS`` buckets. A bucket stores only its minimum
hash, encoded as a 16-bit floating-point register: the leading-zero count and a short mantissa.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    RollingHash,
    HashedWords,
    lengths_to_offsets,
    is_run_start,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY = 0

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
MAX_MISS_PROBABILITY = 1e-8
# Candidates are verified unless their estimate is this many standard deviations below threshold.
ESTIMATE_DEVIATIONS = 6.5

# Number of hash bits used after the bucket bits, limited to what a double represents exactly.
_VALUE_BITS = 52

# For each bucket, the fixed order in which other buckets are probed to fill it when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(N_BUCKETS**2, dtype=np.uint64)).reshape(N_BUCKETS, -1), axis=0
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts match if their shingle Jaccard similarity is at least ``percent``."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 10 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 10 to 100, and a shingle must have a word"
            )

    @property
    def band_width(self) -> int:
        """The largest number of registers per band that satisfies ``MAX_MISS_PROBABILITY``."""
        return max(
            width
            for width in range(1, 17)
            if (1 - (self.percent / 100) ** width) ** (N_BUCKETS // width)
            <= MAX_MISS_PROBABILITY
        )

    @property
    def min_estimate(self) -> float:
        threshold = self.percent / 100
        std_dev = math.sqrt(threshold * (1 - threshold) / N_BUCKETS)
        return threshold - ESTIMATE_DEVIATIONS * std_dev - 1 / N_BUCKETS

    def links(
        self, n_shared: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
    ) -> np.ndarray:
        return 100 * n_shared >= self.percent * (n_left + n_right - n_shared)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes of each text, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields a single
    shingle, and a text with no words yields none.
    """
    words = HashedWords.of(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = RollingHash(words.hashes).of(starts, np.repeat(lengths, counts))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    is_first = is_run_start(hashes, offsets_to_segment_ids(offsets))
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers for each set from :func:`compute_shingle_sets`."""
    rows = offsets_to_segment_ids(offsets)
    buckets = hashes >> (64 - BUCKET_BITS)
    min_indices = np.flatnonzero(is_run_start(buckets, rows))
    values = hashes[min_indices] << BUCKET_BITS >> (64 - _VALUE_BITS) | 1
    fractions, n_bits = np.frexp(values.astype(np.float64))
    leading_zeros = _VALUE_BITS - n_bits
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full((len(offsets) - 1, N_BUCKETS), EMPTY, np.uint16)
    registers[rows[min_indices], buckets[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissas
    return registers


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers.

    Empty buckets are filled from other buckets so short texts do not collide on mostly empty bands
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    tagged = registers.astype(np.uint32) << BUCKET_BITS | np.arange(
        N_BUCKETS, dtype=np.uint32
    )
    rows, buckets = np.nonzero(
        (registers == EMPTY) & registers.any(axis=1, keepdims=True)
    )
    for sources in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        can_fill = registers[rows, sources[buckets]] != EMPTY
        tagged[rows[can_fill], buckets[can_fill]] = tagged[
            rows[can_fill], sources[buckets[can_fill]]
        ]
        rows = rows[~can_fill]
        buckets = buckets[~can_fill]

    n_bands = N_BUCKETS // width
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for offset in range(width):
        keys = mix64(keys ^ tagged[:, offset : n_bands * width : width])
    return keys.view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of equal registers, corrected for collisions."""
    n_equal = np.count_nonzero((other_sketches == sketch) & (sketch != EMPTY), axis=1)
    n_nonempty = np.count_nonzero(other_sketches | sketch, axis=1)
    return (n_equal - expected_collisions(size, other_sizes)) / np.maximum(
        n_nonempty, 1
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of equal registers between two disjoint sets.

    A bucket's minimum hash x is approximately exponential, with the set's load per bucket as its
    rate, and a register value covers a range of about x / (2 ln 2) / 2 ** MANTISSA_BITS.
    """
    load = size / N_BUCKETS
    other_loads = other_sizes / N_BUCKETS
    total_load = np.maximum(load + other_loads, 1 / N_BUCKETS)
    collision_factor = (
        load
        * other_loads
        / total_load**2
        * (1 - (1 + total_load) * np.exp(-total_load))
    )
    return N_BUCKETS * collision_factor / (2 * math.log(2)) / (1 << MANTISSA_BITS)
