"""Per-document features for near-duplicate detection: shingles, sketches, LSH bands and parity bitmaps."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

from shelfscore.functions.hashing import GOLDEN, mix_hash

EMPTY_BIN = np.iinfo(np.uint64).max
ROUND_SHIFT = 48
PARITY_BITS_PER_SHINGLE = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. The number of LSH bands is chosen so that a pair
    exactly at the threshold is missed with probability about ``miss_rate``; more similar pairs are
    missed less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows_per_band: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to achieve ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.rows_per_band))
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The decimal threshold as an exact (numerator, denominator) pair, to avoid rounding in comparisons."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def shingles(self, data: bytes) -> set[tuple[bytes, ...]]:
        """Return the full set of word shingles."""
        words = data.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, data: bytes) -> np.ndarray:
        """Return the sorted, deduplicated 64-bit hashes of the shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, data.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for shift in range(1, width):
            hashes = (hashes ^ hashes >> 29) * GOLDEN + word_hashes[
                shift : shift + len(hashes)
            ]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def summarise(
        self, data: bytes
    ) -> tuple[bytes, int, np.ndarray | None, bytes | None]:
        """Return the shingle set's digest, size, per-band buckets and parity bitmap (the last two None if empty)."""
        hashes = self.shingle_hashes(data)
        digest = xxhash.xxh3_128_digest(hashes.tobytes())
        if not len(hashes):
            return digest, 0, None, None
        sketch = fast_sketch(hashes, self.bands * self.rows_per_band)
        bin_hashes = mix_hash(sketch + np.arange(len(sketch), dtype=np.uint64) * GOLDEN)
        buckets = bin_hashes.reshape(-1, self.rows_per_band).sum(axis=1).view(np.int64)
        return digest, len(hashes), buckets, parity_bitmap(hashes)


def fast_sketch(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Sketch a non-empty set using "Fast Similarity Sketching" (Dahlgaard, Knudsen and Thorup 2017).

    Each round hashes every element to a value and a random bin. A bin keeps the minimum value from
    the earliest round that hit it. After ``num_bins`` rounds, each further round assigns all elements
    to one fixed bin, so no bin stays empty. Two sketches match in a bin with probability equal to the
    Jaccard similarity, and the number of matching bins satisfies Chernoff bounds even for tiny sets.
    """
    sketch = np.full(num_bins, EMPTY_BIN)
    rounds_per_batch = math.ceil(num_bins * (math.log(num_bins) + 1) / len(hashes))
    for first_round in range(0, 2 * num_bins, rounds_per_batch):
        rounds = np.arange(
            first_round,
            min(first_round + rounds_per_batch, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        round_hashes = mix_hash(hashes + rounds * GOLDEN)
        bin_indices = np.where(
            rounds < num_bins,
            (round_hashes & 0xFFFFFFFF) * num_bins >> 32,
            rounds % num_bins,
        )
        values = rounds << ROUND_SHIFT | round_hashes >> (64 - ROUND_SHIFT)
        np.minimum.at(sketch, bin_indices.ravel().view(np.int64), values.ravel())
        if sketch.max() != EMPTY_BIN:
            break
    return sketch


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Return a bitmap of power-of-two length where a bit is set if an odd number of elements hash to it."""
    num_bits = max(64, 1 << (PARITY_BITS_PER_SHINGLE * len(hashes)).bit_length())
    counts = np.bincount(
        (mix_hash(hashes) & (num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1, bitorder="little").tobytes()


def symmetric_difference_lower_bound(
    left_bitmap: int, left_bits: int, right_bitmap: int, right_bits: int
) -> int:
    """Return a lower bound on the symmetric difference size: each differing bit implies at least one element."""
    diff_bits = left_bitmap ^ right_bitmap
    width = max(left_bits, right_bits)
    min_width = min(left_bits, right_bits)
    while width > min_width:
        width //= 2
        diff_bits = (diff_bits >> width) ^ (diff_bits & ((1 << width) - 1))
    return diff_bits.bit_count()
