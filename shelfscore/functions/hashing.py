"""Vectorized 64-bit integer hashing for NumPy arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MULTIPLIER, SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to each value.

    Hashing a seed plus successive multiples of ``GOLDEN`` yields a pseudorandom sequence.
    """
    values = (values ^ values >> 30) * FIRST_MULTIPLIER
    values = (values ^ values >> 27) * SECOND_MULTIPLIER
    return values ^ values >> 31
