"""The binary Golay code of length 23: every 23-bit word lies within 3 bits of one codeword."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH, CHECKS = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
# A word and its one-bit neighbours decode to this many codewords at most.
MOST_NEAR = 6


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECKS)
    return word


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the single bits, and the error pattern behind each remainder."""
    bits = np.array([_remainder(1 << i) for i in range(LENGTH)])
    errors = np.zeros(1 << CHECKS, np.int64)
    for size in (1, 2, 3):
        for places in combinations(range(LENGTH), size):
            errors[np.bitwise_xor.reduce(bits[list(places)])] = sum(1 << p for p in places)
    return bits, errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12 data bits of the codeword nearest to each 23-bit word."""
    bits, errors = _tables()
    remainder = np.zeros(words.shape, np.int64)
    for place in range(LENGTH):
        remainder ^= (words >> place & 1) * bits[place]
    return (words ^ errors[remainder]) >> CHECKS


def near_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Indices reached from each ``width``-bit word by flipping at most one bit.

    One row per word, its own index first, repeats as -1.
    """
    own = codeword_index(words)
    flips = np.sort(codeword_index(words[:, None] ^ (1 << np.arange(width))), axis=1)
    flips[:, 1:][flips[:, 1:] == flips[:, :-1]] = -1
    flips[flips == own[:, None]] = -1
    return np.concatenate([own[:, None], -np.sort(-flips, axis=1)[:, :MOST_NEAR - 1]], axis=1)
