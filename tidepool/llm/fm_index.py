"""FM-index over integer sequences: a Burrows-Wheeler transform held in a wavelet tree.

All searches are batched: one call moves every pattern one symbol further.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.uint64)
    size = 1
    while True:
        following = np.zeros(len(rank), np.uint64)
        following[:-size] = rank[size:] + np.uint64(1)
        pairs = rank << np.uint64(32) | following
        order = np.argsort(pairs)
        pairs = pairs[order]
        rank[order] = np.cumsum(np.r_[False, pairs[1:] != pairs[:-1]], dtype=np.uint64)
        size *= 2
        if size >= len(rank) or rank[order[-1]] == len(rank) - 1:
            return order


class WaveletTree:
    """Rank queries over small integers, one bit vector per bit of the symbols.

    Each level keeps the bits packed into 64-bit words beside the number of ones before
    each word, and moves symbols with a zero bit before those with a one (the wavelet
    tree's levels laid out as a matrix).
    """

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            packed[:(len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.levels.append((bit, words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where ``end`` lands in the last level on the way of ``symbol``.

        Differences between places count the symbol's occurrences.
        """
        for bit, words, before, zeros in self.levels:
            word, rest = end >> 6, (end & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            end = np.where(symbol >> bit & 1, zeros + ones, end - ones)
        return end


class FMIndex:
    """Backward search over one sequence of symbols."""

    def __init__(self, sequence: np.ndarray):
        self.alphabet, text = np.unique(sequence, return_inverse=True)
        self.suffixes = suffix_order(text)
        self.tree = WaveletTree(text[self.suffixes - 1], len(self.alphabet) - 1)
        self.starts = np.r_[0, np.cumsum(np.bincount(text, minlength=len(self.alphabet)))]
        self.origin = self.tree.place(np.arange(len(self.alphabet)), np.zeros(len(self.alphabet), np.int64))
        self.text = text

    def search(self, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the ``length`` symbols before each of ``ends`` in the sequence."""
        symbol = self.text[ends - 1]
        low, high = self.starts[symbol], self.starts[symbol + 1]
        for back in range(2, length + 1):
            symbol = self.text[ends - back]
            base = self.starts[symbol] - self.origin[symbol]
            low, high = base + self.tree.place(symbol, low), base + self.tree.place(symbol, high)
        return low, high


def least_in_ranges(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest of ``values`` in each range; ranges are equal or apart."""
    begins, which = np.unique(low, return_inverse=True)
    stops = np.zeros(len(begins), np.int64)
    stops[which] = high
    edges = np.stack([begins, stops], 1).ravel()
    return np.minimum.reduceat(np.r_[values, values[-1:]], edges)[::2][which]
