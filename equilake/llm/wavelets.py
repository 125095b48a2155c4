"""A wavelet matrix: counts and places of symbols in a long array, by rank queries."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector that counts the ones before any place in constant time."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        rest = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & rest)


class WaveletMatrix:
    """An array of symbols below ``2 ** width``, stored as one bit vector for each of their bits.

    The highest bits come first. Each further vector holds the next bits in the
    order that puts zeros of the bit before in front of its ones, so a symbol's
    occurrences lie side by side in the end.
    """

    def __init__(self, symbols: np.ndarray, width: int):
        self.length = len(symbols)
        self.levels: list[tuple[int, Bits, int]] = []
        for bit in reversed(range(width)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), int(len(ones) - np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank_from(self, least: int, place: np.ndarray) -> np.ndarray:
        """How many symbols of at least ``least`` stand before each place.

        Wherever ``least`` has a zero bit, all symbols with a one there are greater:
        their ranks are added up, level by level.
        """
        start, end = np.zeros_like(place), place
        total = np.zeros_like(place)
        for bit, bits, zeros in self.levels:
            ones = bits.ones(start), bits.ones(end)
            if least >> bit & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                total += ones[1] - ones[0]
                start, end = start - ones[0], end - ones[1]
        return total + end - start

    def rank(self, low: int, high: int | None, place: np.ndarray) -> np.ndarray:
        """How many symbols from ``low`` up to, but not including, ``high`` stand before each place."""
        found = self.rank_from(low, place)
        return found if high is None else found - self.rank_from(high, place)

    def select(self, low: int, high: int | None, count: np.ndarray) -> np.ndarray:
        """The place of the symbol number ``count`` (from 0) of those between ``low`` and ``high``, by bisection on ranks.

        Without so many symbols it is the length of the array.
        """
        first, last = np.zeros_like(count), np.full_like(count, self.length)
        for _ in range(self.length.bit_length()):
            middle = (first + last) >> 1
            enough = self.rank(low, high, np.minimum(middle + 1, self.length)) > count
            last = np.where(enough, middle, last)
            first = np.where(enough, first, np.minimum(middle + 1, last))
        return last
