"""A compact trie of word sequences with Elias-Fano pointers and quantised probabilities."""

from __future__ import annotations

import numpy as np

#: Taken off a count of 0, 1, 2 and 3 or more for words not seen yet.  Quarters add up exactly.
DISCOUNTS = np.array([0, 0.75, 1.0, 1.25])
#: Probabilities are kept as one byte: their base-10 logarithm in steps of 0.03 down from 0.
_STEP = 0.03


def quantise(values: np.ndarray) -> np.ndarray:
    """One byte for each probability; 0 stands for 0."""
    logs = np.log10(np.where(values > 0, values, 1))
    codes = np.clip(np.rint(-logs / _STEP) + 1, 1, 255)
    return np.where(values > 0, codes, 0).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    """The probabilities that bytes of ``quantise`` stand for."""
    table = 10 ** (-_STEP * (np.arange(256) - 1))
    table[0] = 0
    return table[codes]


class EliasFano:
    """A rising sequence of numbers in about 2 + log2(largest / length) bits each."""

    def __init__(self, values: np.ndarray) -> None:
        n, largest = len(values), int(values[-1]) if len(values) else 0
        self._low_bits = max(0, (largest // max(n, 1)).bit_length() - 1)
        kind = np.min_scalar_type((1 << self._low_bits) - 1)
        self._low = (values & ((1 << self._low_bits) - 1)).astype(kind)
        ones = (values >> self._low_bits) + np.arange(n)
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64 if n else 64, np.uint8)
        bits[ones] = 1
        self._high = np.packbits(bits, bitorder="little").view(np.uint64)
        self._before = np.cumsum(np.bitwise_count(self._high), dtype=np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these positions."""
        word = np.searchsorted(self._before, at, side="right")
        left = at - np.where(word > 0, self._before[word - 1], 0)
        bits, place = self._high[word], np.zeros(len(at), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the word until the wanted bit is alone
            ones = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            right = left >= ones
            left, place = left - ones * right, place + width * right
            bits = np.where(right, bits >> np.uint64(width), bits)
        high = word * 64 + place - at
        return high << self._low_bits | self._low[at].astype(np.int64)


class TrieLevel:
    """The words that follow each entry of the level above, with discounted probabilities.

    ``parents`` (rising) is the position of the entry above each word, ``words``
    are hashes in rising order below each parent, and ``totals`` are the counts
    of all entries above.  ``reserves`` is what the discounts leave of them.
    """

    def __init__(self, parents: np.ndarray, words: np.ndarray, counts: np.ndarray,
                 totals: np.ndarray) -> None:
        self._words = words
        sizes = np.bincount(parents, minlength=len(totals))
        self._children = EliasFano(np.append(0, np.cumsum(sizes)))
        cuts = DISCOUNTS[np.minimum(counts, 3)]
        self._codes = np.append(quantise((counts - cuts) / totals[parents]), np.uint8(0))
        self.reserves = np.bincount(parents, cuts, len(totals))

    def find(self, parents: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Positions of words below their parents; -1 for words or parents not there.

        ``sizes``: how many of the words are asked of each parent.
        """
        if not len(self._words):
            return np.full(len(words), -1)
        known = np.flatnonzero((parents >= 0) & (sizes > 0))
        first, end = np.zeros((2, len(parents)), np.int64)
        first[known] = self._children[parents[known]]
        end[known] = self._children[parents[known] + 1]
        low, end = np.repeat(first, sizes), np.repeat(end, sizes)
        high = end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):  # search among the parent's own words
            middle = (low[open_] + high[open_]) >> 1
            less = self._words[middle] < words[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        found = (low < end) & (self._words[np.minimum(low, len(self._words) - 1)] == words)
        return np.where(found, low, -1)

    def codes(self, places: np.ndarray) -> np.ndarray:
        """Quantised probabilities at positions given by ``find``."""
        return self._codes[places]
