"""Byte-pair-encoding tables as numpy arrays, shared by the token operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import count, islice

import numpy as np

from trendhouse.llm.hashtable import HashTable

#: Rank of a pair that no merge rule joins.
NO_MERGE = np.int32(2**31 - 1)
#: Documents encoded together: enough for whole-array work, few enough for a small worker.
DOCS_AT_ONCE = 1000


class PairTable:
    """Merge ranks of pairs of symbols, looked up for whole arrays of pairs."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        self._table = HashTable(self._key(left, right), ranks.astype(np.int32), NO_MERGE)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, NO_MERGE where there is no rule."""
        return self._table.get(self._key(left, right))


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[np.arange(len(shift)) + shift]


class PieceIds:
    """Token ids of text pieces, each distinct piece encoded once.

    ``encode`` takes a list of new pieces and returns their ids (one flat
    array) and the number of ids of each.  The memory is bounded: beyond
    ``limit`` pieces the table starts afresh with the next batch.
    """

    def __init__(self, encode, limit: int = 500_000) -> None:
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict = defaultdict(count().__next__)
        self._starts = self._lengths = np.empty(0, np.int64)
        self._flat = np.empty(0, np.int32)

    def encode(self, texts: Iterable[list]) -> list[np.ndarray]:
        """The ids of each text, given as its list of pieces."""
        if len(self._numbers) > self._limit:
            self._clear()
        number = self._numbers.__getitem__
        rows = [np.fromiter(map(number, pieces), np.int64, len(pieces)) for pieces in texts]
        known = len(self._starts)
        if len(self._numbers) > known:
            ids, lengths = self._encode(list(islice(self._numbers, known, None)))
            starts = len(self._flat) + np.cumsum(lengths) - lengths
            self._flat = np.concatenate([self._flat, ids.astype(np.int32)])
            self._starts = np.concatenate([self._starts, starts])
            self._lengths = np.concatenate([self._lengths, lengths])
        return [gather(self._flat, self._starts[row], self._lengths[row]) for row in rows]
