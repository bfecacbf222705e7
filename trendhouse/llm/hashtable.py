"""A numpy hash table that answers whole arrays of keys at once."""

from __future__ import annotations

import numpy as np

_EMPTY = np.uint64(2**64 - 1)


class HashTable:
    """Open addressing over distinct 64-bit keys (all but 2**64 - 1).

    Only keys that hit another key's slot are probed again.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing) -> None:
        bits = max(4, int(2 * len(keys) + 1).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self._keys = np.full(1 << bits, _EMPTY)
        self._values = np.full(1 << bits, missing, values.dtype)
        keys = keys.astype(np.uint64)
        slots = self._slot(keys)
        todo = np.arange(len(keys))
        while todo.size:
            free = todo[self._keys[slots[todo]] == _EMPTY]
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots[todo]] == keys[todo]
            self._values[slots[todo[placed]]] = values[todo[placed]]
            todo = todo[~placed]
            slots[todo] = (slots[todo] + 1) & self._mask
        self._missing = self._values.dtype.type(missing)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or the missing value."""
        slots = self._slot(keys)
        found = self._keys[slots]
        out = self._values[slots]
        todo = np.flatnonzero(found != keys)
        out[todo] = self._missing
        todo = todo[found[todo] != _EMPTY]
        while todo.size:
            slots[todo] = (slots[todo] + 1) & self._mask
            found = self._keys[slots[todo]]
            hit = found == keys[todo]
            out[todo[hit]] = self._values[slots[todo[hit]]]
            todo = todo[~hit & (found != _EMPTY)]
        return out
