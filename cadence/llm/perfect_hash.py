"""Minimal perfect hashing: distinct integers to the numbers from 0 to n - 1, in about four bits a key."""

from __future__ import annotations

import numpy as np

_SPREAD, _FOLD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64((level + 1) * _SPREAD % (1 << 64))) * _FOLD
    mixed = (mixed ^ mixed >> np.uint64(32)) * _FOLD
    return (mixed ^ mixed >> np.uint64(32)) % np.uint64(size)


class PerfectHash:
    """Keys that alone fall on a place of a level's bit field stay there; the others go to the next level.

    A key's number is the count of set bits before its own, over all levels.
    """

    def __init__(self, keys: np.ndarray):
        keys, fields, self.sizes = keys.astype(np.int64).view(np.uint64), [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            places = _places(keys, len(self.sizes), size)
            alone = np.bincount(places.view(np.int64), minlength=size) == 1
            fields.append(np.packbits(alone, bitorder="little").view("<u8"))
            self.sizes.append(size)
            keys = keys[~alone[places]]
        self.words = np.concatenate(fields) if fields else np.zeros(0, np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. Keys that the hash was not built from get any number, or -1."""
        keys, out, start = keys.astype(np.int64).view(np.uint64), np.full(len(keys), -1, np.int64), 0
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            places = _places(keys[left], level, size)
            at, bit = (places >> np.uint64(6)).view(np.int64) + start, places & np.uint64(63)
            found = (self.words[at] >> bit & np.uint64(1)).astype(bool)
            lower = self.words[at] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[found]] = (self.before[at] + np.bitwise_count(lower))[found]
            left, start = left[~found], start + size // 64
        return out
