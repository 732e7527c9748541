"""A minimal perfect hash over 64-bit keys, built and read in whole arrays."""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys (xor-shift and multiply steps)."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys one to one onto 0..n-1 in constant expected time.

    Each level is a table twice as large as the keys that reach it.  Keys that
    hit a place alone stay; the others go on to the next level.  A key's number
    is the count of taken places before its own.
    """

    def __init__(self, taken: np.ndarray, level_sizes: np.ndarray):
        self.taken, self.level_sizes = taken, level_sizes
        self.before = np.cumsum(taken) - taken

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            place = (mix(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        taken = np.concatenate(levels) if levels else np.zeros(0, bool)
        return cls(taken, np.array([len(x) for x in levels], np.int64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not built in gets -1 or any number."""
        found, base = np.full(len(keys), -1, np.int64), 0
        todo = np.arange(len(keys))
        for level, size in enumerate(self.level_sizes):
            place = base + (mix(keys[todo], level) % np.uint64(size)).astype(np.int64)
            hit = self.taken[place]
            found[todo[hit]] = self.before[place[hit]]
            todo, base = todo[~hit], base + int(size)
        return found
