"""Minimal perfect hashing of one shard's 128-bit digests, using a cascade of bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

import numpy as np

from patronage.llm.arrays import splitmix64

_CELLS_PER_KEY = 2
# Each level places about 60% of the remaining keys, so distinct keys never reach this limit.
_MAX_LEVELS = 100


class PerfectHash:
    """Maps n distinct keys, given as rows of two 64-bit columns, to unique slots from 0 to n - 1.

    At each level, keys that hash to a cell without collision are placed there, and the rest move to the next
    level. A key's slot is the number of occupied cells before its own.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[np.ndarray] = []
        remaining = keys
        while len(remaining):
            if len(self._levels) == _MAX_LEVELS:
                raise ValueError(
                    "two keys are equal, so they cannot have slots of their own"
                )
            num_cells = _CELLS_PER_KEY * len(remaining)
            cells = self._cells(remaining, len(self._levels), num_cells)
            self._levels.append(np.bincount(cells, minlength=num_cells) == 1)
            remaining = remaining[~self._levels[-1][cells]]
        self._owners = np.empty_like(keys)
        self._owners[self._probe(keys)] = keys

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key, or -1 if the key is not in the table."""
        slots = self._probe(keys)
        found = np.flatnonzero(slots >= 0)
        slots[found[(self._owners[slots[found]] != keys[found]).any(axis=1)]] = -1
        return slots

    @staticmethod
    def _cells(keys: np.ndarray, level: int, num_cells: int) -> np.ndarray:
        hashes = splitmix64(
            splitmix64(keys[:, 0], level) ^ keys[:, 1].astype(np.uint64), level
        )
        return (hashes % np.uint64(num_cells)).astype(np.int64)

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        offset = 0
        for level, occupied in enumerate(self._levels):
            cells = self._cells(keys[remaining], level, len(occupied))
            ranks = np.cumsum(occupied)
            is_hit = occupied[cells]
            slots[remaining[is_hit]] = offset + ranks[cells[is_hit]] - 1
            remaining = remaining[~is_hit]
            offset = offset + ranks[-1]
        return slots
