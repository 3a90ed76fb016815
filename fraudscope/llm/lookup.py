"""A small open-addressing hash table over numpy arrays, for looking up many 64-bit keys at once inside a task."""

from __future__ import annotations

import numpy as np

from fraudscope.llm.textbatch import mix

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


class KeyTable:
    """Maps distinct keys to their index in the given array; `find` returns -1 for others."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(4, int(np.ceil(np.log2(len(keys) * 2 + 1))))
        self.shift, self.mask = np.uint64(64 - bits), np.uint64((1 << bits) - 1)
        self.keys = np.full(1 << bits, EMPTY, dtype=np.uint64)
        self.index = np.full(1 << bits, -1, dtype=np.int32)
        waiting, at = np.arange(len(keys), dtype=np.int32), mix(keys) >> self.shift
        while len(waiting):
            free = self.keys[at] == EMPTY
            self.keys[at[free]] = keys[waiting[free]]
            placed = self.keys[at] == keys[waiting]
            self.index[at[placed]] = waiting[placed]
            waiting, at = waiting[~placed], (at[~placed] + np.uint64(1)) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = mix(keys) >> self.shift
        held = self.keys[at]
        out = self.index[at]
        lost = np.flatnonzero((held != keys) & (held != EMPTY))
        while len(lost):
            at_lost = (at[lost] + np.uint64(1)) & self.mask
            at[lost] = at_lost
            held = self.keys[at_lost]
            out[lost] = self.index[at_lost]
            lost = lost[(held != keys[lost]) & (held != EMPTY)]
        return out
