"""Static binary fuse filters: about nine bits a key, no false negatives.

Each key has three slots in neighbouring segments of one array, and the
exclusive or of their bytes is the key's fingerprint.  Keys are placed by
repeatedly taking those that are alone in some slot and filling the slots in
the opposite order (Graf and Lemire, "Binary Fuse Filters", 2022).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starmart.llm.tables import mix


@dataclass
class FuseFilter:
    seed: int
    segment: int
    segments: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """A filter over 64-bit ``keys`` (repeats count once)."""
        keys = np.unique(keys.astype(np.uint64))
        n = max(len(keys), 2)
        segment = 1 << min(18, max(2, int(np.log(n) / np.log(3.33) + 2.25)))
        room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        segments = max(1, int(np.ceil(room / segment)) - 2)
        for seed in range(1, 1000):
            made = cls(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
            if made._fill(keys):
                return made
            segments += seed > 20
        raise RuntimeError("no seed places all keys")

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return mix(keys + np.uint64(self.seed) * np.uint64(0x9E3779B97F4A7C15))

    def _places(self, h: np.ndarray) -> np.ndarray:
        length, inside = np.uint64(self.segment), np.uint64(self.segment - 1)
        first = ((h >> np.uint64(32)) * np.uint64(self.segments * self.segment)) >> np.uint64(32)
        second = (first + length) ^ ((h >> np.uint64(18)) & inside)
        third = (first + length * np.uint64(2)) ^ (h & inside)
        return np.stack([first, second, third]).astype(np.int64)

    def _fill(self, keys: np.ndarray) -> bool:
        h = self._hash(keys)
        places, prints = self._places(h), (h ^ (h >> np.uint64(32))).astype(np.uint8)
        count = np.bincount(places.ravel(), minlength=len(self.slots))
        # The sum of the key numbers in a slot is the key itself once it is alone.
        numbers = np.tile(np.arange(len(keys)), 3)
        total = np.bincount(places.ravel(), numbers, len(self.slots)).astype(np.int64)
        layers, placed, alone = [], 0, np.flatnonzero(count == 1)
        while len(alone):
            who, at = np.unique(total[alone], return_index=True)
            layers.append((who, alone[at]))
            placed += len(who)
            gone = places[:, who].ravel()
            np.subtract.at(count, gone, 1)
            np.subtract.at(total, gone, np.tile(who, 3))
            gone = np.unique(gone)
            alone = gone[count[gone] == 1]
        if placed < len(keys):
            return False
        for who, at in reversed(layers):
            a, b, c = self.slots[places[:, who]]
            self.slots[at] = prints[who] ^ a ^ b ^ c
        return True

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the filter, and for about one other key in 256."""
        h = self._hash(keys.astype(np.uint64))
        a, b, c = self.slots[self._places(h)]
        return (a ^ b ^ c) == (h ^ (h >> np.uint64(32))).astype(np.uint8)
