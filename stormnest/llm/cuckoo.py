"""A cuckoo filter: compact approximate set membership that also supports removal."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """Set of 64-bit keys in a table of 16-bit tags.

    ``contains`` is true for every key that was inserted and not removed, and for about one in
    8,000 others. Only keys that are in the filter may be removed. The table doubles when it is
    full, from the keys that the caller passes to ``build`` again.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def build(cls, keys: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, len(keys)) / (SLOTS * 0.85)))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.insert(keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, stored: bytes) -> CuckooFilter:
        return cls(np.frombuffer(stored, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.asarray(keys).astype(np.int64).view(np.uint64)
        tags = (keys >> np.uint64(48)).astype(np.uint16)
        tags[tags == 0] = 1
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return tags, first, self._other(first, tags)

    def _other(self, bucket, tag):
        """The second bucket of a tag; applied twice, it gives the first again."""
        return bucket ^ (np.asarray(tag).astype(np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, first, second = self._places(keys)
        return (self.table[first] == tags[:, None]).any(1) | (self.table[second] == tags[:, None]).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """False if the table is too full, which leaves it unfit for use."""
        return all(self._insert_one(t, a, b) for t, a, b in zip(*(x.tolist() for x in self._places(keys))))

    def _insert_one(self, tag: int, first: int, second: int) -> bool:
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = tag
                return True
        bucket = second
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            tag, self.table[bucket, slot] = int(self.table[bucket, slot]), tag
            bucket = int(self._other(bucket, tag))
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = tag
                return True
        return False

    def remove(self, keys: np.ndarray) -> None:
        for tag, first, second in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (first, second):
                slots = np.flatnonzero(self.table[bucket] == tag)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break
