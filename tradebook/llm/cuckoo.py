"""A set of 64-bit keys in little memory that supports deletion."""

from __future__ import annotations

import numpy as np

from tradebook.llm.words import mixed

HOMES, SLOTS = 64, 4


class CuckooFilter:
    """Holds a 32-bit mark of each key in one of two buckets.

    ``contains`` is true for every key that is in, and for one in some hundred millions of the
    others. Only keys that are in may be deleted. A full table doubles: the low bits of the marks
    then tell which half each belongs to, so that no key is needed again.
    """

    def __init__(self, table: bytes = b""):
        self.table = np.frombuffer(table, np.uint32).reshape(-1, SLOTS).copy() if table else np.zeros((HOMES, SLOTS), np.uint32)
        self._random = np.random.default_rng(1)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marks and first homes."""
        return np.maximum(keys >> np.uint64(32), 1).astype(np.uint32), (keys % HOMES).astype(np.int64)

    def _other(self, marks: np.ndarray, homes: np.ndarray) -> np.ndarray:
        return homes ^ (mixed(marks.astype(np.uint64)) % HOMES).astype(np.int64)

    def _bucket(self, marks: np.ndarray, homes: np.ndarray) -> np.ndarray:
        return homes + HOMES * (marks % (len(self.table) // HOMES)).astype(np.int64)

    def _grow(self) -> None:
        upper = (self.table // (len(self.table) // HOMES)) % 2 == 1
        self.table = np.concatenate([np.where(upper, 0, self.table), np.where(upper, self.table, 0)]).astype(np.uint32)

    def insert(self, keys: np.ndarray) -> None:
        marks, homes = self._places(keys)
        while np.count_nonzero(self.table) + len(marks) > 0.8 * self.table.size:
            self._grow()
        rounds = 0
        while len(marks):
            rounds += 1
            if rounds % 500 == 0:
                self._grow()
            bucket = self._bucket(marks, homes)
            _, now = np.unique(bucket, return_index=True)  # one newcomer for each bucket at a time
            free = self.table[bucket[now]] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), self._random.integers(0, SLOTS, len(now)))
            evicted = self.table[bucket[now], slot]
            self.table[bucket[now], slot] = marks[now]
            moved = self._other(evicted, homes[now])[evicted > 0]
            marks = np.concatenate([np.delete(marks, now), evicted[evicted > 0]])
            homes = np.concatenate([np.delete(homes, now), moved])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, homes = self._places(keys)
        both = (self._bucket(marks, homes), self._bucket(marks, self._other(marks, homes)))
        return np.logical_or(*((self.table[b] == marks[:, None]).any(axis=1) for b in both))

    def delete(self, keys: np.ndarray) -> None:
        marks, homes = self._places(keys)
        while len(marks):
            other = self._other(marks, homes)
            _, now = np.unique(np.minimum(homes, other) << 32 | marks, return_index=True)  # equal marks one by one
            first, second = (self._bucket(marks[now], h[now]) for h in (homes, other))
            bucket = np.where((self.table[first] == marks[now, None]).any(axis=1), first, second)
            found = self.table[bucket] == marks[now, None]
            self.table[bucket, found.argmax(axis=1)] *= ~found.any(axis=1)
            marks, homes = np.delete(marks, now), np.delete(homes, now)
