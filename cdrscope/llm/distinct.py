"""Values worked out once for each distinct piece of text.

Corpora repeat their words, so a worker encodes or scores a word when it first
meets it and looks it up afterwards.  A full table forgets the pieces that it met
only once, and a worker keeps one table at a time; this bounds memory and never
changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from cdrscope.llm.text import gather, string_hashes

MAX_PIECES = 1_200_000

_in_use: list[ValueTable] = []


def release() -> None:
    """Free the table that an earlier job left in this worker; for jobs that need memory and no table."""
    for table in _in_use:
        table.clear()
    _in_use.clear()
    pa.default_memory_pool().release_unused()


class ValueTable:
    """Rows of numbers for pieces, from ``compute(new_pieces) -> array (n, width)``.

    Pieces are told apart by 64-bit hashes (digests, if they are long), which take
    far less memory than the strings.  ``repack`` may renew the rows that are left when others are forgotten.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = MAX_PIECES,
                 repack: Callable[[np.ndarray], np.ndarray] | None = None):
        self._compute, self._limit, self._repack = compute, limit, repack
        self.clear()

    def clear(self) -> None:
        self._rows: np.ndarray | None = None
        self._met = np.zeros(0, np.uint8)
        self._size = 0
        # Sorted hashes with the rows they belong to: many old ones, and a few new ones.
        self._known = [(np.zeros(0, np.uint64), np.zeros(0, np.int32))] * 2

    @property
    def empty(self) -> bool:
        return not self._size

    def rows(self, pieces: pa.Array) -> np.ndarray:
        """One row for each of ``pieces``, in their order."""
        if _in_use != [self]:
            release()
            _in_use.append(self)
        if not len(pieces):
            return self._compute([])
        hashes, first, place = np.unique(string_hashes(pieces), return_index=True, return_inverse=True)
        if self._size + len(hashes) > self._limit:
            self._forget()
        at = np.full(len(hashes), -1, np.int64)
        for keys, slots in self._known:
            if len(keys):
                near = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                at = np.where(keys[near] == hashes, slots[near], at)
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = self._size + np.arange(len(new))
            self._append(hashes[new], self._compute(pieces.take(pa.array(first[new])).to_pylist()))
        self._met[at] = np.minimum(self._met[at], 1) + 1
        return self._rows[at[place]]

    def _forget(self) -> None:
        kept = np.flatnonzero(self._met[:self._size] > 1)
        if len(kept) > self._limit // 2:
            kept = kept[:0]
        rows, hashes = self._rows, np.zeros(self._size, np.uint64)
        for keys, slots in self._known:
            hashes[slots] = keys
        self.clear()
        if len(kept):
            order = np.argsort(hashes[kept])
            self._append(hashes[kept][order], (self._repack(rows[kept]) if self._repack else rows[kept])[order])

    def _append(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Add rows for sorted ``hashes``."""
        start, self._size = self._size, self._size + len(values)
        if self._rows is None or self._size > len(self._rows):
            rows = np.zeros((self._size + self._size // 2, values.shape[1]), values.dtype)
            met = np.zeros(len(rows), np.uint8)
            if start:
                rows[:start], met[:start] = self._rows[:start], self._met[:start]
            self._rows, self._met = rows, met
        self._rows[start:self._size] = values
        old, recent = self._known
        recent = self._merged(recent, (hashes, np.arange(start, self._size, dtype=np.int32)))
        if 8 * len(recent[0]) > len(old[0]):
            old, recent = self._merged(old, recent), (hashes[:0], recent[1][:0])
        self._known = [old, recent]

    @staticmethod
    def _merged(one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
        keys, slots = (np.concatenate(parts) for parts in zip(one, other))
        order = np.argsort(keys, kind="stable")
        return keys[order], slots[order]


class TokenTable:
    """Token ids of pieces, from ``encode(new_pieces) -> lists of ids``."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]],
                 limit: int = MAX_PIECES):
        self._encode = encode
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0
        self._places = ValueTable(self._store, limit, self._repack)

    def _repack(self, places: np.ndarray) -> np.ndarray:
        """Keep only the ids of ``places`` (start, length) and return where they are now."""
        self._ids = self._ids[gather(places[:, 0], places[:, 1])]
        self._used = len(self._ids)
        return np.stack([np.cumsum(places[:, 1]) - places[:, 1], places[:, 1]], axis=1)

    def _store(self, pieces: list[str]) -> np.ndarray:
        encoded = self._encode(pieces)
        lengths = np.fromiter(map(len, encoded), np.int64, len(pieces))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        if self._places.empty:
            self._used = 0
        total = self._used + len(flat)
        if total > len(self._ids):
            self._ids = np.concatenate([self._ids[:self._used], np.zeros(total // 2 + len(flat), np.uint32)])
        self._ids[self._used:total] = flat
        starts = self._used + np.cumsum(lengths) - lengths
        self._used = total
        return np.stack([starts, lengths], axis=1)

    def encode(self, counts: np.ndarray, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts made of ``counts`` pieces each, and the n + 1 text offsets."""
        places = self._places.rows(pieces)
        ids = self._ids[gather(places[:, 0], places[:, 1])]
        ends = np.concatenate([[0], np.cumsum(places[:, 1])])
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]
