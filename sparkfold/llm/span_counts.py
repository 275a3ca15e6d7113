"""Counts of strings that a task meets in its texts, held in arrays and not in Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sparkfold.llm.bpe_words import gather_spans

# A table is handed on when it holds this many strings, or this many bytes of them.
MAX_STRINGS = 1_500_000
MAX_BYTES = 1 << 26


class SpanCounts:
    """Sums per group and string, keyed by a 64-bit hash of both.

    Each string is copied once, from where it is first seen.
    """

    def __init__(self, width: int):
        self.width = width
        self._clear()

    def _clear(self) -> None:
        self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.sums = np.zeros((0, self.width), np.int64)
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, sums: np.ndarray, groups: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add ``sums`` (a row of figures per key). Keys are ascending and distinct."""
        at = np.searchsorted(self.keys, keys)
        old = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        old[inside] = self.keys[at[inside]] == keys[inside]
        self.sums[self.rows[at[old]]] += sums[old]
        new = ~old
        if new.any():
            text, begin = gather_spans(data, starts[new], ends[new])
            self.parts.append((groups[new], text, np.diff(begin)))
            rows = len(self.sums) + np.arange(new.sum())
            self.sums = np.concatenate([self.sums, sums[new]])
            self.keys, self.rows = np.insert(self.keys, at[new], keys[new]), np.insert(self.rows, at[new], rows)
            self.size += len(text)

    @property
    def full(self) -> bool:
        """Whether the table should be handed on before it grows further."""
        return len(self.keys) >= MAX_STRINGS or self.size >= MAX_BYTES

    def take(self) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
        """Yield ``(keys, groups, strings, sums)`` of what was added, and start anew."""
        if self.parts:
            groups, text, sizes = (np.concatenate(c) for c in zip(*self.parts, strict=True))
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            strings = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(text)))
            keys, sums = self.keys[np.argsort(self.rows)], self.sums
            self._clear()
            yield keys, groups, strings, sums
