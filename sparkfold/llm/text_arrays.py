"""Texts of an Arrow column as byte arrays, and vectorised hashing of their words.

Tasks read whole texts without building Python strings: a column's UTF-8 bytes
are one array, rows are offsets into it, and words are found and hashed with a
few passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Rows are handled together up to this many bytes, so that working memory does
# not depend on how many rows a batch has. A longer text is a block of its own.
BLOCK_BYTES = 1 << 21
# Texts are hashed in slabs of about this size, cut between words.
SLAB_BYTES = 1 << 20
# Longer spans get a hash of their own: sums of powers repeat for some long strings.
LONG_SPAN = 128

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _tables or len(_tables["up"]) < n:
        size = max(SLAB_BYTES + 1, n)
        _tables["up"], _tables["down"] = _powers(size, _BASE), _powers(size, _INVERSE)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes = b"", lower: bool = False) -> np.ndarray:
    """A random 64-bit value per byte; 0 for separators; A-Z as a-z if ``lower``."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


# The words of texts are runs of anything but ASCII white space.
SPACES = b" \t\n\v\f\r"
WORD_VALUES = byte_values(SPACES, lower=True)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)``; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are ascending and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + SLAB_BYTES, side="right")))
        part = values.take(data[base:ends[j - 1]])
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    for k in np.flatnonzero(ends - starts > LONG_SPAN):
        digest = xxhash.xxh3_64()
        for at in range(starts[k], ends[k], SLAB_BYTES):
            digest.update(values[data[at:min(at + SLAB_BYTES, ends[k])]].tobytes())
        out[k] = digest.intdigest()
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = WORD_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block start and end; a word never crosses into the next row."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = np.frombuffer(data.tobytes().translate((values != 0).tobytes()), bool)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                values: np.ndarray = WORD_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block.

    Returns the hashes in text order and, for each row, the index of its first
    word (one entry more than there are rows).
    """
    starts, ends = word_spans(data, offsets, values)
    return span_hashes(data, starts, ends, values), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of each row; a shorter row is one run.

    Returns the hashes in text order and the index of each row's first one. A
    row without words has none.
    """
    n = np.diff(first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    begin = np.concatenate([[0], np.cumsum(count)])
    position = np.repeat(first[:-1] - begin[:-1], count) + np.arange(begin[-1])
    length = np.repeat(np.minimum(n, size), count)
    out = length.astype(np.uint64)
    for k in range(size):
        inside = length > k
        word = words[np.minimum(position + k, max(0, len(words) - 1))] if len(words) else words
        out = np.where(inside, mix(out * np.uint64(_BASE) + word), out)
    return out, begin


def with_fields(df: DataFrame, **fields: str) -> StructType:
    """The schema of ``df`` followed by nullable fields of the given types."""
    added = StructType()
    for name, kind in fields.items():
        added.add(name, kind)
    return StructType([StructField(f.name, f.dataType, True, f.metadata) for f in df.schema.fields] + added.fields)
