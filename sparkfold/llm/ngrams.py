"""Which hashed character n-grams a text holds, as features of text classifiers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from sparkfold.llm.text_arrays import SPACES, byte_values, text_blocks

_MULTIPLIER = np.uint32(0x9E3779B1)


def _letter_values() -> np.ndarray:
    """A value per byte: letters without case, everything else in ASCII as one blank."""
    table = byte_values(SPACES, lower=True)
    keep = np.zeros(256, bool)
    keep[65:91] = keep[97:123] = keep[128:] = True
    table[~keep] = 1
    return (table >> np.uint64(32)).astype(np.uint32)


_VALUES = _letter_values()


def ngram_presence(column: pa.Array, orders: Sequence[int], bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, features)``: the distinct n-grams of a whole text, ascending.

    N-grams run over UTF-8 bytes for every length in ``orders`` and are hashed
    to ``2 ** bits`` features. Case and the kind of ASCII non-letters are
    ignored. A text shorter than an order has none of that order.
    """
    held = np.zeros(1 << bits, bool)
    shift = np.uint32(32 - bits)
    for lo, hi, data, offsets in text_blocks(column):
        values = _VALUES[data]
        code, codes = values, {1: values}
        for n in range(2, max(orders) + 1):
            code = code[:-1] * _MULTIPLIER + values[n - 1:] if len(code) > 1 else code[:0]
            codes[n] = code
        hashed = [(n, ((codes[n] ^ (codes[n] >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)) >> shift) for n in orders]
        for row in range(lo, hi):
            a, b = offsets[row - lo], offsets[row - lo + 1]
            for n, feature in hashed:
                if b - a >= n:
                    held[feature[a:b - n + 1]] = True
            found = np.flatnonzero(held)
            held[found] = False
            yield row, found
