"""A small filter of line numbers, by which a scan of whole texts finds the lines it needs.

Joining texts with a list of lines would shuffle the texts. The filter has a bounded
size, so every task gets a copy and the texts stay where they are read. It holds every
line that it was made from and a few others, which an exact step has to settle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.text_arrays import mix

# Bits of the filter for each line in it, and at most 2 ** MOST_BITS of them (32 MB).
BITS_PER_LINE = 16
MOST_BITS = 28
# Bits that a line sets.
SPOTS = 4
# Bits of one value of bitmap_construct_agg.
PART_BITS = 15

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _spots(doc: np.ndarray, line: np.ndarray, bits: int) -> list[np.ndarray]:
    """The bits of each line."""
    x = mix(mix(doc.astype(np.int64).view(np.uint64) + _STEP) + line.astype(np.uint64) * _STEP)
    step = mix(x + _STEP)
    return [((x + np.uint64(k) * step) >> np.uint64(64 - bits)).astype(np.int64) for k in range(SPOTS)]


def line_filter(lines: DataFrame) -> np.ndarray:
    """A filter that holds all ``lines``, given as ``(doc, line)``."""
    bits = min(MOST_BITS, max(PART_BITS, (BITS_PER_LINE * lines.count()).bit_length()))

    def spots(batches):
        for batch in batches:
            found = _spots(batch.column("doc").to_numpy(), batch.column("line").to_numpy(), bits)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)))], names=["spot"])

    parts = (lines.select("doc", "line").mapInArrow(spots, "spot long")
             .select(F.shiftright("spot", PART_BITS).alias("part"), F.col("spot").bitwiseAND((1 << PART_BITS) - 1).alias("bit"))
             .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    out = np.zeros((1 << bits - PART_BITS, 1 << PART_BITS - 3), np.uint8)
    for part, some in parts.collect():
        out[part] = np.frombuffer(some, np.uint8)
    return out.reshape(-1)


def held(bitmap: np.ndarray, doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Whether the filter holds each line; it may hold a few that were not put in."""
    out = np.ones(len(doc), bool)
    for spot in _spots(doc, line, (8 * len(bitmap)).bit_length() - 1):
        out &= (bitmap[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1 == 1
    return out


def held_lines(bitmap: np.ndarray, doc: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, line)`` of the lines that the filter holds, for texts of ``count`` lines."""
    row = np.repeat(np.arange(len(doc)), count)
    line = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    some = held(bitmap, doc[row], line)
    return row[some], line[some]
