"""Packing of tokenised documents into training sequences of balanced cost.

A document costs a linear share (the layers that see each token alone) and a
quadratic one (attention inside the document). Documents go, costliest first, to
the sequence that has cost least so far among those with room. What fits nowhere
whole is cut over the free room, so sequences are full.

Every scan task packs its own documents, a window at a time: nothing is shuffled
and memory is bounded by the window and the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sparkfold.llm.bpe_words import word_encoder

NAMES = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
PIECES = "doc_id {id}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"

# A document's id, the ids before this part of it, the part's ids, and the document's length.
Part = tuple[object, int, np.ndarray, int]


def room_sizes(tokens: int, capacity: int) -> list[int]:
    """Sequence lengths that hold ``tokens`` without padding.

    All are ``capacity`` long but the last few, which are powers of two.
    """
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_window(lengths: list[int], capacity: int, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of ``lengths`` tokens; yield ``(document, start, length, sequence, offset)``.

    The sequences are those of :func:`room_sizes`. Ties go to the earlier document
    and the earlier sequence.
    """
    sizes = np.array(room_sizes(sum(lengths), capacity), np.int64)
    room, cost = sizes.copy(), np.zeros(len(sizes))
    pieces = [(min(capacity, n - at), doc, at) for doc, n in enumerate(lengths) for at in range(0, n, capacity)]
    for size, doc, at in sorted(pieces, key=lambda p: (-p[0], p[1], p[2])):
        while size:
            fits = room >= size
            where = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            part = min(size, int(room[where]))
            yield doc, at, part, where, int(sizes[where] - room[where])
            room[where] -= part
            cost[where] += part + quadratic * part * part
            size, at = size - part, at + part


def split_tokens(parts: list[Part], tokens: int) -> tuple[list[Part], list[Part]]:
    """Cut ``parts`` after the given number of tokens."""
    for k, (doc, start, ids, total) in enumerate(parts):
        if tokens < len(ids):
            head = [(doc, start, ids[:tokens], total)] if tokens else []
            return parts[:k] + head, [(doc, start + tokens, ids[tokens:], total)] + parts[k + 1:]
        tokens -= len(ids)
    return parts, []


def pack_documents(docs: DataFrame, path: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text", window: int = 1 << 20, quadratic: float = 1 / 12288) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of at most ``capacity`` tokens.

    Each document's ids are followed by ``end_id``; a null text has only that.
    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. A sequence is gapless from offset 0. At the
    end of a task up to ``log2(capacity)`` sequences are shorter, each a power of
    two long. ``quadratic`` is the cost of attention per squared token, relative
    to that of one token in the other layers. Repeated document ids are packed
    as separate documents.
    """
    docs = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        sequence = TaskContext.get().partitionId() << 33
        held: list[Part] = []
        tokens = 0

        def emit(now: list[Part]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for k, at, size, where, offset in pack_window([len(x[2]) for x in now], capacity, quadratic):
                doc, start, ids, total = now[k]
                rows.append((doc, start + at, size, ids[at:at + size].tobytes(), total, sequence + where, offset))
            sequence = 1 + max((r[5] for r in rows), default=sequence - 1)
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 7
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=NAMES)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            names = batch.column("doc_id").to_pylist()
            for row, ids in encoder.encode_column(batch.column("text")):
                held.append((names[row], 0, np.append(ids, end_id).astype("<u4"), len(ids) + 1))
                tokens += len(ids) + 1
                if tokens >= window:
                    now, held = split_tokens(held, tokens - tokens % capacity)
                    yield emit(now)
                    tokens %= capacity
        if held:
            yield emit(held)

    return docs.mapInArrow(packed, PIECES.format(id=kind))
