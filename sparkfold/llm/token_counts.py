"""Token counts of whole texts, encoded in batches inside tasks.

Texts are cut where the tokenizers start a new token anyway, so their pieces have as
many tokens as the whole. Words come back again and again, so a task has each distinct
piece encoded once and looks up its count from then on. Batches hold about the same
number of characters, whatever the lengths of the pieces. Only counts leave a task.
"""

from __future__ import annotations

import functools
import os
import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.text_arrays import byte_values, span_hashes, text_blocks, with_fields

# Bytes encoded at a time.
BATCH_BYTES = 1 << 18
# Distinct pieces whose counts a Python worker remembers before it starts anew.
TABLE_PIECES = 1_500_000
# Characters after which a long text is cut at the next safe place.
PIECE_CHARS = 1 << 15

# A single space between two words, or the end of a word before a punctuation mark.
# (The dotted capital I ends in a mark of its own once it is in lower case.)
_CUT = re.compile(r"(?<=[^\W_İ])(?: (?=[^\W_])|(?=[.,;:!?。，、！？]))")

_RAW = byte_values()
_MARKS, _BLANKS = (np.isin(np.arange(256), list(x)) for x in (b".,;:!?", b" \n"))
# Letters and digits among the characters of up to three bytes, but for the dotted capital I.
_IN_WORD = np.array([chr(c).isalnum() and chr(c) != "İ" for c in range(1 << 16)])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of a block of texts start: about one for each word and mark.

    A piece starts with each text, at a punctuation mark after a word, and at a single
    space or line break between a word or such a mark and the next word.
    """
    n = len(data)
    padded = np.append(data, np.zeros(3, np.uint8))
    word = _IN_WORD[padded]
    for low, high, size in ((0xC2, 0xE0, 2), (0xE0, 0xF0, 3)):
        at = np.flatnonzero((data >= low) & (data < high))
        code = padded[at].astype(np.int64) & (0xFF >> size + 1)
        for k in range(1, size):
            code = code << 6 | padded[at + k] & 0x3F
        for k in range(size):
            word[at + k] = _IN_WORD[code]
    word, after = word[:n], word[1:n + 1]
    mark = _MARKS[data]
    cut = _BLANKS[data] & after
    cut[offsets[offsets > 0] - 1] = False
    cut[1:] &= (word | mark)[:-1]
    cut[1:] |= mark[1:] & word[:-1]
    cut[offsets[offsets < n]] = True
    return np.flatnonzero(cut)


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` at the first safe place after every ``size`` characters.

    Places are safe for vocabularies of the tokenizers library that split words and
    punctuation. A cut before a space keeps it with the next piece. Text without a
    safe place stays in one piece.
    """
    start = 0
    while len(text) - start > size:
        found = _CUT.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


@functools.cache
def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each of a list of texts or pieces.

    ``path`` is a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece. No begin, end or other special tokens are added.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return lambda pieces: [len(e) for e in library.encode_batch_fast(pieces, add_special_tokens=False)]


class PieceCounts:
    """Token counts of whole texts as sums over their pieces, each distinct one encoded once."""

    def __init__(self, path: str):
        self.count = token_counter(path)
        self._reset()

    def _reset(self) -> None:
        self.known, self.tokens = np.empty(0, np.uint64), np.empty(0, np.int64)

    def count_block(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text of a block."""
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        pieces, sample, inverse = np.unique(span_hashes(data, starts, ends, _RAW), return_index=True, return_inverse=True)
        if len(self.known) > TABLE_PIECES:
            self._reset()
        at = np.searchsorted(self.known, pieces)
        new = np.append(self.known, np.uint64(0))[at] != pieces
        new |= at == len(self.known)
        if new.any():
            tokens = encoded_counts(data, starts[sample[new]], ends[sample[new]], self.count, PIECE_CHARS)
            self.known, self.tokens = np.insert(self.known, at[new], pieces[new]), np.insert(self.tokens, at[new], tokens)
            at = np.searchsorted(self.known, pieces)
        total = np.concatenate([[0], np.cumsum(self.tokens[at][inverse])])
        return np.diff(total[np.searchsorted(starts, offsets)])


@functools.cache
def piece_counts(path: str) -> PieceCounts:
    """The counts of this Python worker for ``path``, with the pieces it knows so far."""
    return PieceCounts(path)


def encoded_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, count: Callable[[list[str]], list[int]], size: int) -> np.ndarray:
    """Encode spans of UTF-8 bytes in batches, long ones in pieces of about ``size`` characters."""
    total = np.zeros(len(starts), np.int64)
    texts = (data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
    for owners, pieces in piece_batches(texts, size):
        np.add.at(total, owners, count(pieces))
    return total


def count_tokens(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Replace each whole text by ``n_bytes``, its UTF-8 length, and ``n_tokens``.

    ``path`` is a vocabulary file that every executor can open. A null text is an
    empty one and has no tokens. Older columns of the two names are replaced.
    """
    docs = docs.drop("n_bytes", "n_tokens")
    kept = [c for c in docs.columns if c != text_col]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path.endswith(".model"):
            # Sentencepiece marks the start of every text it gets, so it gets whole ones.
            def count_block(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
                return encoded_counts(data, offsets[:-1], offsets[1:], token_counter(path), sys.maxsize)
        else:
            count_block = piece_counts(path).count_block
        for batch in batches:
            sizes, totals = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for _, _, data, offsets in text_blocks(batch.column(text_col)):
                sizes.append(np.diff(offsets))
                totals.append(count_block(data, offsets))
            columns = [*batch.select(kept).columns, pa.array(np.concatenate(sizes)), pa.array(np.concatenate(totals))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_bytes", "n_tokens"])

    return docs.mapInArrow(counted, with_fields(docs.select(*(F.col(f"`{c}`") for c in kept)), n_bytes="long", n_tokens="long"))


def piece_batches(texts: Iterator[str], size: int) -> Iterator[tuple[list[int], list[str]]]:
    """Yield ``(text numbers, pieces)`` of about ``BATCH_BYTES`` characters at a time."""
    owners, pieces, held = [], [], 0
    for owner, text in enumerate(texts):
        for piece in safe_pieces(text, size):
            owners.append(owner)
            pieces.append(piece)
            held += len(piece)
            if held >= BATCH_BYTES:
                yield owners, pieces
                owners, pieces, held = [], [], 0
    if pieces:
        yield owners, pieces
