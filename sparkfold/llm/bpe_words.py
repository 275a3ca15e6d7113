"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Texts are cut where the tokenizer is sure to start a new word. Each distinct
word of a scan task is encoded once; ids are joined back to the texts by the
position of each occurrence, so a frequent word costs one gather. Decoding joins
every id with its piece of bytes. All of it runs inside the scan: no shuffle, and
memory bounded by ``TABLE_WORDS`` and the longest text.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.text_arrays import byte_values, span_hashes, text_blocks, with_fields

# Distinct words kept per task before the table starts anew.
TABLE_WORDS = 1_500_000
# Longer words go through the tokenizer library, whose merging is not quadratic.
LONGEST_WORD = 48

_RAW = byte_values()
_NONE = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


# What a byte can be, as bits: an ASCII letter; ASCII punctuation or a digit; a
# visible ASCII character; part of a longer character; a first byte (0xC2, or
# 0xE1 to 0xE3) of some white space; 0xC3, which begins Latin letters; a space or
# line break.
_LETTER, _MARK, _VISIBLE, _HIGH, _C2, _WIDE, _C3, _BLANK = (np.uint8(1 << k) for k in range(8))


def _byte_classes() -> np.ndarray:
    out = np.zeros(256, np.uint8)
    for bit, low, high in ((_LETTER, 65, 90), (_LETTER, 97, 122), (_MARK, 33, 64), (_MARK, 91, 96),
                           (_MARK, 123, 126), (_VISIBLE, 33, 126), (_HIGH, 128, 255), (_C2, 0xC2, 0xC2),
                           (_WIDE, 0xE1, 0xE3), (_C3, 0xC3, 0xC3), (_BLANK, 32, 32), (_BLANK, 10, 10)):
        out[low:high + 1] |= bit
    return out


_CLASSES = _byte_classes()


def cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of words, and a mask of bytes that surely belong to letters.

    A cut is made at a space or line break between two visible characters,
    after such a line break, and where a letter meets ASCII punctuation or a
    digit (but not before ``|>``, which ends special tokens). The supported split
    patterns start a new word at each of these, and what follows a cut never depends on what stands before it. Where white
    space is doubtful no cut is made, which only makes a longer word.
    """
    n = len(data)
    padded = np.zeros(n + 4, np.uint8)  # three bytes before and one after
    padded[3:n + 3] = _CLASSES[data]
    now, before, after = padded[3:n + 3], padded[2:n + 2], padded[4:n + 4]
    latin = now & _C3 != 0
    latin[:-1] &= (data[1:] & 0xDF) != 0x97  # the multiplication and division signs
    letter = (now & _LETTER != 0) | latin
    letter[1:] |= latin[:-1]
    doubtful = (padded[1:n + 1] & _C2) | (padded[:n] & _WIDE)
    solid_before = (before & _VISIBLE != 0) | ((before & _HIGH != 0) & (doubtful == 0))
    solid_after = (after & _VISIBLE != 0) | (after & (_HIGH | _C2 | _WIDE) == _HIGH)
    blank = (now & _BLANK != 0) & solid_before & solid_after
    blank[offsets[offsets < n]] = False
    blank[offsets[offsets > 0] - 1] = False
    cut = blank.copy()
    cut[offsets[offsets < n]] = True
    mark = now & _MARK != 0
    mark[:-1] &= (data[:-1] != 124) | (data[1:] != 62)
    cut[1:] |= (blank & (data == 10))[:-1] | (letter[:-1] & mark[1:])
    return np.flatnonzero(cut), letter


class PieceTable:
    """The bytes that each id of a byte-level BPE file stands for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, suffix = spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or ""
        back = {s: i for i, s in enumerate(byte_symbols())}
        special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        pieces = [b""] * (max([*vocab.values(), *special]) + 1)
        for token, i in vocab.items():
            ends = bool(suffix) and token.endswith(suffix)
            pieces[i] = bytes(back[c] for c in token.removesuffix(suffix)) + b" " * ends
        for i, content in special.items():
            pieces[i] = content
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; an end-of-word mark becomes a space."""
        out, _ = gather_spans(self.data, self.starts[ids], self.starts[ids + 1])
        return out.tobytes().decode("utf-8", "replace")


class WordEncoder:
    """Ids of whole texts, equal to those of the ``tokenizers`` library.

    ``path`` is a byte-level BPE file of that library, either with spaces kept
    as part of words, or lower-casing with white space dropped and an
    end-of-word mark. Special tokens in a text are recognised as the library
    does by default.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.fold = bool(suffix)
        symbols = byte_symbols()
        self.inner = np.array([vocab.get(s, -1) for s in symbols], np.int64)
        self.last = np.array([vocab.get(s + suffix, -1) for s in symbols], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = len(vocab) + len(spec["added_tokens"]) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, _NONE).astype(np.int32)
        self.made = np.append(made, 0)
        self._reset()

    def _reset(self) -> None:
        self.known = np.empty(0, np.uint64)  # hashes of the table's words, ascending
        self.entry = np.empty(0, np.int64)  # their rows in the table
        self.first = np.zeros(1, np.int64)  # where each row's ids start
        self.ids = np.empty(0, np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def _merge(self, grid: np.ndarray) -> np.ndarray:
        """Apply the merges to rows of symbols padded with -1, lowest rank first, leftmost first."""
        rank = self._rank(grid[:, :-1], grid[:, 1:])
        live = np.arange(len(grid))
        columns = np.arange(grid.shape[1])
        while len(live):
            ranks = rank[live]
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(live)), at]
            go = best != _NONE
            live, at, best = live[go], at[go], best[go]
            if not len(live):
                break
            source = columns + (columns > at[:, None])
            closing = source >= grid.shape[1]
            source[closing] = grid.shape[1] - 1
            rows = np.take_along_axis(grid[live], source, axis=1)
            rows[closing] = -1
            every = np.arange(len(live))
            rows[every, at] = self.made[best]
            grid[live] = rows
            ranks = np.take_along_axis(np.pad(rank[live], ((0, 0), (0, 1)), constant_values=_NONE), source, axis=1)[:, :-1]
            ranks[:, -1] = np.where(closing[:, -1], _NONE, ranks[:, -1])
            left = np.maximum(at - 1, 0)
            new_left = self._rank(rows[every, left], rows[every, left + 1])
            some = at > 0
            ranks[every[some], left[some]] = new_left[some]
            right = np.minimum(at, grid.shape[1] - 2)
            new_right = self._rank(rows[every, right], rows[every, right + 1])
            fits = at < grid.shape[1] - 1
            ranks[every[fits], right[fits]] = new_right[fits]
            rank[live] = ranks
        return grid

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words: counts per word and the ids in word order."""
        size = ends - starts
        counts = np.zeros(len(starts), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for low, high in ((0, 6), (6, 10), (10, 16), (16, 26), (26, LONGEST_WORD)):
            group = np.flatnonzero(plain & (size > low) & (size <= high))
            for some in np.array_split(group, len(group) // 8_000 + 1):
                if not len(some):
                    continue
                length = size[some][:, None]
                columns = np.arange(max(2, high))
                raw = data[np.minimum(starts[some][:, None] + columns, len(data) - 1)]
                if self.fold:
                    capital = (raw >= 65) & (raw <= 90)
                    capital[:, 1:] |= (raw[:, :-1] == 0xC3) & (raw[:, 1:] >= 0x80) & (raw[:, 1:] <= 0x9E)
                    raw = raw + capital.astype(np.uint8) * np.uint8(32)
                grid = np.where(columns < length - 1, self.inner[raw], np.where(columns == length - 1, self.last[raw], -1))
                grid = self._merge(grid)
                counts[some] = (grid >= 0).sum(axis=1)
                parts.append((np.repeat(some, counts[some]), grid[grid >= 0].astype(np.int32)))
        rest = np.flatnonzero(~(plain & (size > 0) & (size <= LONGEST_WORD)))
        for some in np.array_split(rest, len(rest) // 20_000 + 1):
            words = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[some], ends[some], strict=True)]
            found = [e.ids for e in self.library.encode_batch(words, add_special_tokens=False)]
            counts[some] = [len(x) for x in found]
            parts.append((np.repeat(some, counts[some]), np.array([i for x in found for i in x], np.int32)))
        owner = np.concatenate([p[0] for p in parts])
        ids = np.concatenate([p[1] for p in parts])
        return counts, ids[np.argsort(owner, kind="stable")]

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts, and where each text's ids start."""
        starts, letter = cut_words(data, offsets)
        ends = np.append(starts[1:], len(data))
        row = np.searchsorted(starts, offsets)
        head = data[starts] if len(starts) else starts
        blank = (head == 32) & (ends - starts > 1)
        if self.fold:
            starts = starts + (blank | (head == 10) & (ends - starts > 1))
        hashes = span_hashes(data, starts, ends, _RAW)
        unique, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > TABLE_WORDS:
            self._reset()
        at = np.minimum(np.searchsorted(self.known, unique), max(0, len(self.known) - 1))
        new = self.known[at] != unique if len(self.known) else np.ones(len(unique), bool)
        if new.any():
            pick = sample[new]
            order = np.argsort(pick)
            pick = pick[order]
            a, b = starts[pick], ends[pick]
            other = np.concatenate([[0], np.cumsum(~letter)])
            inner = a if self.fold else a + blank[pick]
            plain = (other[b] == other[inner]) & (b > inner)
            counts, ids = self._encode(data, a, b, plain)
            rows = np.empty(len(pick), np.int64)
            rows[order] = np.arange(len(pick)) + len(self.first) - 1
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
            spot = np.searchsorted(self.known, unique[new])
            self.known = np.insert(self.known, spot, unique[new])
            self.entry = np.insert(self.entry, spot, rows)
        entry = self.entry[np.searchsorted(self.known, unique)][inverse] if len(unique) else np.empty(0, np.int64)
        ids, begin = gather_spans(self.ids, self.first[entry], self.first[entry + 1])
        return ids, begin[row]

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, ids)`` of every text; a null text has no ids."""
        for lo, hi, data, offsets in text_blocks(column):
            ids, begin = self.encode_block(data, offsets)
            for row in range(lo, hi):
                yield row, ids[begin[row - lo]:begin[row - lo + 1]]


def gather_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans of ``values``; also where each span starts in the result."""
    size = ends - starts
    begin = np.concatenate([[0], np.cumsum(size)])
    return values[np.repeat(starts - begin[:-1], size) + np.arange(begin[-1])], begin


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for ``path``, with the words it knows so far."""
    return WordEncoder(path)


@functools.cache
def piece_table(path: str) -> PieceTable:
    """The piece table of this Python worker for ``path``."""
    return PieceTable(path)


def encode_texts(docs: DataFrame, path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Replace each whole text by its ids, as little-endian unsigned 32-bit integers.

    ``path`` is a vocabulary file that every executor can open. A null text is
    an empty one. An older column named ``ids_col`` is replaced.
    """
    docs = docs.drop(ids_col)
    kept = [c for c in docs.columns if c != text_col]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(text_col)):
                ids, begin = encoder.encode_block(data, offsets)
                ids = ids.astype("<u4")
                found = [ids[a:b].tobytes() for a, b in itertools.pairwise(begin)]
                yield pa.RecordBatch.from_arrays([*batch.select(kept).slice(lo, hi - lo).columns, pa.array(found, pa.binary())],
                                                 names=[*kept, ids_col])

    return docs.mapInArrow(encoded, with_fields(docs.select(*(F.col(f"`{c}`") for c in kept)), **{ids_col: "binary"}))


def decode_texts(encoded: DataFrame, path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's ids, joining every id with its piece of bytes."""
    encoded = encoded.drop(text_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(path)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = [table.decode(np.frombuffer(x.as_py() or b"", "<u4").astype(np.int64)) for x in part.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, text_col])

    return encoded.mapInArrow(decoded, with_fields(encoded, **{text_col: "string"}))
