"""Frequent phrases whose words occur together more often than apart.

Phrases of one to four words are mined in two passes over the texts. The first sends
hashed phrases to hash partitions, where mergeable Misra-Gries summaries of bounded
size keep every phrase that may be frequent. The second counts exactly, by their
words, those phrases that a filter of the survivors lets through. The filter has a
fixed size; a phrase that it lets through by mistake fails by its exact count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.bpe_words import gather_spans
from sparkfold.llm.span_counts import SpanCounts
from sparkfold.llm.storage import stored
from sparkfold.llm.text_arrays import byte_values, mix, span_hashes, text_blocks, word_spans
from sparkfold.operators.ordering import top_k_per_group

LONGEST = 4
# Phrases end at punctuation and line breaks; words end there and at spaces and tabs.
_BREAKS = b".,;:!?\n\v\f\r"
_WORDS = byte_values(_BREAKS + b" \t", lower=True)
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0xD1342543DE82EF95)

# Text bytes whose phrases a task looks at together. Each takes dozens of bytes of working memory.
BLOCK_BYTES = 1 << 19
# Hashed phrases that a task sorts and counts at a time.
BLOCK_PHRASES = 1 << 22
# Rows of a task's counts are handed on when they hold this many bytes.
BATCH_BYTES = 1 << 21
# Marks that a summary takes in before it joins them with its own.
WAITING_MARKS = 1 << 18
# Phrases whose exact counts a task holds before it hands them on.
TABLE_PHRASES = 1 << 19
# Text bytes for each hash partition of the first pass.
PARTITION_BYTES = 1 << 27
# Bits of the filter of phrases that the second pass counts.
FILTER_BITS = 28


def phrases(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of a block of texts and its phrases by length.

    Returns where the words start and end, and for each length the index of the first
    word of every phrase and a 64-bit hash of the phrase and its row's seed.
    """
    starts, ends = word_spans(data, offsets, _WORDS)
    words = span_hashes(data, starts, ends, _WORDS)
    row = np.searchsorted(offsets, starts, side="right") - 1
    # Words of one piece have the same number of breaks before them, and the same row.
    piece = np.concatenate([[0], np.cumsum(_IS_BREAK[data])])[starts] + row
    first, codes = np.arange(len(starts)), mix(words + seeds[row]) if len(row) else words
    found = [(first, codes)]
    for n in range(1, LONGEST):
        inside = first < len(starts) - n
        first, codes = first[inside], codes[inside]
        same = piece[first + n] == piece[first]
        first, codes = first[same], codes[same]
        codes = mix(codes * _STEP + words[first + n])
        found.append((first, codes))
    return starts, ends, found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]]:
    """Yield ``(bytes, offsets, seeds, language numbers, languages)`` of blocks of texts."""
    known: dict[str, int] = {}
    for batch in batches:
        numbers = np.array([known.setdefault(x, len(known)) for x in batch.column("lang").to_pylist()], np.int64)
        # Mixed once more, so that a language named like a word does not count as that word.
        seeds = mix(span_hashes(*_joined(list(known)), byte_values()))
        for lo, hi, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
            yield data, offsets, seeds[numbers[lo:hi]], numbers[lo:hi], list(known)


def _joined(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [s.encode() for s in strings]
    ends = np.cumsum([len(p) for p in parts])
    return np.frombuffer(b"".join(parts), np.uint8), ends - [len(p) for p in parts], ends


def packed_counts(marks: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Distinct marks, those met more than once first, and only their counts: most phrases occur once."""
    often = counts > 1
    return np.concatenate([marks[often], marks[~often]]).astype("<u4").tobytes(), counts[often].astype("<u4").tobytes()


def unpacked_counts(marks: pa.Scalar, counts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The marks and counts that ``packed_counts`` was given, in its order."""
    found, often = (np.frombuffer(x.as_buffer(), "<u4") for x in (marks, counts))
    every = np.ones(len(found), np.int64)
    every[:len(often)] = often
    return found, every


def _local_summaries(bits: int):
    """Exact counts of hashed phrases, one row per block and hash partition, and each partition's mass."""
    parts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(1 << bits, np.int64)
        held, size = np.empty(BLOCK_PHRASES, np.uint64), 0

        def summary(codes: np.ndarray) -> Iterator[pa.RecordBatch]:
            codes.sort()
            cuts = np.concatenate([[0], np.searchsorted(codes, parts), [len(codes)]])
            mass[:] += np.diff(cuts)
            found, waiting = [], 0
            for part in np.flatnonzero(np.diff(cuts)):
                # Inside a partition 32 more bits tell phrases apart; those that share them are counted together.
                marks = (codes[cuts[part]:cuts[part + 1]] >> np.uint64(32 - bits)).astype("<u4")
                first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
                found.append((part, *packed_counts(marks[first], np.diff(first, append=len(marks))), 0))
                waiting += len(found[-1][1]) + len(found[-1][2])
                if waiting >= BATCH_BYTES:
                    yield rows(found)
                    found, waiting = [], 0
            if found:
                yield rows(found)

        for data, offsets, seeds, _, _ in _blocks(batches):
            for _, codes in phrases(data, offsets, seeds)[2]:
                while len(codes):
                    some = codes[:len(held) - size]
                    held[size:size + len(some)] = some
                    size, codes = size + len(some), codes[len(some):]
                    if size == len(held):
                        yield from summary(held)
                        size = 0
        if size:
            yield from summary(held[:size])
        yield rows([(part, None, None, mass[part]) for part in np.flatnonzero(mass)])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.int64()), strict=True)],
                                          names=["part", "marks", "counts", "mass"])

    return summarised


class Summary:
    """A Misra-Gries summary of weighted marks with room for ``capacity`` counters.

    A mark's counter is too low by at most ``lost``, which stays below the mass added
    divided by the capacity.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.marks, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting = 0

    def merge(self, marks: np.ndarray, counts: np.ndarray) -> None:
        """Add another summary or exact counts."""
        self._new.append((marks, counts))
        self._waiting += len(marks)
        if self._waiting > max(self.capacity, WAITING_MARKS):
            self.shrink()

    def shrink(self) -> None:
        """Join what was added, then lower all counters until no more than ``capacity`` are left."""
        marks, counts = (np.concatenate(c) for c in zip((self.marks, self.counts), *self._new, strict=True))
        self._new, self._waiting = [], 0
        order = np.argsort(marks)
        marks, counts = marks[order], counts[order]
        first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])) if len(marks) else order
        marks, counts = marks[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(marks) > self.capacity:
            most = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            self.lost += int(most)
            counts = counts - most
            marks, counts = marks[counts > 0], counts[counts > 0]
        self.marks, self.counts = marks, counts

    def frequent(self, least: int) -> np.ndarray:
        """All marks that may have a count of ``least`` or more."""
        self.shrink()
        return self.marks[self.counts + self.lost >= least]


def _survivors(least: int, bits: int):
    """Per hash partition, the slice of the filter that its surviving phrases set."""
    shift = np.uint32(32 - (FILTER_BITS - bits))

    def surviving(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, mass, summary = None, 0, None

        def out() -> Iterator[pa.RecordBatch]:
            if summary is not None:
                bits_set = np.zeros(1 << FILTER_BITS - bits, bool)
                bits_set[summary.frequent(least) >> shift] = True
                packed = zlib.compress(np.packbits(bits_set, bitorder="little").tobytes(), 1)
                yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([packed], pa.binary())], names=["part", "slice"])

        for batch in batches:
            for part, marks, counts, some in zip(*(batch.column(c) for c in ("part", "marks", "counts", "mass")), strict=True):
                if part.as_py() != now:
                    yield from out()
                    now, mass, summary = part.as_py(), 0, None
                if not marks.is_valid:
                    mass += some.as_py()
                    continue
                # Masses come first, so the capacity exceeds mass / least from the start.
                summary = summary or Summary(mass // least + 1)
                summary.merge(*unpacked_counts(marks, counts))
        yield from out()

    return surviving


COUNT_FIELDS = ["part", "lang", "size", "codes", "counts", "lengths", "phrases"]
COUNT_SCHEMA = "part long, lang string, size int, codes binary, counts binary, lengths binary, phrases binary"


def _counted(allowed, bits: int):
    """Exact counts of the phrases that the filter lets through, and of all words, per language.

    A row packs the counts of a hash partition, so that a phrase that many tasks meet
    costs a few bytes in each and not a row.
    """
    def packed(parts: list[tuple]) -> pa.RecordBatch:
        columns = zip(*parts, strict=True) if parts else [[]] * len(COUNT_FIELDS)
        types = [pa.int64(), pa.string(), pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=COUNT_FIELDS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total, langs = SpanCounts(1), {}, []
        bitmap = allowed.value

        def out() -> Iterator[pa.RecordBatch]:
            for codes, groups, strings, sums in table.take():
                part = (codes >> np.uint64(64 - bits)).astype(np.int64)
                order = np.lexsort((codes, part, groups))
                codes, groups, part, counts, strings = codes[order], groups[order], part[order], sums[order, 0], strings.take(pa.array(order))
                offsets, text = (np.frombuffer(x, k) for x, k in zip(strings.buffers()[1:], (np.int32, np.uint8), strict=True))
                cuts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (groups[1:] != groups[:-1])))
                yield packed([(part[a], langs[groups[a] // LONGEST], groups[a] % LONGEST + 1, codes[a:b].tobytes(), counts[a:b].tobytes(),
                               np.diff(offsets[a:b + 1]).tobytes(), text[offsets[a]:offsets[b]].tobytes())
                              for a, b in zip(cuts, np.append(cuts[1:], len(codes)), strict=True)])

        for data, offsets, seeds, numbers, langs in _blocks(batches):
            starts, ends, found = phrases(data, offsets, seeds)
            owner = numbers[np.searchsorted(offsets, starts, side="right") - 1]
            for lang, n in enumerate(np.bincount(owner, minlength=len(langs)).tolist()):
                total[langs[lang]] = total.get(langs[lang], 0) + n
            # All words with one space after each, so that any phrase is a span of bytes.
            spaced, begin = gather_spans(np.append(_LOWER[data], np.uint8(32)), starts, ends + 1)
            spaced[begin[1:] - 1] = 32
            for n, (first, codes) in enumerate(found):
                spot = codes >> np.uint64(64 - FILTER_BITS)
                keep = (bitmap[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                keys, at, times = np.unique(codes[keep], return_index=True, return_counts=True)
                at = first[keep][at]
                table.add(keys, times[:, None], owner[at] * LONGEST + n, spaced, begin[at], begin[at + n + 1] - 1)
            if table.full or len(table.keys) >= TABLE_PHRASES:
                yield from out()
        yield from out()
        # The words of a language count as one phrase of no words.
        none, length = np.zeros(1, np.uint64).tobytes(), np.zeros(1, np.int32).tobytes()
        yield packed([(0, lang, 0, none, np.array([n]).tobytes(), length, b"") for lang, n in total.items()])

    return counted


def _added_up(least: int):
    """Phrases with ``least`` or more occurrences, from counts sorted by partition, language and size."""
    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, table = None, SpanCounts(1)

        def out() -> Iterator[pa.RecordBatch]:
            for _, _, strings, sums in table.take():
                keep = np.flatnonzero((sums[:, 0] >= least) | (now[2] == 0))
                yield pa.RecordBatch.from_arrays([pa.array([now[1]] * len(keep), pa.string()), pa.array([now[2]] * len(keep), pa.int32()),
                                                  strings.take(pa.array(keep)), pa.array(sums[keep, 0])], names=["lang", "size", "phrase", "n"])

        for batch in batches:
            for row in zip(*(batch.column(c) for c in COUNT_FIELDS), strict=True):
                key = tuple(x.as_py() for x in row[:3])
                if key != now:
                    yield from out()
                    now = key
                codes, counts, lengths, text = (np.frombuffer(x.as_buffer(), k) for x, k in zip(row[3:], (np.uint64, np.int64, np.int32, np.uint8), strict=True))
                ends = np.cumsum(lengths, dtype=np.int64)
                table.add(codes, counts[:, None], np.zeros(len(codes), np.int64), text, ends - lengths, ends)
        yield from out()

    return added_up


def frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """``(lang, size, phrase, n)`` of every phrase of up to four words with ``least`` or more occurrences.

    ``texts`` has the columns ``lang`` and ``text``, without null languages. The row of
    size 0 counts all words of the language.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)
    bits = min(FILTER_BITS - 3, max(1, (wanted - 1).bit_length()))
    summaries = (texts.mapInArrow(_local_summaries(bits), "part long, marks binary, counts binary, mass long")
                 .repartition(1 << bits, "part").sortWithinPartitions("part", F.col("marks").isNotNull()))
    bitmap = np.zeros((1 << bits, 1 << FILTER_BITS - bits - 3), np.uint8)
    for part, packed in summaries.mapInArrow(_survivors(least, bits), "part long, slice binary").collect():
        bitmap[part] = np.frombuffer(zlib.decompress(packed), np.uint8)
    bitmap = bitmap.reshape(-1)
    counts = (texts.mapInArrow(_counted(spark.sparkContext.broadcast(bitmap), bits), COUNT_SCHEMA)
              .repartition(1 << bits, "part", "lang", "size").sortWithinPartitions("part", "lang", "size"))
    return counts.mapInArrow(_added_up(least), "lang string, size int, phrase string, n long")


def collocations(docs: DataFrame, least: int = 30, k: int = 2000, inside_percent: int = 80,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``k`` strongest phrases of two to four words in each language.

    A phrase with ``a`` occurrences is cut into two parts with ``l`` and ``r``
    occurrences of their own, where ``2 a / (l + r)`` is lowest; that share, in
    millionths, is its score. Phrases that mostly occur inside a longer one, in
    ``inside_percent`` percent of cases or more, are left out. Phrases never cross
    punctuation or line breaks, and overlapping occurrences all count. A null text is
    an empty one and a null language is ``und``. Other columns are ignored.

    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text"))
    counts = stored(frequent_phrases(texts, least), "phrase-counts")
    candidates = counts.filter("size > 1").withColumn("words", F.split("phrase", " "))

    cuts = candidates.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"), "words", "size").select(
        "lang", "phrase", F.col("n").alias("a"), "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size")), " ").alias("tail"))
    parts = counts.filter(f"size BETWEEN 1 AND {LONGEST - 1}")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
              .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(7, 0)) * a div (l + r)")))
    best = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))

    # The words of a phrase from each start to each later end, but for the phrase itself.
    inner = "transform(sequence(1, greatest(size - {n} + 1, 1)), i -> array_join(slice(words, i, {n}), ' '))"
    within = (candidates.filter("size > 2").withColumn("inner", F.expr(f"concat({inner.format(n=2)}, IF(size > 3, {inner.format(n=3)}, array()))"))
              .select("lang", F.explode("inner").alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = best.join(within, ["lang", "phrase"], "left").filter(F.expr(f"longer IS NULL OR 100 * longer < {inside_percent} * a"))

    ranked = top_k_per_group(kept, ["lang"], [F.col("score").desc(), F.col("a").desc(), "phrase"], k)
    words = counts.filter("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


# Reference SQL (DuckDB): counts every phrase of every text.
COLLOCATIONS_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, 'und') AS lang,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), p AS (SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w FROM d),
i AS (SELECT lang, w, unnest(generate_series(1, len(w))) AS pos FROM p WHERE len(w) > 0),
g AS (SELECT lang, size, array_to_string(w[pos:pos + size - 1], ' ') AS phrase
      FROM i, (SELECT unnest([1, 2, 3, 4]) AS size) WHERE pos + size - 1 <= len(w)),
f AS (SELECT lang, phrase, size, count(*) AS n FROM g GROUP BY ALL HAVING count(*) >= 30),
t AS (SELECT lang, count(*) AS n FROM i GROUP BY lang),
c AS (SELECT *, string_split(phrase, ' ') AS w FROM f WHERE size > 1),
cuts AS (SELECT lang, phrase, n AS a, w, size, unnest(generate_series(1, size - 1)) AS cut FROM c),
s AS (
  SELECT x.lang, x.phrase, a, cut, h.n AS l, r.n AS r, (2000000::HUGEINT * a) // (h.n + r.n) AS score
  FROM cuts x JOIN f h ON h.lang = x.lang AND h.phrase = array_to_string(w[1:cut], ' ')
  JOIN f r ON r.lang = x.lang AND r.phrase = array_to_string(w[cut + 1:x.size], ' ')
), b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) AS best FROM s) WHERE best = 1),
longer AS (
  SELECT lang, array_to_string(w[pos:pos + len - 1], ' ') AS phrase, max(n) AS n
  FROM (SELECT *, unnest(generate_series(1, size)) AS pos FROM c), (SELECT unnest([2, 3]) AS len) WHERE len < size AND pos + len - 1 <= size GROUP BY 1, 2
)
SELECT lang, rank::BIGINT AS rank, phrase, a, l, r, n, score::BIGINT AS score FROM (
  SELECT b.*, t.n, row_number() OVER (PARTITION BY b.lang ORDER BY score DESC, a DESC, b.phrase) AS rank
  FROM b JOIN t ON t.lang = b.lang LEFT JOIN longer o ON o.lang = b.lang AND o.phrase = b.phrase WHERE o.n IS NULL OR 100 * o.n < 80 * a
) WHERE rank <= 2000
"""
