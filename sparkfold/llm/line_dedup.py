"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

A line is the set of its words. Equal sets are one class, found by a fingerprint, and
only the earliest line of a class goes on. Words are ordered by how rare they are in the
corpus, and each of these lines is filed under the few rarest of them (its prefix): two
lines that are alike enough must share one. Lines filed together are then compared by
length, by the position of the shared word, and by the parity of their words' hashes,
which bounds how much two sets have in common. What passes is verified on the full
sets, and the later line goes.

Repeats within one scan task are settled there, so a line in a third of all documents
meets no single task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.llm.buckets import STEP, Rows, bucket_runs, by_bucket
from sparkfold.llm.line_filter import held, held_lines, line_filter
from sparkfold.llm.storage import stored
from sparkfold.llm.text_arrays import mix, text_blocks, word_hashes

# Words are counted in this many hashed classes; rarity only needs a common order.
FREQUENCY_BITS = 17
# Candidates reported per line and word in the first search.
FIRST = 4
# Buckets of up to this many rows are compared together.
SMALL = 16
# Lines that a scan task remembers to settle repeats at once.
REMEMBERED = 2_000_000
CANDIDATES = "doc long, line int, doc0 long, line0 int"


def line_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows, line numbers, word hashes, offsets)`` for the lines of each block of texts."""
    for lo, hi, data, offsets in text_blocks(column):
        breaks = np.flatnonzero(data == 10)
        count = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
        row = np.repeat(np.arange(hi - lo), count)
        number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        starts = np.empty(len(row), np.int64)
        starts[number == 0] = offsets[:-1]
        starts[number > 0] = breaks + 1
        words, first = word_hashes(data, np.append(starts, len(data)))
        yield row + lo, number, words, first


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Hashed classes of words ranked by their occurrences, rarest first: a table of fixed size."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                words, _ = word_hashes(data, offsets)
                total += np.bincount((words >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["word", "n"])

    found = texts.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << FREQUENCY_BITS, np.int64)
    out[found["word"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    rank = np.empty(len(out), np.uint64)
    rank[np.argsort(out, kind="stable")] = np.arange(len(out), dtype=np.uint64)
    return rank


def line_sets(words: np.ndarray, first: np.ndarray, rarity: np.ndarray, percent: int) -> dict[str, np.ndarray]:
    """Size, parity bits, fingerprint and prefix of each line's set of words.

    ``prefix`` holds the prefix words of all lines, rarest first, and ``begin`` where each
    line's start. A set that can only match an equal one has no prefix.
    """
    lines = len(first) - 1
    line = np.repeat(np.arange(lines), np.diff(first))
    # One sortable code per word: how common it is, then its hash. Few lines sort faster as short integers.
    rest = np.uint64(64 - FREQUENCY_BITS)
    order = np.argsort(rarity[(words >> rest).astype(np.int64)] << rest | words & ((np.uint64(1) << rest) - np.uint64(1)))
    order = order[np.argsort(line[order].astype(np.uint16 if lines <= 1 << 16 else np.int64), kind="stable")]
    line, words = line[order], words[order]
    fresh = np.ones(len(line), bool)
    fresh[1:] = (line[1:] != line[:-1]) | (words[1:] != words[:-1])
    line, words = line[fresh], words[fresh]
    start = np.searchsorted(line, np.arange(lines + 1))
    size = np.diff(start)
    bits, mark = np.zeros(lines, np.uint64), np.zeros(lines, np.uint64)
    filled = size > 0
    if filled.any():
        bits[filled] = np.bitwise_xor.reduceat(np.uint64(1) << (words & np.uint64(63)), start[:-1][filled])
        mark[filled] = np.add.reduceat(mix(words), start[:-1][filled])
    need = -(-percent * size // 100)
    # A set of n words can only match another one with n or more of its own if it can miss a word.
    entries = np.where((need == size) & (100 * size < percent * (size + 1)), 0, size - need + 1)
    begin = np.concatenate([[0], np.cumsum(entries)])
    at = np.repeat(start[:-1] - begin[:-1], entries) + np.arange(begin[-1])
    return {"size": size, "bits": bits.view(np.int64), "mark": mark.view(np.int64), "prefix": words[at].view(np.int64), "begin": begin}


LINE_SCHEMA = "doc long, line int, size int, bits long, mark long, prefix array<long>"


def _lines(rarity: np.ndarray, percent: int, min_words: int):
    """The lines of a scan task that are not equal to an earlier one of it; of the others, where they stand."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[int, int]] = {}
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for rows, numbers, words, first in line_words(batch.column("text")):
                x = line_sets(words, first, rarity, percent)
                some = np.flatnonzero((x["size"] > 0) & (np.diff(first) >= min_words))
                doc, number = ids[rows[some]], numbers[some]
                repeat = np.zeros(len(some), bool)
                if len(seen) > REMEMBERED:
                    seen.clear()
                for k, at in enumerate(zip(x["mark"][some].tolist(), doc.tolist(), number.tolist(), strict=True)):
                    known = seen.get(at[0])
                    if known is not None and known < at[1:]:
                        repeat[k] = True
                    else:
                        seen[at[0]] = at[1:]
                # A settled repeat has size 0 and no prefix.
                count = np.where(repeat, 0, np.diff(x["begin"])[some])
                begin = np.concatenate([[0], np.cumsum(count)])
                prefix = x["prefix"][np.repeat(x["begin"][:-1][some] - begin[:-1], count) + np.arange(begin[-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(number.astype(np.int32)), pa.array(np.where(repeat, 0, x["size"][some]).astype(np.int32)),
                     pa.array(x["bits"][some]), pa.array(x["mark"][some]), pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(prefix))],
                    names=["doc", "line", "size", "bits", "mark", "prefix"])

    return lines


def _alike(x: Rows, y: Rows, percent: int) -> np.ndarray:
    """Whether line pairs may match, by length, position of the shared word and parity."""
    total = x["size"] + y["size"]
    need = -(-percent * total // (100 + percent))
    left = np.minimum(x["size"] - x["position"], y["size"] - y["position"])
    return (left >= need) & (np.bitwise_count(x["bits"] ^ y["bits"]) <= total - 2 * need)


def small_buckets(rows: Rows, percent: int, first: int) -> tuple[list[tuple[np.ndarray, ...]], Rows]:
    """The first earlier lines that may match each line of small buckets; also the rows of the other buckets.

    All small buckets are compared at once. The first and last bucket of a batch may go on
    in another one and are left.
    """
    key = rows["bucket"]
    if not len(key):
        return [], rows
    cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
    size = np.diff(cuts)
    small = size <= SMALL
    small[[0, -1]] = False
    inside = np.repeat(small, size)
    count, pairs = np.zeros(len(key), np.int64), []
    for lag in range(1, SMALL):
        i = np.flatnonzero(inside[lag:] & (key[lag:] == key[:-lag]) & (count[lag:] < first) & rows["open"][lag:]) + lag
        x, y = ({k: v[at] for k, v in rows.items()} for at in (i, i - lag))
        passed = _alike(x, y, percent)
        count[i[passed]] += 1
        if passed.any():
            pairs.append(tuple(v[passed] for v in (x["doc"], x["line"], y["doc"], y["line"])))
    return pairs, {k: v[~inside] for k, v in rows.items()}


def _matched(percent: int, first: int):
    """Earlier lines that may match each open one, up to ``first`` per bucket, from rows sorted by bucket and line."""
    def rows_of(batch: pa.RecordBatch) -> Rows:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        return rows | {"bits": rows["bits"].view(np.uint64)}

    def out(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names=["doc", "line", "doc0", "line0"])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []

        def other_rows() -> Iterator[Rows]:
            for batch in batches:
                pairs, rest = small_buckets(rows_of(batch), percent, first)
                parts.extend(pairs)
                yield rest

        for early, rows in bucket_runs(other_rows(), None):
            rows = {k: v[rows["open"]] for k, v in rows.items()}
            for at in range(0, len(rows["bucket"]), STEP):
                x = {k: v[at:at + STEP] for k, v in rows.items()}
                left, count = np.arange(len(x["doc"])), np.zeros(len(x["doc"]), int)
                for start in range(0, len(early["bucket"]), STEP):
                    y = {k: v[None, start:start + STEP] for k, v in early.items()}
                    some = {k: v[left, None] for k, v in x.items()}
                    before = (y["doc"] < some["doc"]) | (y["doc"] == some["doc"]) & (y["line"] < some["line"])
                    if not before.any():
                        break
                    passed = _alike(some, y, percent) & before
                    passed &= np.cumsum(passed, axis=1) + count[left, None] <= first
                    i, j = np.nonzero(passed)
                    if len(i):
                        parts.append((x["doc"][left[i]], x["line"][left[i]], y["doc"][0, j], y["line"][0, j]))
                    count[left] += passed.sum(axis=1)
                    left = left[count[left] < first]
                    if not len(left):
                        break
            if len(parts) > 500:
                yield out(parts)
                parts.clear()
        if parts:
            yield out(parts)

    return matched


def verify_lines(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Lines ``(doc, line)`` of candidate pairs whose full word sets match."""
    needed = line_filter(pairs.select("doc", "line").union(pairs.select("doc0", "line0")))
    shared = texts.sparkSession.sparkContext.broadcast(needed)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            breaks = pc.count_substring(batch.column("text"), "\n").fill_null(0).to_numpy(zero_copy_only=False)
            some = np.unique(held_lines(shared.value, ids, breaks + 1)[0])
            ids = ids[some]
            for rows, numbers, words, first in line_words(batch.column("text").take(pa.array(some))):
                at = np.flatnonzero(held(shared.value, ids[rows], numbers))
                found = [np.unique(words[first[k]:first[k + 1]]).tobytes() for k in at.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows[at]]), pa.array(numbers[at].astype(np.int32)), pa.array(found, pa.binary())],
                                                 names=["doc", "line", "words"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("words"), batch.column("words0"), strict=True):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["doc", "line"]).filter(pa.array(keep, pa.bool_()))

    words = stored(texts.mapInArrow(sets, "doc long, line int, words binary"), "compared-lines")
    both = pairs.join(words, ["doc", "line"]).join(words.toDF("doc0", "line0", "words0"), ["doc0", "line0"])
    return both.select("doc", "line", "words", "words0").mapInArrow(compare, "doc long, line int").distinct()


def _filed(lines: DataFrame, keys: DataFrame, by_word: bool) -> DataFrame:
    """Entries of ``lines`` that may be one of ``keys``, by line or by the word they are filed under."""
    shared = lines.sparkSession.sparkContext.broadcast(line_filter(keys.toDF("doc", "line")))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not by_word:
                batch = batch.filter(pa.array(held(shared.value, batch.column("doc").to_numpy(), batch.column("line").to_numpy())))
            size = batch.column("prefix").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            row, bucket = np.repeat(np.arange(len(batch)), size), batch.column("prefix").flatten().to_numpy()
            position = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            if by_word:
                at = np.flatnonzero(held(shared.value, bucket, np.zeros(len(bucket), np.int32)))
                row, bucket, position = row[at], bucket[at], position[at]
            left = batch.select(["doc", "line", "size", "bits"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*left.columns, pa.array(position.astype(np.int32)), pa.array(bucket)], names=[*left.schema.names, "position", "bucket"])

    return lines.select("doc", "line", "size", "bits", "prefix").mapInArrow(some, "doc long, line int, size int, bits long, position int, bucket long")


def repeated_lines(docs: DataFrame, percent: int = 90, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines ``(doc, line)``, numbered from 0, that match an earlier line of the corpus.

    Two lines match if the words they share are at least ``percent`` percent of
    the words either has, by Jaccard. Lines come in the order of document id and
    line number. Lines of fewer than ``min_words`` words never match: short
    headings and greetings repeat without being copies.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).filter("doc IS NOT NULL")
    rarity = word_rarity(texts)
    lines = texts.mapInArrow(_lines(rarity, percent, min_words), LINE_SCHEMA)
    # Settled repeats have a class of their own each, so that they do not meet.
    own = F.when(F.col("size") == 0, F.xxhash64("doc", "line"))
    place = F.row_number().over(Window.partitionBy("mark", "size", "bits", "_own").orderBy("doc", "line"))
    lines = stored(lines.withColumn("_own", own).withColumn("repeats", (place > 1) | (F.col("size") == 0)).drop("mark", "_own"), "line-classes")
    gone = lines.filter("repeats").select("doc", "line")
    lines = lines.filter("NOT repeats AND size(prefix) > 0")
    filed = lines.select("doc", "line", "size", "bits", F.posexplode("prefix").alias("position", "bucket"))

    def search(entries: DataFrame, first: int) -> DataFrame:
        return (by_bucket(entries).sortWithinPartitions("bucket", "doc", "line")
                .mapInArrow(_matched(percent, first), CANDIDATES).distinct())

    found = stored(search(filed.withColumn("open", F.lit(True)), FIRST), "line-candidates")
    verified = stored(verify_lines(found, texts, percent), "verified-lines")
    # Lines that reported as many candidates as the first search allows, and matched none, try all.
    more = stored(found.groupBy("doc", "line").count().filter(F.col("count") >= FIRST).select("doc", "line")
                  .join(verified, ["doc", "line"], "left_anti"), "unsettled-lines")
    if more.take(1):
        # Only entries of the words that these lines are filed under are shuffled again.
        unsettled = _filed(lines, more, by_word=False).join(more, ["doc", "line"], "left_semi")
        buckets = stored(unsettled.select("bucket").distinct(), "unsettled-words")
        entries = _filed(lines, buckets.withColumn("line", F.lit(0)), by_word=True).join(buckets, "bucket", "left_semi")
        opened = entries.join(more.withColumn("open", F.lit(True)), ["doc", "line"], "left").withColumn("open", F.coalesce("open", F.lit(False)))
        rest = stored(search(opened, sys.maxsize).join(found, ["doc", "line", "doc0", "line0"], "left_anti"), "line-candidates")
        verified = verified.unionByName(verify_lines(rest, texts, percent))
    return gone.unionByName(verified).distinct()


def _lines_in(known: Broadcast, doubts: Broadcast | None = None) -> Callable[..., Column]:
    """A function of a document and its number of lines: those that the filter ``known`` holds, or null.

    For documents that the filter ``doubts`` holds, it returns the line -1 alone.
    """

    @F.arrow_udf("array<int>")
    def found(doc: pa.Array, count: pa.Array) -> pa.Array:
        given = pc.and_(doc.is_valid(), count.is_valid()).to_numpy(zero_copy_only=False)
        ids, count = doc.fill_null(0).to_numpy(), np.where(given, count.fill_null(0).to_numpy(), 0)
        row, line = held_lines(known.value, ids, count)
        if doubts is not None:
            doubt = held(doubts.value, ids, np.zeros(len(ids), np.int32)) & doc.is_valid().to_numpy(zero_copy_only=False)
            sure = ~doubt[row]
            row, line = np.append(row[sure], np.flatnonzero(doubt)), np.append(line[sure], np.full(doubt.sum(), -1))
            order = np.argsort(row, kind="stable")
            row, line = row[order], line[order]
        size = np.bincount(row, minlength=len(doc))
        offsets = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(line.astype(np.int32)), mask=pa.array(size == 0))

    return found.asNondeterministic()  # Spark then calls it once per row, also where a filter reads its result


def remove_repeated_lines(docs: DataFrame, percent: int = 90, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines that match an earlier one; see :func:`repeated_lines`.

    Adds ``n_lines``, the lines that a text had, and ``n_removed``. A null text
    stays null, a text may end up empty, and no document is dropped. Documents with a
    repeated id lose a line number that any of them loses. Older columns of the two
    names are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    gone = stored(repeated_lines(docs, percent, min_words, id_col, text_col), "removed-lines")
    given = F.col(f"`{text_col}`")
    count = F.octet_length(given) - F.octet_length(F.replace(given, F.lit("\n"), F.lit(""))) + 1
    rows = docs.withColumn("_line_doc", F.col(f"`{id_col}`").cast("long")).withColumn("_count", count)
    share = docs.sparkSession.sparkContext.broadcast
    known = share(line_filter(gone))
    # A filter tells which lines of a text go, so that texts need no shuffle. It may name other
    # lines too, and repeated ids share their lines: such documents are joined with the exact list.
    named = rows.select(F.col("_line_doc").alias("doc"), F.explode(_lines_in(known)("_line_doc", "_count")).alias("line"))
    wrong = named.join(gone, ["doc", "line"], "left_anti").select("doc")
    repeated = rows.filter("_line_doc IS NOT NULL").groupBy(F.col("_line_doc").alias("doc")).count().filter("count > 1").select("doc")
    doubtful = stored(wrong.union(repeated).distinct().withColumn("line", F.lit(0)), "doubtful-documents")
    rows = rows.withColumn("_gone", _lines_in(known, share(line_filter(doubtful)))("_line_doc", "_count"))
    doubt = F.coalesce(F.get("_gone", F.lit(0)), F.lit(0)) < 0
    exact = gone.groupBy(F.col("doc").alias("_line_doc")).agg(F.collect_set("line").alias("_gone"))
    rows = rows.filter(~doubt).unionByName(rows.filter(doubt).drop("_gone").join(exact, "_line_doc", "left"))
    # A column of its own, so that a text is split once and not again for each line.
    rows = rows.withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split(given, "\n")))
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone"), lambda i: F.get("_lines", i))
    text = F.when(F.col("_gone").isNull(), F.col(f"`{text_col}`")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return rows.select(*columns, F.coalesce("_count", F.lit(0)).alias("n_lines"),
                       F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))
