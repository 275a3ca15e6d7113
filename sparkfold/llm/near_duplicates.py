"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Minima of many hash functions are
taken over the set: groups of them (bands) are bucket keys that similar documents
are almost sure to share, and the low bits of each are kept, packed, as a sketch.
Two documents of one bucket are compared by the bits in which their sketches
differ; the share of equal minima, corrected for chance collisions of low bits,
estimates their similarity. Pairs that may be similar enough are confirmed on the
full sets.

Equal sets are one class from the start. Every document of a bucket is then linked
to its best match among the bucket's first ones, which joins a large group of near
copies without pairing all of it. After that, all other pairs that could still
join two groups are tested.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.buckets import Rows, bucket_runs, by_bucket, passing_pairs
from sparkfold.llm.components import linked_components
from sparkfold.llm.storage import stored
from sparkfold.llm.text_arrays import mix, shingles, text_blocks, word_hashes

# 24 bands of 5 minima: a pair with similarity 0.85 shares none with probability
# (1 - 0.85 ** 5) ** 24, below one in a million; at 0.8 it is 7 in a hundred thousand.
BANDS, BAND_ROWS = 24, 5
MINIMA = BANDS * BAND_ROWS
LOW_BITS = 4
# Estimates vary by about 0.035; pairs up to five times that below the threshold are confirmed.
MARGIN = 0.17
HEADS = 1024
# Bits of the parity map of a set: two sets differ in at least as many items as their maps in bits.
PARITY_BITS = 2048

_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)).astype(np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, distinct shingles, offsets)`` per block; each row's are ascending."""
    for lo, hi, data, offsets in text_blocks(column):
        found, begin = shingles(*word_hashes(data, offsets), size)
        sets = [np.unique(found[begin[k]:begin[k + 1]]) for k in range(hi - lo)]
        yield lo, hi, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def minima(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of each hash function over each non-empty set."""
    out = np.empty((MINIMA, len(offsets) - 1), np.uint32)
    if not out.size:
        return out.T
    x = (items >> np.uint64(32)).astype(np.uint32)
    for k, factor in enumerate(_FACTORS):
        y = x * factor
        y ^= y >> np.uint32(15)
        y *= np.uint32(0x2C1B3C6D)
        out[k] = np.minimum.reduceat(y, offsets[:-1])
    return out.T


def _sketches(size: int):
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, items, offsets in shingle_sets(batch.column("text"), size):
                count = np.diff(offsets)
                some = count > 0
                least = np.zeros((hi - lo, MINIMA), np.uint32)
                begin = np.append(offsets[:-1][some], len(items))
                least[some] = minima(items, begin)
                sums = np.zeros((2, hi - lo), np.uint64)
                if some.any():
                    sums[0, some] = np.add.reduceat(items, begin[:-1])
                    sums[1, some] = np.add.reduceat(mix(items), begin[:-1])
                bands = np.full((hi - lo, BANDS), np.arange(BANDS), np.uint64)
                for k in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + least[:, k::BAND_ROWS])
                parity = np.zeros((hi - lo, PARITY_BITS), bool)
                np.logical_xor.at(parity, (np.repeat(np.arange(hi - lo), count), (items & np.uint64(PARITY_BITS - 1)).astype(np.int64)), True)
                low = (least & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint8)
                packed = low[:, ::2] | low[:, 1::2] << LOW_BITS
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), pa.array(count), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.view(np.int64).ravel())),
                     pa.array([x.tobytes() for x in packed], pa.binary()), pa.array([x.tobytes() for x in np.packbits(parity, axis=1)], pa.binary())],
                    names=["id", "size", "sum1", "sum2", "bands", "sketch", "parity"])
    return sketched


def similarity_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed sketches, given as 64-bit words along the last axis."""
    different = a ^ b
    different |= different >> np.uint64(1)
    different |= different >> np.uint64(2)
    different &= np.uint64(0x1111111111111111)
    equal = 1 - np.bitwise_count(different).sum(axis=-1) / MINIMA
    chance = 2.0 ** -LOW_BITS
    return (equal - chance) / (1 - chance)


def _rows(batch: pa.RecordBatch) -> Rows:
    flat = np.frombuffer(b"".join(x.as_py() + b"\0" * (-len(x.as_py()) % 8) for x in batch.column("sketch")), np.uint64)
    out = {"bucket": batch.column("bucket").to_numpy(), "order": batch.column("id").to_numpy(),
           "sketch": flat.reshape(batch.num_rows, -1)}
    if "component" in batch.schema.names:
        parity = np.frombuffer(b"".join(x.as_py() for x in batch.column("parity")), np.uint64).reshape(batch.num_rows, -1)
        out |= {"component": batch.column("component").to_numpy(), "size": batch.column("size").to_numpy(), "parity": parity}
    return out


def _candidates(percent: int, best_only: bool):
    least = percent / 100 - MARGIN

    def test(x: Rows, y: Rows) -> np.ndarray:
        estimate = similarity_estimate(x["sketch"], y["sketch"])
        passed = estimate >= least
        if not best_only:
            passed &= x["component"] != y["component"]
            i, j = np.nonzero(passed & (y["order"] < x["order"]))
            total = x["size"][i, 0] + y["size"][0, j]
            differ = np.bitwise_count(x["parity"][i, 0] ^ y["parity"][0, j]).sum(axis=-1)
            passed[i, j] = differ <= total - 2 * -(-percent * total // (100 + percent))
        return np.where(passed, estimate, np.nan)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            a, b, score = (np.concatenate(c) for c in zip(*out, strict=True))
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(score)], names=["a", "b", "estimate"])

        for early, rows in bucket_runs(map(_rows, batches), HEADS if best_only else None):
            parts = list(passing_pairs(early, rows, test)) if best_only else passing_pairs(early, rows, test)
            if best_only:
                i, j, score = (np.concatenate(c) for c in zip(*parts, strict=True))
                order = np.lexsort((early["order"][j], -score, i))
                first = order[np.concatenate([[True], np.diff(i[order]) > 0])] if len(order) else order
                parts = [(i[first], j[first], score[first])]
                # Their matches, and rows beyond the first ones that found none, are named as
                # their own pairs: they take part in the second search.
                late = np.setdiff1d(np.flatnonzero(rows["order"] > early["order"][-1]), i) if len(early["order"]) == HEADS else i[:0]
                own = np.concatenate([early["order"][np.unique(j)], rows["order"][late]])
                out.append((own, own, np.full(len(own), -1.0)))
            for i, j, score in parts:
                if len(i):
                    out.append((rows["order"][i], early["order"][j], score))
                    if sum(len(x[0]) for x in out) > 10_000:
                        yield flush()
        if out:
            yield flush()

    return found


def full_sets(texts: DataFrame, needed: DataFrame, size: int) -> DataFrame:
    """``(id, items)``: the shingle sets of the needed documents."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, items, offsets in shingle_sets(batch.column("text"), size):
                found = [items[offsets[k]:offsets[k + 1]].tobytes() for k in range(hi - lo)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo), pa.array(found, pa.binary())], names=["id", "items"])

    return texts.join(needed.hint("merge"), "id", "left_semi").mapInArrow(sets, "id long, items binary")


def confirm_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep pairs ``(a, b)`` whose full shingle sets have ``100 * common >= percent * all``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(z.as_py(), np.uint64) for z in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` percent alike.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a
    text with fewer than ``size`` words is one shingle, and one without words has
    none and is linked with nothing. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether
    that is the document itself). Rows with a repeated id are one document with
    several texts. Rows without an id are kept and linked with nothing.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(texts.mapInArrow(_sketches(size), "id long, size long, sum1 long, sum2 long, bands array<long>, sketch binary, parity binary"), "sketches")
    full = rows.filter("id IS NOT NULL AND size > 0")
    classes = full.groupBy("size", "sum1", "sum2").agg(F.min("id").alias("first"))
    members = stored(full.join(classes, ["size", "sum1", "sum2"]).select("id", "first").distinct(), "members")
    chosen = full.join(members.filter("id = first").select("id"), "id", "left_semi")

    def search(some: DataFrame, best_only: bool) -> DataFrame:
        ordered = by_bucket(some).sortWithinPartitions("bucket", "id")
        return ordered.mapInArrow(_candidates(percent, best_only), "a long, b long, estimate double")

    # One link per document first: to its likeliest match in any bucket.
    best = search(chosen.select("id", "sketch", F.explode("bands").alias("bucket")), True)
    best = stored(best.groupBy("a").agg(F.max_by("b", F.struct("estimate", -F.col("b"))).alias("b")), "best")
    needed = best.select(F.col("a").alias("id")).unionByName(best.select(F.col("b").alias("id"))).distinct()
    sets = stored(full_sets(texts, needed, size), "shingle-sets")
    copies = members.filter("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = stored(confirm_links(best.filter("a != b"), sets, percent).unionByName(copies), "confirmed")
    groups = stored(linked_components(links), "groups")
    # Then every pair of a bucket that could still join two groups. Only documents
    # with a possible match anywhere take part.
    chosen = (chosen.join(needed, "id", "left_semi").join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    places = chosen.select("id", "component", F.explode("bands").alias("bucket"))
    mixed = (places.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").select("bucket"))
    open_places = places.join(mixed, "bucket", "left_semi").select("id", "bucket")
    rest = search(open_places.join(chosen.select("id", "component", "size", "sketch", "parity"), "id"), False)
    more = stored(confirm_links(rest.select("a", "b").distinct(), sets, percent), "confirmed")
    groups = linked_components(links.unionByName(more)) if more.take(1) else groups
    return (rows.join(groups, "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
