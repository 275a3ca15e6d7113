"""Sums over all pairs of items that the same users have, without a row for each user and pair.

Items are dealt to ``BLOCKS`` blocks. A task compares two blocks over all users, so it
knows the whole sums of its pairs, and only the ratings themselves cross the network,
once for each block that theirs is compared with.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 32
# Ratings of whole users that are packed together.
CROWD = 1 << 20
# Pairs of items whose sums a task holds at once, and pairs of ratings that it adds at once.
CELLS = 1 << 20


def _small(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(values.max())) if values.min() >= 0 else values


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratings sorted by user as one row per crowd of whole users and block of items."""
    def packed(crowd: pa.Table) -> pa.RecordBatch:
        user, item, rating, block = (crowd[c].to_numpy() for c in ("user_id", "item_id", "rating", "block"))
        number = np.cumsum(np.append(False, user[1:] != user[:-1]))
        order = np.argsort(block, kind="stable")
        blocks, starts = np.unique(block[order], return_index=True)
        parts = [pickle.dumps([_small(np.bincount(number[part], minlength=number[-1] + 1)), _small(item[part]), _small(rating[part])])
                 for part in np.split(order, starts[1:])]
        return pa.RecordBatch.from_pydict({"crowd": pa.array(np.full(len(blocks), user[0])), "block": pa.array(blocks),
                                           "ratings": pa.array(parts, pa.binary())})

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= CROWD:
            crowd = pa.Table.from_batches(held)
            users = crowd["user_id"].to_numpy()
            whole = int(np.searchsorted(users, users[-1]))
            if whole:
                yield packed(crowd.slice(0, whole))
                held, size = crowd.slice(whole).to_batches(), size - whole
    if size:
        yield packed(pa.Table.from_batches(held))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all spans, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def rounds(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Neighbouring spans in slices of about ``limit`` positions, at least one span each."""
    ends = np.cumsum(lengths)
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield slice(first, last)
        first = last


def _compare(weighted: bool, min_users: int):
    """Sums of every pair of items from two blocks, from all crowds of users."""
    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (k.as_py() for k in key)
        sides = {low: {}, high: {}}
        for batch in batches:
            for crowd, block, ratings in zip(*(batch.column(c).to_pylist() for c in ("crowd", "block", "ratings"))):
                sides[block][crowd] = pickle.loads(ratings)
        crowds = [c for c in sides[low] if c in sides[high]]
        if not crowds:
            return
        (n_left, left, x), (n_right, right, y) = (
            [np.concatenate([sides[block][c][i] for c in crowds]).astype(np.int64) for i in range(3)] for block in (low, high))
        items1, left = np.unique(left, return_inverse=True)
        items2, right = np.unique(right, return_inverse=True)
        # Each rating on the left meets the span of its user's ratings on the right.
        start, length = np.repeat(np.cumsum(n_right) - n_right, n_left), np.repeat(n_right, n_left)
        order = np.argsort(left, kind="stable")
        left, x, start, length = left[order], x[order], start[order], length[order]
        at_once = max(1, CELLS // len(items2))
        for first in range(0, len(items1), at_once):
            size = min(at_once, len(items1) - first) * len(items2)
            mine = slice(*np.searchsorted(left, [first, first + at_once]))
            sums = np.zeros((4 if weighted else 1, size))
            for part in rounds(length[mine], CELLS):
                n = length[mine][part]
                at = spans(start[mine][part], n)
                cell = np.repeat((left[mine][part] - first) * len(items2), n) + right[at]
                sums[0] += np.bincount(cell, minlength=size)
                if weighted:
                    a, b = np.repeat(x[mine][part], n), y[at]
                    for total, product in zip(sums[1:], (a * b, a * a, b * b)):
                        total += np.bincount(cell, product, minlength=size)
            found = np.flatnonzero(sums[0] >= max(1, min_users))
            a, b = items1[first + found // len(items2)], items2[found % len(items2)]
            keep = a < b if low == high else np.full(len(found), True)
            found, a, b = found[keep], a[keep], b[keep]
            columns = {"item1": np.minimum(a, b), "item2": np.maximum(a, b), "num_pairs": sums[0][found].astype(np.int64)}
            if weighted:
                xy, xx, yy = sums[1:, found].astype(np.int64)
                columns |= {"sxy": xy, "sxx": np.where(a < b, xx, yy), "syy": np.where(a < b, yy, xx)}
            yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})

    return compare


def item_pairs(current: DataFrame, weighted: bool = True, min_users: int = 1) -> DataFrame:
    """``item1 < item2`` and ``num_pairs``, the users who have both, where they are at least ``min_users``.

    ``current`` holds one row ``user_id, item_id, rating`` per user and item, all whole
    numbers. If ``weighted``, ``sxy``, ``sxx`` and ``syy`` are the sums of products of both ratings
    over these users. Users with very many items are spread over all tasks like any other.
    """
    block = F.pmod(F.xxhash64("item_id"), F.lit(BLOCKS)).cast("int").alias("block")
    rated = (current.filter("user_id IS NOT NULL AND item_id IS NOT NULL")
             .select(*(F.col(c).cast("bigint") for c in ("user_id", "item_id", "rating")), block)
             .repartition("user_id").sortWithinPartitions("user_id"))
    packed = rated.mapInArrow(_pack, "crowd bigint, block int, ratings binary")
    dealt = packed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))).select(
        F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"), "crowd", "block", "ratings")
    sums = ", sxy bigint, sxx bigint, syy bigint" if weighted else ""
    return dealt.groupBy("low", "high").applyInArrow(_compare(weighted, min_users), f"item1 bigint, item2 bigint, num_pairs bigint{sums}")


# Users are dealt to this many crowds and items to this many shelves when items are recommended.
CROWDS, SHELVES = 64, 4


def _prefer(k: int):
    """The best unrated items of one shelf for each user of a crowd, a few too many where they are nearly equal."""
    def prefer(rated: pa.Table, alike: pa.Table) -> pa.Table:
        user, item, rating = (rated[c].to_numpy() for c in ("user_id", "item_id", "rating"))
        known, other, score = (alike[c].to_numpy() for c in ("item_id", "other", "score"))
        order = np.argsort(known, kind="stable")
        known, score = known[order], score[order]
        others, column = np.unique(other[order], return_inverse=True)
        order = np.argsort(user, kind="stable")
        user, item, rating = user[order], item[order], rating[order]
        users, first, n_rated = np.unique(user, return_index=True, return_counts=True)
        found = []
        # A few users at a time, each with a row of all items of the shelf.
        at_once = max(1, CELLS // max(1, len(others)))
        for low in range(0, len(users) if len(others) else 0, at_once):
            some = users[low:low + at_once]
            mine = slice(first[low], first[low] + n_rated[low:low + at_once].sum())
            row = np.repeat(np.arange(len(some)) * len(others), n_rated[low:low + at_once])
            start, end = (np.searchsorted(known, item[mine], side) for side in ("left", "right"))
            total, met = np.zeros(len(some) * len(others)), np.zeros(len(some) * len(others), bool)
            for part in rounds(end - start, CELLS):
                n = (end - start)[part]
                at = spans(start[part], n)
                cell = np.repeat(row[part], n) + column[at]
                total += np.bincount(cell, np.repeat(rating[mine][part], n) * score[at], minlength=len(total))
                met[cell] = True
            place = np.minimum(np.searchsorted(others, item[mine]), len(others) - 1)
            has = others[place] == item[mine]
            met[row[has] + place[has]] = False
            total = np.where(met, total, -np.inf).reshape(len(some), -1)
            least = np.partition(total, -k, axis=1)[:, -k] if k < len(others) else np.full(len(some), -np.inf)
            who, what = np.nonzero((total >= least[:, None] - 2e-6) & np.isfinite(total))
            found.append((some[who], others[what], total[who, what]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(columns, names=["user_id", "item_id", "preference"])

    return prefer


def preferred_items(current: DataFrame, alike: DataFrame, k: int) -> DataFrame:
    """``user_id, item_id, preference`` of every user's best unrated items; at least the first ``k`` after rounding to 6 decimals.

    The preference for an item is the sum of ``score`` times rating over the rated items that
    ``alike`` (``item_id, other, score``, both directions) ties it to. A task works on a crowd of
    users and a shelf of items, so only ratings and ``alike`` cross the network, not their products.
    """
    crowd, shelf = F.pmod(F.xxhash64("user_id"), F.lit(CROWDS)).cast("int"), F.pmod(F.xxhash64("other"), F.lit(SHELVES)).cast("int")
    rated = current.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"), crowd.alias("crowd"),
                           F.explode(F.sequence(F.lit(0), F.lit(SHELVES - 1))).alias("shelf"))
    tied = alike.select("item_id", "other", "score", shelf.alias("shelf"), F.explode(F.sequence(F.lit(0), F.lit(CROWDS - 1))).alias("crowd"))
    return rated.groupBy("crowd", "shelf").cogroup(tied.groupBy("crowd", "shelf")).applyInArrow(
        _prefer(k), "user_id bigint, item_id bigint, preference double")
