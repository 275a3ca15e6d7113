"""Candidate pairs among rows that share a bucket, found in sorted partitions.

Rows come sorted by bucket and order, so a bucket is a run of rows. Each row is
compared with earlier rows of its bucket by a vectorised test on small sketches,
and only pairs that pass leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Earlier rows that a row is compared with at a time, so memory per step is fixed.
STEP = 1024

Rows = dict[str, np.ndarray]


def by_bucket(rows: DataFrame) -> DataFrame:
    """``rows`` with every ``bucket`` in one partition.

    Rows that come from a join on the bucket are shuffled once more: Spark would otherwise
    rely on the join's partitions, and may give those up while the query runs.
    """
    return rows.repartition(F.xxhash64("bucket"))


def bucket_runs(batches: Iterator[Rows], heads: int | None) -> Iterator[tuple[Rows, Rows]]:
    """Yield ``(earlier rows, rows)`` of each bucket with two or more rows.

    ``rows`` may include the earlier ones. With ``heads``, only that many first
    rows of a bucket are kept for comparison, whatever its size.
    """
    kept: Rows | None = None  # of the bucket that the last batch ended in
    for batch in batches:
        key = batch["bucket"]
        if not len(key):
            continue
        cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        starts, ends = cuts[:-1], cuts[1:]
        carried = kept is not None and kept["bucket"][0] == key[0]
        for a, b in zip(starts[(ends - starts > 1) | (carried & (starts == 0))], ends[(ends - starts > 1) | (carried & (starts == 0))], strict=True):
            rows = {k: v[a:b] for k, v in batch.items()}
            early = {k: np.concatenate([kept[k], v]) for k, v in rows.items()} if carried and a == 0 else rows
            yield ({k: v[:heads] for k, v in early.items()}, rows)
        a = starts[-1]
        last = {k: v[a:] for k, v in batch.items()}
        if carried and len(starts) == 1:
            last = {k: np.concatenate([kept[k], v]) for k, v in last.items()}
        kept = {k: v[:heads].copy() for k, v in last.items()}


def passing_pairs(early: Rows, rows: Rows, test: Callable[[Rows, Rows], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(row, earlier row, score)`` of pairs with a score from ``test``; NaN rejects a pair."""
    for x in range(0, len(rows["bucket"]), STEP):
        some = {k: v[x:x + STEP, None] for k, v in rows.items()}
        for y in range(0, len(early["bucket"]), STEP):
            other = {k: v[None, y:y + STEP] for k, v in early.items()}
            score = np.where(other["order"] < some["order"], test(some, other), np.nan)
            i, j = np.nonzero(~np.isnan(score))
            yield i + x, j + y, score[i, j]
