"""Repeatable train/test splits and ordered fold assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.ordering import global_row_number

_UNIT_BITS = 53


def unit_hash(key: Column | str, seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on ``key`` and ``seed``."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed).cast("bigint"), k)
    return h.bitwiseAND(F.lit((1 << _UNIT_BITS) - 1)).cast("double") / float(1 << _UNIT_BITS)


def hash_split(df: DataFrame, key: str, seed: int = 42,
               weights: Sequence[float] = (0.6, 0.4),
               names: Sequence[str] = ("train", "test"), split_col: str = "split") -> DataFrame:
    """Label every row with a split chosen from a hash of ``key`` and ``seed``.

    Unlike ``randomSplit``, the label never depends on file layout or
    partitioning, so reruns assign every row identically.
    """
    total = float(sum(weights))
    u = unit_hash(key, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    label = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        label = F.when(u < F.lit(bound), F.lit(name)).otherwise(label)
    return df.withColumn(split_col, label)


def user_holdout(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 100000,
                 user_col: str = "user_id",
                 order: Sequence[Column | str] | None = None) -> DataFrame:
    """Number each user's rows and send positions ``start..stop`` to test, up to a cap.

    Positions come from one global numbering in (user, order), minus the
    user's first number, so a user with a huge share of the rows is still
    spread over many tasks. Candidates become test in (user, position) order
    until ``max_test`` are taken (no cap when ``max_test <= 0``). The default
    order is rated_at, item_id, then rating with NULLs first.
    """
    if order is None:
        order = ["rated_at", "item_id", F.col("rating").asc_nulls_first()]
    order_cols = [F.col(user_col)] + [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = global_row_number(ratings, order_cols, name="_rn")
    first = numbered.groupBy(user_col).agg(F.min("_rn").alias("_first"))
    positioned = (numbered.join(first, user_col)
                  .withColumn("position", F.col("_rn") - F.col("_first") + 1)
                  .drop("_first"))
    is_candidate = (F.col("position") >= start) & (F.col("position") <= stop)
    if max_test <= 0:
        return (positioned.withColumn("split", F.when(is_candidate, "test").otherwise("train"))
                .drop("_rn"))
    candidates = global_row_number(positioned.filter(is_candidate).select("_rn"),
                                   ["_rn"], name="_taken")
    taken = candidates.filter(F.col("_taken") <= max_test).select("_rn", F.lit(True).alias("_test"))
    return (positioned.join(taken, "_rn", "left")
            .withColumn("split", F.when(F.col("_test"), "test").otherwise("train"))
            .drop("_rn", "_test"))


def k_fold(df: DataFrame, order: Sequence[Column | str], k: int = 5,
           fold_col: str = "fold") -> DataFrame:
    """Assign each row to one of ``k`` contiguous folds of ``order`` (``ntile`` semantics).

    The first ``N mod k`` folds hold ``ceil(N/k)`` rows, the rest ``floor(N/k)``.
    """
    n = df.count()
    numbered = global_row_number(df, order, name="_rn")
    q, rem = divmod(n, k)
    big = rem * (q + 1)
    rn = F.col("_rn")
    fold = F.when(rn <= F.lit(big), F.floor((rn - 1) / F.lit(q + 1)) + 1)
    if q > 0:
        fold = fold.otherwise(F.lit(rem) + F.floor((rn - F.lit(big) - 1) / F.lit(q)) + 1)
    return numbered.withColumn(fold_col, fold.cast("int")).drop("_rn")
