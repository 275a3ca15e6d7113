"""Total orders, ranks and top-k without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's position inside its partition below it.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(df: DataFrame, order: Sequence[Column | str],
                      name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` across the whole table.

    A window without ``partitionBy`` would sort everything in one task. Here
    the rows are range-partitioned on the order, numbered inside each
    partition, frozen with a reliable checkpoint, and shifted by the row
    counts of the partitions before them. The per-partition counts are one
    row per partition, so broadcasting them is bounded by the partition
    count, not the data.

    The checkpoint matters for correctness: the counts and the numbered rows
    must come from one and the same partitioning, and a range partitioner
    samples afresh each time it is planned. Reading both from the frozen rows
    also keeps the numbering stable if an executor is lost.

    Rows that tie on every order column get consecutive numbers in any order.
    A hash of each row's own columns breaks such ties, so distinct rows that
    share a key (even a third of the table) are split across range
    partitions. Exact copies hash alike and stay together; they are
    interchangeable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order) + [F.col("_tie")]
    checkpoint_root(spark)
    ranged = (df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in df.columns]))
              .repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + 1)
            .drop("_mid", "_part", "_offset", "_tie"))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end,
    so only k rows per partition ever move. The rank is then numbered over
    those k rows alone.
    """
    order_cols = _cols(order)
    best = df.orderBy(*order_cols).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def top_k_per_group(df: DataFrame, group: Sequence[Column | str],
                    order: Sequence[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` inside every group, ranked 1..k.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so a group with millions of candidates still
    sends at most k rows per partition.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))
