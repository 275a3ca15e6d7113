"""Joins and counts along time: the latest row before another, open intervals, moving sums, bursts.

Time is cut into ranges or blocks that tasks share out, so no step needs all rows of
a key, or of the whole table, in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.session import checkpoint_root

MINUTES_PER_DAY = 1440


def as_of_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
               order: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Every left row with the latest right row that is not after it, or with NULLs.

    Among right rows of the same time the one with the greatest ``order`` columns counts.
    Both sides are put in order of time together and range-partitioned, so a moment with
    very many rows is spread as well. Each partition takes over the latest right row of
    those before it; that is one row per partition. The sides must not share column names.

    The rows are checkpointed once they are partitioned, because what is carried over and
    the rows themselves must come from the same ranges.
    """
    spark = left.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [right_time, *order, *(c for c in right.columns if c not in (right_time, *order))]
    found = right.filter(F.col(right_time).isNotNull()).select(
        F.col(right_time).alias("_time"), F.lit(0).alias("_side"), F.struct(*columns).alias("_right"))
    asked = left.select(F.col(left_time).alias("_time"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_left"))
    rows = found.unionByName(asked, allowMissingColumns=True)
    checkpoint_root(spark)
    ranged = (rows.repartitionByRange(n, "_time", "_side", F.xxhash64("_left", "_right"))
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_part").agg(F.max("_right").alias("_last"))
               .select("_part", F.max("_last").over(earlier).alias("_carried")))
    so_far = Window.partitionBy("_part").orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (ranged.withColumn("_found", F.max("_right").over(so_far)).filter("_side = 1")
               .join(F.broadcast(carried), "_part").withColumn("_found", F.coalesce("_found", "_carried")))
    return matched.select("_left.*", *(F.col("_found")[c].alias(c) for c in right.columns))


def open_per_minute(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """``minute, n_open, n_started``: how many intervals are open at some instant of each minute.

    Both ends belong to an interval. Minutes without an open one have no row. Each
    interval is an entry and an exit in every UTC day it touches, and a running sum of
    the day's entries and exits gives the open ones; intervals never meet each other.
    """
    minute = {c: F.floor(F.unix_micros(c) / F.lit(60_000_000)) for c in (start, end)}
    first_day, last_day = (F.floor(minute[c] / MINUTES_PER_DAY) for c in (start, end))
    spans = (intervals.select(minute[start].alias("_from"), minute[end].alias("_to"), F.explode(F.sequence(first_day, last_day)).alias("_day")))
    begin, close = F.greatest("_from", F.col("_day") * MINUTES_PER_DAY), F.least("_to", (F.col("_day") + 1) * MINUTES_PER_DAY - 1) + 1
    events = spans.select("_day", F.inline(F.array(
        F.struct(begin.alias("_minute"), F.lit(1).alias("_change"), (begin == F.col("_from")).cast("int").alias("_started")),
        F.struct(close.alias("_minute"), F.lit(-1).alias("_change"), F.lit(0).alias("_started")))))
    changes = events.groupBy("_day", "_minute").agg(F.sum("_change").alias("_change"), F.sum("_started").alias("_started"))
    day = Window.partitionBy("_day").orderBy("_minute")
    steps = (changes.withColumn("n_open", F.sum("_change").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_next", F.lead("_minute").over(day)).filter("n_open > 0"))
    filled = steps.select("_minute", "_started", "n_open", F.explode(F.sequence("_minute", F.col("_next") - 1)).alias("_at"))
    return filled.select(F.timestamp_seconds(F.col("_at") * 60).alias("minute"), "n_open",
                         F.when(F.col("_at") == F.col("_minute"), F.col("_started")).otherwise(0).alias("n_started"))


def in_blocks(df: DataFrame, position: str | Column, length: int, reach: int) -> DataFrame:
    """Rows dealt to blocks of ``length`` along ``position``, with what the next block looks back on.

    A row goes to its own ``_block``, with ``_own`` true, and once more to the next one if
    that starts within ``reach`` of it. A window function that looks back by at most
    ``reach`` can then partition by key and block, and keep the own rows.
    """
    p = F.col(position) if isinstance(position, str) else position
    own = F.floor(p / length)
    both = F.array_distinct(F.array(own, F.floor((p + reach) / length)))
    return df.withColumn("_block", F.explode(both)).withColumn("_own", F.col("_block") == own)


def moving_sums(df: DataFrame, keys: Sequence[str], position: str, reach: int, columns: Sequence[str], length: int = 64) -> DataFrame:
    """Replace ``columns`` by their sums over the rows of the same keys from ``reach`` before to the row itself.

    ``position`` counts whole units, such as days. A key with most of the rows is spread over blocks of time.
    """
    frame = Window.partitionBy(*keys, "_block").orderBy(position).rangeBetween(-reach, Window.currentRow)
    blocks = in_blocks(df, position, max(length, reach + 1), reach)
    return blocks.withColumns({c: F.sum(c).over(frame) for c in columns}).filter("_own").drop("_own", "_block")


def slot_sums(events: DataFrame, keys: Sequence[str], time: str, gap: int, sums: dict[str, Column]) -> DataFrame:
    """First and last time and ``sums`` of the events of each key and slot of ``gap`` seconds.

    Events of one slot are never more than ``gap`` apart. Works on streams too.
    """
    slot = F.floor(F.unix_micros(time) / F.lit(gap * 1_000_000))
    return events.groupBy(*keys, slot.alias("slot")).agg(F.min(time).alias("started_at"), F.max(time).alias("ended_at"),
                                                          *(F.sum(c).alias(name) for name, c in sums.items()))


def bursts(slots: DataFrame, keys: Sequence[str], gap: int, sums: Sequence[str]) -> DataFrame:
    """Runs of events with no more than ``gap`` seconds between neighbours, from :func:`slot_sums`.

    Only one row per key and slot is put in order, however many events it stands for.
    """
    order = Window.partitionBy(*keys).orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    numbered = (slots.withColumn("_new", F.coalesce(pause > gap * 1_000_000, F.lit(True)).cast("int"))
                .withColumn("_burst", F.sum("_new").over(order)))
    return numbered.groupBy(*keys, "_burst").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                                 *(F.sum(c).alias(c) for c in sums)).drop("_burst")
