"""Sliding event-time windows counted through slide-sized panes.

A sliding window of length L and slide S copies every row into L/S windows.
Counting per S-wide pane first collapses rows that share a pane, and the
windows are then summed from panes; each pane, not each row, is copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups of neighbouring windows, within one length of time, that may be ranked in different tasks.
SLOTS = 10


def pane_counts(df: DataFrame, time_col: str | Column, keys: Sequence[str],
                slide_seconds: int) -> DataFrame:
    """Rows per (pane, keys); ``pane`` is the start of the slide-wide tumbling window."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return (df.groupBy(F.window(t, f"{slide_seconds} seconds").alias("_pane"), *keys)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("_pane.start").alias("pane"), *keys, "n"))


def window_blocks(panes: DataFrame, length_seconds: int, slide_seconds: int) -> DataFrame:
    """Panes with the ``_block`` of windows that they count in: one row for each, at most two.

    A block holds the windows that start within one length of time. Pane ``p`` lies in
    the windows that start from ``p - length + slide`` to ``p``.
    """
    p = F.unix_seconds(F.col("pane"))
    first, last = F.floor((p - (length_seconds - slide_seconds)) / length_seconds), F.floor(p / length_seconds)
    return panes.withColumn("_block", F.explode(F.array_distinct(F.array(first, last))))


def _stretches(panes: DataFrame, keys: Sequence[str], length_seconds: int, slide_seconds: int) -> DataFrame:
    """Stretches of windows, by the first and last start, over which the count ``n`` of the keys stays the same.

    A pane adds to the count at the first window of its block that holds it and takes it
    away after the last.
    """
    p, start, reach = F.unix_seconds(F.col("pane")), F.col("_block") * length_seconds, length_seconds - slide_seconds
    added = F.struct(F.greatest(p - reach, start).alias("_from"), F.col("n").alias("_change"))
    taken = F.struct((F.least(p, start + reach) + slide_seconds).alias("_from"), (-F.col("n")).alias("_change"))
    changes = (panes.repartition("_block", *keys).select("_block", *keys, F.inline(F.array(added, taken)))
               .groupBy("_block", *keys, "_from").agg(F.sum("_change").alias("_change")).filter("_change != 0"))
    in_order = Window.partitionBy("_block", *keys).orderBy("_from")
    return changes.select(*keys, "_from", (F.lead("_from").over(in_order) - slide_seconds).alias("_to"),
                          F.sum("_change").over(in_order).alias("n")).filter("n > 0")


def windows_from_blocks(panes: DataFrame, keys: Sequence[str], length_seconds: int, slide_seconds: int,
                        together: bool = False) -> DataFrame:
    """Counts per sliding window and keys, from panes placed by :func:`window_blocks`.

    Only panes and stretches of equal counts cross the network; each task writes out the
    windows of its own. With ``together``, all counts of a window are in one task, dealt
    out by the column ``_slot`` of neighbouring windows, so that grouping by both moves no row.
    """
    stretches, slot = _stretches(panes, keys, length_seconds, slide_seconds), []
    if together:
        width = max(1, length_seconds // slide_seconds // SLOTS) * slide_seconds
        slots, begin = F.sequence(F.floor(F.col("_from") / width), F.floor(F.col("_to") / width)), F.col("_slot") * width
        stretches, slot = stretches.withColumn("_slot", F.explode(slots)).repartition("_slot").withColumns(
            {"_from": F.greatest("_from", begin), "_to": F.least("_to", begin + (width - slide_seconds))}), ["_slot"]
    windows = stretches.select(*slot, F.explode(F.sequence("_from", "_to", F.lit(slide_seconds))).alias("_s"), *keys, "n")
    return windows.select(*slot, F.timestamp_seconds(F.col("_s")).alias("window_start"),
                          F.timestamp_seconds(F.col("_s") + F.lit(length_seconds)).alias("window_end"), *keys, "n")


def windows_from_panes(panes: DataFrame, keys: Sequence[str], length_seconds: int, slide_seconds: int) -> DataFrame:
    """Counts per epoch-aligned sliding window and keys, summed from pane counts."""
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    return windows_from_blocks(window_blocks(panes, length_seconds, slide_seconds), keys, length_seconds, slide_seconds)
