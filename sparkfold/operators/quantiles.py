"""Exact quantiles per group without sorting a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.session import checkpoint_root

# Bits of a value that one histogram tells apart.
DIGIT_BITS = 16


def exact_quantiles(df: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """``group`` and one column per entry of ``percents``: the smallest value that so many percent do not exceed.

    ``value`` holds 64-bit integers; NULLs are left out. Repeated histograms find each
    quantile digit by digit, from the highest bits down: a round counts only values that
    share the digits found so far, in at most 65,536 classes a group. Counts combine before
    they move, so a group with most of the rows meets no single task.
    """
    checkpoint_root(df.sparkSession)
    # All rounds read the distinct values with their counts.
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    wanted = F.explode(F.create_map(*(F.lit(x) for item in percents.items() for x in item))).alias("_name", "_percent")
    state = (counts.groupBy(group).agg(F.sum("_n").alias("_total")).select(group, "_total", wanted)
             .select(group, "_name", F.expr("(_total * _percent + 99) div 100").alias("_rank"), F.lit(0).cast("bigint").alias("_found")))
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        top = shift == 64 - DIGIT_BITS
        prefix = F.lit(0).cast("bigint") if top else F.shiftright("_value", shift + DIGIT_BITS)
        # The highest digit keeps the sign, so negative values come first.
        digit = F.shiftright("_value", shift) if top else F.shiftright("_value", shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        histogram = (counts.select(group, "_n", prefix.alias("_found"), digit.alias("_digit"))
                     .join(state.select(group, "_found").distinct(), [group, "_found"], "left_semi")
                     .groupBy(group, "_found", "_digit").agg(F.sum("_n").alias("_n")))
        so_far = F.sum("_n").over(Window.partitionBy(group, "_found").orderBy("_digit"))
        state = (state.join(histogram.withColumn("_upto", so_far), [group, "_found"])
                 .filter("_rank <= _upto AND _rank > _upto - _n")
                 .select(group, "_name", F.expr("_rank - (_upto - _n)").alias("_rank"),
                         (F.col("_found") * (1 << DIGIT_BITS) + F.col("_digit")).alias("_found")).checkpoint(eager=True))
    return state.groupBy(group).agg(*(F.max(F.when(F.col("_name") == name, F.col("_found"))).alias(name) for name in percents))


def outliers(df: DataFrame, group: str, value: str, fences: float | int = 3) -> DataFrame:
    """Rows whose value exceeds the third quartile of their group by more than ``fences`` quartile ranges.

    Adds the quartiles ``q1, median, q3``.
    """
    quartiles: Sequence[str] = ("q1", "median", "q3")
    found = exact_quantiles(df, group, value, dict(zip(quartiles, (25, 50, 75), strict=True)))
    return df.join(found, group).filter(F.col(value) > F.col("q3") + fences * (F.col("q3") - F.col("q1")))
