"""Bounded-memory summaries for heavy hitters and approximate distinct counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(tokens: DataFrame, token_col: str, min_share: float = 0.005,
                  error: float = 0.0005) -> DataFrame:
    """Tokens with a share of at least ``min_share`` of all tokens, with estimated counts.

    One pass over the tokens, with a frequent-items sketch of fixed size per task. Estimates
    are off by at most ``error`` of all tokens, so every token at ``min_share`` is
    kept and none below ``min_share - 2 * error`` is.
    """
    most, tracked = math.ceil(1 / (min_share - 2 * error)), math.ceil(5 / error)
    text = tokens.select(F.col(token_col).cast("string").alias("_token")).filter("_token IS NOT NULL")
    summary = text.agg(F.count("_token").alias("_n"), F.expr(f"approx_top_k(_token, {most}, {tracked})").alias("_top"))
    return (summary.select("_n", F.inline("_top").alias("_item", "_count"))
            .filter(F.col("_count") >= F.lit(min_share - error) * F.col("_n"))
            .select(F.col("_item").alias(token_col), F.col("_count").alias("n_approx")))


def approx_distinct(col: Column | str, rsd: float = 0.01) -> Column:
    """Distinct count with relative standard deviation ``rsd``, from a sketch that stays small for few values."""
    bits = min(21, max(4, math.ceil(2 * math.log2(0.83 / rsd))))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(bits))), F.lit(0))
