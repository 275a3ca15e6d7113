"""Python extension points: a broadcast-dictionary scalar UDF, a table function
that emits several rows per input row, and a grouped aggregate.

The library's own jobs use native expressions and joins; these exist for
callers who need custom per-row or per-group Python logic, and each keeps
Python on Arrow batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

_EDGE_TYPE = StructType([StructField("src", LongType()), StructField("dst", LongType())])


def dictionary_lookup(spark: SparkSession, dictionary: DataFrame, key_col: str, value_col: str,
                      max_entries: int = 1_000_000):
    """A scalar UDF that maps keys to values through a broadcast dictionary.

    The dictionary is counted first and refused beyond ``max_entries``, so
    what is broadcast to every executor has a checked size. Missing keys give
    NULL. For large dictionaries use a join instead.
    """
    n = dictionary.count()
    if n > max_entries:
        raise ValueError(f"dictionary has {n} entries; the limit is {max_entries}; join instead")
    mapping = {r[0]: r[1] for r in dictionary.select(key_col, value_col).collect()}
    shared = spark.sparkContext.broadcast(mapping)

    @F.pandas_udf("string")
    def lookup(keys: pd.Series) -> pd.Series:
        table = shared.value
        return keys.map(lambda k: table.get(k))

    return lookup


@udtf(returnType=_EDGE_TYPE)
class AdjacencyEdges:
    """Table function: one (src, dst) row per integer neighbour of an ``id n1 n2 ...`` line."""

    def eval(self, line: str):
        if line is None:
            return
        tokens = line.split()
        if not tokens:
            return
        try:
            src = int(tokens[0])
        except ValueError:
            return
        for token in tokens[1:]:
            try:
                yield src, int(token)
            except ValueError:
                continue


def register_adjacency_edges(spark: SparkSession, name: str = "adjacency_edges") -> None:
    """Register :class:`AdjacencyEdges` for SQL use, e.g. ``LATERAL adjacency_edges(value)``."""
    spark.udtf.register(name, AdjacencyEdges)


@F.pandas_udf(DoubleType())
def cosine_of_pairs(x: pd.Series, y: pd.Series) -> float:
    """Grouped aggregate: sum(xy) / (sqrt(sum x^2) * sqrt(sum y^2)); NULL for a zero norm."""
    xs, ys = x.astype("int64"), y.astype("int64")
    denom = float(((xs * xs).sum()) ** 0.5) * float(((ys * ys).sum()) ** 0.5)
    return float((xs * ys).sum()) / denom if denom else None


def lookup_column(udf, key: str | Column) -> Column:
    """Apply a lookup UDF to a key column."""
    return udf(F.col(key) if isinstance(key, str) else key)
