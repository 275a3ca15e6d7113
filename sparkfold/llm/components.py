"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored


def linked_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in the links ``(a, b)``; the component is its smallest id.

    Each round ties every id's neighbours to the smallest of them, first those
    above the id and then those below, until all ids of a component hang on its
    smallest one. The rounds grow with the logarithm of a component's diameter.
    All steps are aggregations and joins on single ids.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        above = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(least, "u")
        edges = stored(below.select("u", F.col("m").alias("v")).unionByName(
            below.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "links")
