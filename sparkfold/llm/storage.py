"""Intermediate results as tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkfold.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps neither repeat the work behind it nor depend on executors that may
    be lost. (A checkpoint would run the work twice unless it were cached too.)
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
