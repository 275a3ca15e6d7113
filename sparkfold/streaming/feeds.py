"""Streaming sources of message-queue records and text files.

Every feed has the queue's record shape: ``topic, partition, offset,
timestamp, key, value`` with binary key and value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.text import decode_utf8
from sparkfold.sources.tables import SCHEMAS

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                  starting_offsets: str = "latest", fail_on_data_loss: bool = True,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` on a Kafka cluster.

    ``starting_offsets`` is ``latest``, ``earliest`` or Kafka's JSON offset
    map. Lost offsets fail the query unless ``fail_on_data_loss`` is False.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*RECORD_COLUMNS)


def landed_records(spark: SparkSession, folder: str, name: str = "topic_records",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream queue records that were landed as ``name*.parquet``, files or folders of files.

    New files are picked up as they appear; each file is read once, tracked in
    the query's checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS["topic_records"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files arriving in ``folder``; each file is read once."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def select_topics(records: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Records of the given topics (all when ``topics`` is None)."""
    return records if topics is None else records.filter(F.col("topic").isin(list(topics)))


def decoded(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (bad bytes become U+FFFD); NULLs stay NULL."""
    return records.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
