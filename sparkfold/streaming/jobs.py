"""Streaming jobs: landing records, running counts and ranked sliding windows.

Every job checkpoints its offsets and state, so a restart resumes where the
last committed batch ended, neither losing nor repeating input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from sparkfold.functions.logs import combined_fields_from_match, combined_match, lenient_fields
from sparkfold.functions.text import decode_utf8, hashtags
from sparkfold.operators.ordering import global_row_number, top_k_per_group
from sparkfold.operators.timeline import as_of_join, bursts, in_blocks, slot_sums
from sparkfold.operators.windows import pane_counts, window_blocks, windows_from_blocks
from sparkfold.sources.tables import SCHEMAS
from sparkfold.streaming.feeds import RECORD_COLUMNS, decoded, select_topics


def _trigger(writer, processing_time: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def land_records(records: DataFrame, path: str, checkpoint: str,
                 topics: Sequence[str] | None = None, processing_time: str | None = None,
                 available_now: bool = False) -> StreamingQuery:
    """Append decoded ``key, value`` of the chosen topics to Parquet, exactly once.

    The file sink commits each batch to its ``_spark_metadata`` log and the
    checkpoint records the offsets, so batch readers see only committed files
    and a restart never writes a batch twice.
    """
    out = decoded(select_topics(records, topics))
    writer = (out.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, processing_time, available_now).start()


def append_batches(records: DataFrame, path: str, checkpoint: str,
                   topics: Sequence[str] | None = ("weblog", "chatter"),
                   processing_time: str | None = "1 second",
                   available_now: bool = False) -> StreamingQuery:
    """Append each non-empty micro-batch of decoded records to ``path/batch_id=N``.

    A batch that is retried overwrites its own folder instead of adding a
    copy, so every record lands once; empty batches write nothing.
    """
    out = decoded(select_topics(records, topics))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = out.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time, available_now).start()


def monitor(stream: DataFrame, name: str, mode: str = "complete", sink: str = "console",
            processing_time: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Start a named query that shows every batch (``console``) or keeps it queryable
    under ``name`` (``memory``). ``mode`` is complete, append or update."""
    writer = stream.writeStream.queryName(name).outputMode(mode).format(sink)
    return _trigger(writer, processing_time, available_now).start()


def read_landed(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Parquet written by a stream, or an empty table of ``schema`` if nothing landed yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def read_appended(spark, path: str) -> DataFrame:
    """The records written by :func:`append_batches`."""
    return read_landed(spark, path, "key string, value string").select("key", "value")


# A running table is kept in this many folders in turn, so that readers of the last one are not disturbed.
TURNS = 8


def read_running_table(spark: SparkSession, output: str, schema: str | StructType) -> DataFrame:
    """The newest table of :func:`running_table`, empty before the first batch."""
    columns = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    tables = read_landed(spark, output, StructType([*columns.fields, StructField("batch_id", LongType())]))
    newest = tables.agg(F.max("batch_id")).first()[0]
    return tables.filter(F.col("batch_id") == F.lit(newest)).select(columns.names)


def running_table(totals: DataFrame, output: str, checkpoint: str, name: str | None = None,
                  processing_time: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep the running ``totals`` of a stream in a table that each batch renews as a whole.

    Totals live in the checkpointed state store, so a restart continues them. With a
    ``name``, SQL of the same session finds the newest table by it while the stream runs.
    The table should be small, such as one row per status: it is written as one file,
    which readers see at once or not at all.
    """
    spark, schema = totals.sparkSession, totals.schema

    def publish() -> None:
        if name:
            read_running_table(spark, output, schema).createOrReplaceTempView(name)

    def write_table(batch: DataFrame, batch_id: int) -> None:
        # The totals are finished in tasks of their own; a single one would hold the memory of all.
        table = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).repartition(1)
        table.write.mode("overwrite").parquet(f"{output}/turn={batch_id % TURNS}")
        publish()

    publish()
    writer = totals.writeStream.outputMode("complete").foreachBatch(write_table).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time, available_now).start()


def status_counts(lines: DataFrame) -> DataFrame:
    """Log lines per HTTP status; NULL counts lines without one."""
    return lines.groupBy(lenient_fields("value")["status"].alias("status")).agg(F.count(F.lit(1)).alias("n"))


def feed_health(records: DataFrame) -> DataFrame:
    """Volume, empty messages, last and missing offsets and newest time per topic and partition.

    Offsets are unique in a partition, so those missing are the span of offsets less the records.
    """
    span = F.max("offset") - F.min("offset") + 1
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("value").isNull()).alias("n_empty"),
        F.max("offset").alias("last_offset"), (span - F.count(F.lit(1))).alias("n_missing"),
        F.max("timestamp").alias("newest_at"))


def window_ranking_stream(events: DataFrame, time_col: str | Column, key: str, output: str,
                          checkpoint: str, length_seconds: int = 300, slide_seconds: int = 1,
                          k: int | None = 10, processing_time: str | None = None,
                          available_now: bool = False,
                          watermark_delay: str | None = None) -> StreamingQuery:
    """Counts per sliding window and ``key``, optionally the top ``k`` per window.

    The stream keeps one count per slide-wide pane and key in its
    checkpointed state (a row is counted once, not once per window), and each
    batch emits only the panes it changed. Each batch then:

    1. writes the changed pane totals to ``output/_panes/_day=D/batch_id=N``;
    2. finds the blocks of neighbouring windows that contain a changed pane;
    3. recomputes just those windows from the latest pane totals, listing
       only the day folders those windows can touch, and ranks them;
    4. writes them to ``output/windows/batch_id=N``.

    Writes are overwrites keyed by batch id, so a retried batch replaces its
    own output. :func:`read_window_ranking` returns every window's rows from
    the last batch that touched it.

    Without ``watermark_delay`` a record counts however late it arrives, and
    pane state is kept for the life of the query. With a delay such as
    ``"2 days"``, rows older than the watermark are dropped and their panes'
    state is released, which bounds state on an endless stream.
    """
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    if watermark_delay:
        t = time_col if isinstance(time_col, str) else "_event_time"
        if not isinstance(time_col, str):
            events = events.withColumn(t, time_col)
        events, time_col = events.withWatermark(t, watermark_delay), t
    panes = pane_counts(events, time_col, [key], slide_seconds)
    pane_log, ranked_log = f"{output}/_panes", f"{output}/windows"
    spread = length_seconds - slide_seconds

    def update_windows(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        secs = F.unix_seconds(F.col("pane"))
        span = batch.agg(F.min(secs).alias("lo"), F.max(secs).alias("hi")).first()
        if span["lo"] is None:
            batch.unpersist()
            return
        # The log is partitioned by UTC day and batch id; overwriting just this
        # batch's partitions keeps a retried batch idempotent.
        (batch.withColumn("_day", F.floor(secs / F.lit(86400)).cast("long"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_day", "batch_id").parquet(pane_log))
        batch.unpersist()
        # All windows of a block with a changed pane are computed again. Only the day
        # folders that hold their panes are listed and read.
        lo_s = (span["lo"] - spread) // length_seconds * length_seconds
        hi_s = (span["hi"] // length_seconds + 2) * length_seconds
        days = ",".join(str(d) for d in range(lo_s // 86400, hi_s // 86400 + 1))
        lo, hi = F.timestamp_seconds(F.lit(lo_s)), F.timestamp_seconds(F.lit(hi_s))
        history = (spark.read.option("basePath", pane_log).parquet(f"{pane_log}/_day={{{days}}}")
                   .filter((F.col("batch_id") <= batch_id) & (F.col("pane") >= lo) & (F.col("pane") < hi)))
        placed = window_blocks(history, length_seconds, slide_seconds)
        changed = placed.filter(F.col("batch_id") == batch_id).select("_block").distinct()
        current = (placed.join(changed, "_block", "left_semi").repartition("_block", key)
                   .groupBy("_block", "pane", key).agg(F.max_by("n", "batch_id").alias("n")))
        windows = windows_from_blocks(current, [key], length_seconds, slide_seconds, together=k is not None)
        if k is not None:
            windows = top_k_per_group(windows, ["window_start", "_slot"],
                                      [F.col("n").desc(), F.col(key).asc()], k)
            windows = windows.withColumn("rank", F.col("rank").cast("int")).drop("_slot")
        windows.write.mode("overwrite").parquet(f"{ranked_log}/batch_id={batch_id}")

    writer = (panes.writeStream.outputMode("update").foreachBatch(update_windows)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time, available_now).start()


def read_window_ranking(spark, output: str, key: str = "key", ranked_output: bool = True) -> DataFrame:
    """Every window's rows from the last batch that recomputed it."""
    schema = (f"window_start timestamp, window_end timestamp, `{key}` string, n bigint"
              + (", rank int" if ranked_output else "") + ", batch_id int")
    ranked = read_landed(spark, f"{output}/windows", schema)
    if ranked.select("batch_id").distinct().count() <= 1:
        return ranked.drop("batch_id")
    latest = F.max("batch_id").over(Window.partitionBy("window_start"))
    return (ranked.withColumn("_latest", latest).filter(F.col("batch_id") == F.col("_latest"))
            .drop("batch_id", "_latest"))


def post_hashtag_events(records: DataFrame, topic: str = "chatter",
                        time: Callable[[], Column] | None = None) -> DataFrame:
    """One row per hashtag use in a topic's posts, with event time (or another time)."""
    posts = records.filter((F.col("topic") == topic) & F.col("value").isNotNull())
    t = time() if time else F.col("timestamp")
    return posts.select(t.alias("event_time"),
                        F.explode(hashtags(decode_utf8("value"))).alias("hashtag"))


def weblog_url_events(records: DataFrame, topic: str = "weblog") -> DataFrame:
    """One row per log record of a topic, with event time and the strict-parse URL."""
    lines = records.filter((F.col("topic") == topic) & F.col("value").isNotNull())
    text = lines.select(F.col("timestamp").alias("event_time"), decode_utf8("value").alias("_line"))
    matched = text.select("event_time", "_line", combined_match("_line").alias("_match"))
    url = combined_fields_from_match("_line", "_match")["url"]
    return matched.select("event_time", url.alias("url"))


def burst_stream(events: DataFrame, keys: Sequence[str], time: str, gap: int, sums: dict[str, Column], output: str, checkpoint: str,
                 processing_time: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Follow bursts of events: runs with no more than ``gap`` seconds between neighbours.

    The state holds one row of sums per key and slot of ``gap`` seconds, and each batch
    writes those it changed. :func:`read_bursts` joins slots to bursts, so a late event
    may still extend a burst or join two of them. State is kept for the life of the query.
    """
    def write_slots(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (slot_sums(events, keys, time, gap, sums).writeStream.outputMode("update").foreachBatch(write_slots)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time, available_now).start()


def read_bursts(spark: SparkSession, output: str, keys: dict[str, str], gap: int, sums: Sequence[str]) -> DataFrame:
    """The bursts of :func:`burst_stream` so far. ``keys`` gives the type of each key."""
    fields = [*(f"`{k}` {kind}" for k, kind in keys.items()), "slot bigint", "started_at timestamp", "ended_at timestamp",
              *(f"`{c}` bigint" for c in sums), "batch_id int"]
    slots = read_landed(spark, output, ", ".join(fields))
    # A slot's newest row has its full sums.
    newest = slots.groupBy(*keys, "slot").agg(F.max_by(F.struct("started_at", "ended_at", *sums), "batch_id").alias("_last"))
    return bursts(newest.select(*keys, "slot", "_last.*"), list(keys), gap, sums)


def _identity() -> Column:
    """A digest of topic, key and value as bytes, with NULL apart from empty."""
    parts = []
    for name in ("topic", "key", "value"):
        raw = F.col(name).cast("binary")
        parts += [F.coalesce(F.octet_length(raw), F.lit(-1)).cast("string").cast("binary"), F.lit(b":"), F.coalesce(raw, F.lit(b""))]
    return F.unhex(F.sha2(F.concat(*parts), 256))


RECORD_ID = ["topic", "partition", "offset"]


def land_without_retries(records: DataFrame, output: str, checkpoint: str, horizon: int = 120,
                         processing_time: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append records to ``output/table``, leaving out those sent again.

    A record is a retry if one with the same topic, key and value is at most ``horizon``
    seconds older. Digests of all records go to a log by day, and a batch compares its
    own with those of the days it touches. When a record arrives late and makes a landed
    one a retry, that one's id goes to ``output/withdrawn``; :func:`read_without_retries`
    leaves it out. Writes are overwrites keyed by batch id, so a repeated batch adds nothing.
    """
    log, reach, length = f"{output}/_seen", horizon * 1_000_000, max(horizon, 3600) * 1_000_000

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        batch = batch.persist()
        at = F.unix_micros("timestamp")
        seen = batch.select(_identity().alias("id"), at.alias("at"), *RECORD_ID, F.floor(at / F.lit(86_400_000_000)).alias("_day"), F.lit(batch_id).alias("batch_id"))
        seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_day", "batch_id").parquet(log)
        span = batch.agg(F.min(at), F.max(at)).first()
        days = ",".join(str(d) for d in range((span[0] - reach) // 86_400_000_000, (span[1] + reach) // 86_400_000_000 + 1))
        near = (spark.read.option("basePath", log).parquet(f"{log}/_day={{{days}}}").filter(F.col("batch_id") <= batch_id)
                .join(seen.select("id").distinct(), "id", "left_semi"))
        # A digest with very many records is compared within blocks of time.
        order = Window.partitionBy("id", "_block").orderBy("at", "partition", "offset")
        retries = (in_blocks(near, "at", length, reach).withColumn("_before", F.lag("at").over(order))
                   .filter(F.col("_own") & (F.col("at") - F.col("_before") <= reach)).select(*RECORD_ID, "batch_id").persist())
        batch.join(retries, RECORD_ID, "left_anti").write.mode("overwrite").parquet(f"{output}/table/batch_id={batch_id}")
        retries.filter(F.col("batch_id") < batch_id).select(*RECORD_ID).write.mode("overwrite").parquet(f"{output}/withdrawn/batch_id={batch_id}")
        retries.unpersist()
        batch.unpersist()

    writer = records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time, available_now).start()


def read_without_retries(spark: SparkSession, output: str) -> DataFrame:
    """The records landed by :func:`land_without_retries`, less those withdrawn since."""
    landed = read_landed(spark, f"{output}/table", SCHEMAS["topic_records"])
    withdrawn = read_landed(spark, f"{output}/withdrawn", "topic string, partition int, offset bigint")
    return landed.join(withdrawn, RECORD_ID, "left_anti").select(*RECORD_COLUMNS)


def following_times(times: DataFrame, after: DataFrame, key: str, within: int) -> DataFrame:
    """Per ``key``, how many of the ``times`` lie 0 to ``within`` seconds after one of its events.

    ``times`` has the column ``at``; ``after`` holds the bursts of each key's events with
    gaps of up to ``within`` seconds. A burst covers one unbroken stretch of time, so its
    count is the difference of two positions in the ordered times, and no event meets a time.
    """
    numbered = global_row_number(times.select("at"), ["at"], name="n_upto")
    begin = F.struct((F.col("started_at") - F.expr("INTERVAL 1 MICROSECOND")).alias("bound"), F.lit(-1).alias("sign"))
    end = F.struct((F.col("ended_at") + F.expr(f"INTERVAL {within} SECONDS")).alias("bound"), F.lit(1).alias("sign"))
    bounds = after.select(key, F.inline(F.array(begin, end)))
    found = as_of_join(bounds, numbered, "bound", "at", ["n_upto"])
    return found.groupBy(key).agg(F.sum(F.col("sign") * F.coalesce("n_upto", F.lit(0))).alias("n_following"))
