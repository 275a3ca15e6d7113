"""Streams over file sources: stream equals batch, restarts resume, late rows count."""

import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sparkfold.sources.tables import SCHEMAS
from sparkfold.streaming import feeds, jobs

UTC = dt.timezone.utc
RECORD_SCHEMA = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                           ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()),
                           ("value", pa.binary())])


def land_file(folder, name, rows):
    cols = list(zip(*rows)) if rows else [[] for _ in RECORD_SCHEMA]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, RECORD_SCHEMA)],
                                 schema=RECORD_SCHEMA)
    pq.write_table(table, f"{folder}/{name}")


def at(second):
    return dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=second)


def test_land_records_exactly_once_across_restart(spark, scratch):
    feed = f"{scratch}/feed"
    import os
    os.makedirs(feed)
    land_file(feed, "topic_records-0.parquet",
              [("t", 0, 0, at(0), b"k", b"x"), ("t", 0, 1, at(1), None, b"y")])
    out, ckpt = f"{scratch}/landed", f"{scratch}/ckpt"
    jobs.land_records(feeds.landed_records(spark, feed), out, ckpt, available_now=True).awaitTermination()
    land_file(feed, "topic_records-1.parquet", [("t", 0, 2, at(2), b"k", b"z")])
    jobs.land_records(feeds.landed_records(spark, feed), out, ckpt, available_now=True).awaitTermination()
    jobs.land_records(feeds.landed_records(spark, feed), out, ckpt, available_now=True).awaitTermination()
    rows = sorted((r["key"] or "", r["value"]) for r in spark.read.parquet(out).collect())
    assert rows == [("", "y"), ("k", "x"), ("k", "z")]


def test_append_batches_idempotent_and_filtered(spark, scratch):
    import os
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    # Made-up records; the last value holds a deliberately invalid UTF-8 byte.
    land_file(feed, "topic_records-0.parquet",
              [("weblog", 0, 0, at(0), b"h", b"GET"), ("signups", 0, 0, at(0), None, b"{}"),
               ("chatter", 1, 5, at(3), None, b"\xff#bad")])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    q = jobs.append_batches(feeds.landed_records(spark, feed), out, ckpt, processing_time="1 second")
    q.processAllAvailable()
    q.stop()
    q = jobs.append_batches(feeds.landed_records(spark, feed), out, ckpt, available_now=True)
    q.awaitTermination()
    rows = sorted((r["key"] or "", r["value"]) for r in jobs.read_appended(spark, out).collect())
    assert rows == [("", "\ufffd#bad"), ("h", "GET")]


def test_status_counts_resume_without_recount(spark, scratch):
    import os
    watch = f"{scratch}/watch"
    os.makedirs(watch)
    # Made-up log lines.
    with open(f"{watch}/a.log", "w") as fh:
        fh.write('192.0.2.1 - - [02/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 404 12 "-" "probe"\n')
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.running_table(jobs.status_counts(feeds.text_lines(spark, watch)), out, ckpt, available_now=True).awaitTermination()
    with open(f"{watch}/b.log", "w") as fh:
        fh.write("not a log\n")
    jobs.running_table(jobs.status_counts(feeds.text_lines(spark, watch)), out, ckpt, available_now=True).awaitTermination()
    jobs.running_table(jobs.status_counts(feeds.text_lines(spark, watch)), out, ckpt, available_now=True).awaitTermination()
    got = sorted((r["status"] or 0, r["n"]) for r in jobs.read_running_table(spark, out, "status int, n bigint").collect())
    assert got == [(0, 1), (404, 1)]


def _ranked(spark, feed, out, ckpt, length, slide, k=10):
    events = jobs.post_hashtag_events(feeds.landed_records(spark, feed))
    jobs.window_ranking_stream(events, "event_time", "hashtag", out, ckpt, length, slide, k,
                               available_now=True).awaitTermination()
    return jobs.read_window_ranking(spark, out)


def test_window_ranking_example_and_late_row(spark, scratch):
    import os
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    land_file(feed, "topic_records-0.parquet",
              [("chatter", 0, 0, at(0), None, b"#a #b"), ("chatter", 0, 1, at(1), None, b"#a #A"),
               ("chatter", 0, 2, at(1), None, None), ("weblog", 0, 0, at(1), None, b"#zz")])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = _ranked(spark, feed, out, ckpt, 2, 1)
    w0 = first.filter(F.col("window_start") == at(0)).orderBy("rank").collect()
    assert [(r["hashtag"], r["n"], r["rank"]) for r in w0] == [("#a", 2, 1), ("#A", 1, 2), ("#b", 1, 3)]
    # A row hours late, in a later file, still counts in its own window.
    land_file(feed, "topic_records-1.parquet", [("chatter", 0, 3, at(0), None, b"#b  #b")])
    second = _ranked(spark, feed, out, ckpt, 2, 1)
    w0 = second.filter(F.col("window_start") == at(0)).orderBy("rank").collect()
    assert [(r["hashtag"], r["n"]) for r in w0] == [("#b", 3), ("#a", 2), ("#A", 1)]
    assert second.filter(F.col("n") == 0).count() == 0
    days = [d for d in os.listdir(f"{out}/_panes") if d.startswith("_day=")]
    assert days and all(os.listdir(f"{out}/_panes/{d}") for d in days)


def test_tumbling_when_slide_equals_length(spark, scratch):
    import os
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    land_file(feed, "topic_records-0.parquet",
              [("chatter", 0, i, at(i), None, b"#x") for i in range(6)])
    got = _ranked(spark, feed, f"{scratch}/out", f"{scratch}/ckpt", 3, 3)
    naive = [at(0).replace(tzinfo=None), at(3).replace(tzinfo=None)]
    assert sorted((r["window_start"], r["n"]) for r in got.collect()) == [(naive[0], 3), (naive[1], 3)]


def test_windows_from_panes_equals_window_function(spark):
    from sparkfold.operators.windows import pane_counts, windows_from_panes
    rows = [(at(s), k) for s, k in [(0, "a"), (0, "a"), (1, "b"), (4, "a"), (9, "b"), (10, "a")]]
    events = spark.createDataFrame(rows, "t timestamp, k string")
    ours = windows_from_panes(pane_counts(events, "t", ["k"], 2), ["k"], 6, 2)
    direct = (events.groupBy(F.window("t", "6 seconds", "2 seconds").alias("w"), "k").count()
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "k", F.col("count").alias("n")))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, direct.collect()))


def test_windows_of_missing_and_repeated_keys(spark):
    from sparkfold.operators.windows import pane_counts, windows_from_panes
    rows = [(at(s), k) for s, k in [(0, None), (0, None), (2, None), (3, ""), (3, ""), (4, "a"), (5, "a"), (6, "a"), (19, None), (40, "a")]]
    events = spark.createDataFrame(rows, "t timestamp, k string")
    for length, slide in ((12, 1), (4, 4)):
        ours = windows_from_panes(pane_counts(events, "t", ["k"], slide), ["k"], length, slide)
        direct = events.groupBy(F.window("t", f"{length} seconds", f"{slide} seconds").alias("w"), "k").count().select("w.start", "w.end", "k", "count")
        assert Counter(map(tuple, ours.collect())) == Counter(map(tuple, direct.collect()))


def test_windows_are_ranked_where_they_are_counted(spark):
    from sparkfold.operators.ordering import top_k_per_group
    from sparkfold.operators.windows import pane_counts, window_blocks, windows_from_blocks
    events = spark.createDataFrame([(at(s * s), f"k{s % 7}") for s in range(30)], "t timestamp, k string")
    placed = window_blocks(pane_counts(events, "t", ["k"], 1), 60, 1)
    counts = windows_from_blocks(placed, ["k"], 60, 1, together=True)
    ranked = top_k_per_group(counts, ["window_start", "_slot"], [F.col("n").desc(), "k"], 2)
    direct = top_k_per_group(events.groupBy(F.window("t", "60 seconds", "1 second")["start"].alias("window_start"), "k").agg(F.count("*").alias("n")),
                             ["window_start"], [F.col("n").desc(), "k"], 2)
    columns = ["window_start", "k", "n", "rank"]
    assert sorted(map(tuple, ranked.select(columns).collect())) == sorted(map(tuple, direct.select(columns).collect()))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_slot" in plan and "hashpartitioning(window_start" not in plan


def test_log_parse_on_a_text_stream(spark, scratch):
    import os
    from sparkfold.plans.logs import parse_access_log_lines
    os.makedirs(f"{scratch}/in")
    # Made-up log lines.
    with open(f"{scratch}/in/a.log", "w") as fh:
        fh.write('192.0.2.1 - - [02/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 404 12 "-" "probe"\nnot a log\n')
    parsed = parse_access_log_lines(spark.readStream.text(f"{scratch}/in"), id_col=None)
    q = (parsed.writeStream.format("memory").queryName("parsed_stream_test")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    rows = sorted((r["endpoint"], r["status"]) for r in spark.table("parsed_stream_test").collect())
    assert rows == [("", None), ("/a", 404)]


def test_cli_runs_a_job(spark, data_root, scratch):
    from sparkfold import cli
    assert "similar_items" in cli.jobs() and "trending_hashtags_stream" in cli.jobs()
    assert cli.main(["run", "rating_histogram", f"{data_root}/sf0.001", "--out", f"{scratch}/h"]) == 0
    assert spark.read.parquet(f"{scratch}/h").count() > 0
    assert cli.main(["similar-items", f"{data_root}/sf0.001", "1", "--min-pairs", "1",
                     "--out", f"{scratch}/s"]) == 0


def _forget_last_commit(ckpt):
    # Dropping the newest commit entry makes the next start re-run that batch id,
    # exactly as after a failure between writing and committing.
    import os
    commits = sorted((int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit()))
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    if os.path.exists(f"{ckpt}/commits/.{commits[-1]}.crc"):
        os.remove(f"{ckpt}/commits/.{commits[-1]}.crc")
    return commits[-1]


def test_replayed_batches_write_once(spark, scratch):
    import os
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    land_file(feed, "topic_records-0.parquet",
              [("chatter", 0, 0, at(0), b"u", b"#a #b"), ("weblog", 0, 1, at(1), None, b"GET /")])
    records = lambda: feeds.landed_records(spark, feed)
    # Exactly-once Parquet landing.
    out, ckpt = f"{scratch}/landed", f"{scratch}/ckpt1"
    jobs.land_records(records(), out, ckpt, available_now=True).awaitTermination()
    _forget_last_commit(ckpt)
    jobs.land_records(records(), out, ckpt, available_now=True).awaitTermination()
    assert spark.read.parquet(out).count() == 2
    # Per-batch folders overwrite on replay.
    out, ckpt = f"{scratch}/appended", f"{scratch}/ckpt2"
    jobs.append_batches(records(), out, ckpt, available_now=True).awaitTermination()
    _forget_last_commit(ckpt)
    jobs.append_batches(records(), out, ckpt, available_now=True).awaitTermination()
    assert jobs.read_appended(spark, out).count() == 2
    # Window rankings and their pane log overwrite on replay.
    out, ckpt = f"{scratch}/ranked", f"{scratch}/ckpt3"
    events = lambda: jobs.post_hashtag_events(records())
    jobs.window_ranking_stream(events(), "event_time", "hashtag", out, ckpt, 2, 1, 10,
                               available_now=True).awaitTermination()
    _forget_last_commit(ckpt)
    jobs.window_ranking_stream(events(), "event_time", "hashtag", out, ckpt, 2, 1, 10,
                               available_now=True).awaitTermination()
    ranked = {(r["window_start"], r["hashtag"]): r["n"] for r in jobs.read_window_ranking(spark, out).collect()}
    assert set(ranked.values()) == {1} and len(ranked) == 4
    # Running counts restore state from the checkpoint and do not double count.
    lines_dir = f"{scratch}/lines"
    os.makedirs(lines_dir)
    with open(f"{lines_dir}/a.log", "w") as fh:
        fh.write("x 200 1\ny 200 2\n")
    out, ckpt = f"{scratch}/status", f"{scratch}/ckpt4"
    jobs.running_table(jobs.status_counts(feeds.text_lines(spark, lines_dir)), out, ckpt, available_now=True).awaitTermination()
    _forget_last_commit(ckpt)
    jobs.running_table(jobs.status_counts(feeds.text_lines(spark, lines_dir)), out, ckpt, available_now=True).awaitTermination()
    assert [(r["status"], r["n"]) for r in jobs.read_running_table(spark, out, "status int, n bigint").collect()] == [(200, 2)]


def test_watermark_drops_rows_older_than_the_delay(spark, scratch):
    import os
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    land_file(feed, "topic_records-0.parquet",
              [("chatter", 0, 0, at(0), None, b"#a"), ("chatter", 0, 1, at(100), None, b"#a")])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        events = jobs.post_hashtag_events(feeds.landed_records(spark, feed, max_files_per_trigger=1))
        jobs.window_ranking_stream(events, "event_time", "hashtag", out, ckpt, 2, 1, 10,
                                   available_now=True, watermark_delay="10 seconds").awaitTermination()

    run()
    # Ninety seconds behind the watermark: dropped.
    land_file(feed, "topic_records-1.parquet", [("chatter", 0, 2, at(1), None, b"#late")])
    run()
    got = jobs.read_window_ranking(spark, out)
    assert got.filter(F.col("hashtag") == "#late").count() == 0
    assert got.filter(F.col("hashtag") == "#a").count() == 4


def test_kafka_subscription_options(spark):
    import pytest as _pytest
    try:
        stream = feeds.kafka_records(spark, "localhost:9092", ["weblog", "chatter"],
                                     starting_offsets="earliest", fail_on_data_loss=False)
    except Exception as exc:
        if "kafka" in str(exc).lower():
            _pytest.skip("Kafka connector is not on the classpath")
        raise
    assert stream.isStreaming and stream.columns == feeds.RECORD_COLUMNS


def test_cli_recommends_for_users(spark, data_root, scratch):
    from sparkfold import cli
    assert cli.main(["recommend", f"{data_root}/sf0.001", "1", "2", "-k", "3", "--out", f"{scratch}/r"]) == 0
    rows = spark.read.parquet(f"{scratch}/r").collect()
    assert {r["user_id"] for r in rows} <= {1, 2} and all(1 <= r["rank"] <= 3 for r in rows)


def test_running_table_finishes_totals_in_many_tasks(spark, tables, scratch):
    at = dt.datetime(2025, 1, 1)
    folder = tables("topic_records", [("weblog", 0, n, at, None, b"x") for n in range(3)], SCHEMAS["topic_records"])
    query = jobs.running_table(jobs.feed_health(feeds.landed_records(spark, folder)), f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) >= int(spark.conf.get("spark.sql.shuffle.partitions"))
