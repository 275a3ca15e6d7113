"""Joins and counts along time, quantiles and load changes, against plain versions on small rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from sparkfold.operators.quantiles import exact_quantiles
from sparkfold.operators.tables import left_join_where, load_changes
from sparkfold.operators.timeline import as_of_join, moving_sums, open_per_minute
from sparkfold.plans import streams
from tests.test_plans import plan_of
from tests.test_streaming import at, land_file


def test_as_of_join_takes_the_latest_earlier_row(spark):
    rng = random.Random(1)
    # A third of the left rows share one moment; some rights tie on time; one left row has no time.
    left = [(i, 50 if i % 3 == 0 else rng.randrange(200)) for i in range(300)] + [(900, None)]
    right = [(rng.randrange(5, 200), rng.randrange(4), f"r{i}") for i in range(40)]
    found = as_of_join(spark.createDataFrame(left, "id long, t long"), spark.createDataFrame(right, "rt long, o long, name string"), "t", "rt", ["o"], partitions=7)
    rows = {r.id: (r.rt, r.o, r.name) for r in found.collect()}
    want = {i: max((r for r in right if t is not None and r[0] <= t), default=(None, None, None)) for i, t in left}
    assert found.count() == len(left) and rows == want


def test_rows_of_one_moment_are_spread(spark):
    left = spark.range(4000).select("id", F.lit(7).cast("long").alias("t"))
    right = spark.createDataFrame([(7, "a")], "rt long, name string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = as_of_join(left, right, "t", "rt", partitions=8).filter("name = 'a'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in tasks) == 4000 and max(r["count"] for r in tasks) < 2500


def test_open_intervals_equal_counting_each_minute(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 2, 29, 23, 0)
    rows = []
    for _ in range(60):
        begin = start + dt.timedelta(seconds=rng.randrange(7200))
        rows.append((begin, begin + dt.timedelta(seconds=rng.choice([0, 1, 59, 60, 3000, 90_000]))))
    found = {r.minute: (r.n_open, r.n_started) for r in open_per_minute(spark.createDataFrame(rows, "a timestamp, b timestamp"), "a", "b").collect()}
    want = {}
    for k in range(60 * 30):
        low = start + dt.timedelta(minutes=k)
        high = low + dt.timedelta(minutes=1)
        n = sum(a < high and b >= low for a, b in rows)
        if n:
            want[low] = (n, sum(low <= a < high for a, _ in rows))
    assert found == want


def test_moving_sums_across_blocks(spark):
    rows = [("a", d, d % 5 + 1) for d in range(-40, 200) if d % 7] + [("b", 64, 1), ("b", 63, 2), ("b", 57, 4), ("b", 56, 8)]
    found = {(r.k, r.d): r.x for r in moving_sums(spark.createDataFrame(rows, "k string, d int, x long"), ["k"], "d", 6, ["x"]).collect()}
    assert found == {(k, d): sum(x for k2, e, x in rows if k2 == k and d - 6 <= e <= d) for k, d, _ in rows}


def test_quantiles_equal_sorting(spark):
    rng = random.Random(3)
    groups = {"hot": [rng.choice([-1, 0, 5, 70_000, 1 << 40, -(1 << 50)]) + rng.randrange(9) for _ in range(700)], "one": [3], "same": [8] * 10, "none": []}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v long"), "g", "v", {"q1": 25, "median": 50, "p99": 99, "top": 100})
    got = {r.g: tuple(r)[1:] for r in found.collect()}
    assert got == {g: tuple(sorted(v)[-(-p * len(v) // 100) - 1] for p in (25, 50, 99, 100)) for g, v in groups.items() if v}


def test_load_changes_compare_bags(spark):
    schema = "k long, j long, v int"
    old = spark.createDataFrame([(1, None, 4), (1, None, 4), (2, 0, None), (3, 0, 1), (3, 0, 2), (4, 0, 5)], schema)
    new = spark.createDataFrame([(1, None, 4), (3, 0, 2), (3, 0, 1), (4, 0, 6), (5, 0, 1)], schema)
    found = {(r.k, r.j): (r.change, r.old_values, r.new_values) for r in load_changes(old, new, ["k", "j"], "v").collect()}
    assert found == {(1, None): ("changed", [4, 4], [4]), (2, 0): ("removed", [None], []), (4, 0): ("changed", [5], [6]), (5, 0): ("added", [], [1])}
    assert load_changes(old, old.orderBy(F.rand(1)), ["k", "j"], "v").isEmpty()


def test_rows_that_fail_the_condition_do_not_move(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.createDataFrame([(7, 1.0), (7, 9.0), (7, 9.0), (8, None), (9, 9.0)], "k long, v double")
        joined = left_join_where(left, spark.createDataFrame([(7, "x"), (8, "y")], "k long, name string"), ["k"], F.col("v") > 5)
        assert sorted(map(tuple, joined.collect()), key=str) == [(7, 1.0, None), (7, 9.0, "x"), (7, 9.0, "x"), (8, None, None), (9, 9.0, None)]
        # Only the looked-up rows and the other table are shuffled.
        assert plan_of(joined).split("Initial Plan")[-1].count("Exchange") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


# Made-up records: (topic, partition, offset, seconds, key, value).
POSTS = [("chatter", 0, 0, 0, b"k", b"#a #b #a"), ("chatter", 0, 1, 3000, b"k", b"#a"), ("chatter", 1, 0, 1500, b"k", b"no tag"),
         ("chatter", 1, 1, 4800, b"k", b"#b"), ("chatter", 1, 2, 4801, b"", b"#c"), ("chatter", 1, 3, 9, None, b"#a"),
         ("signups", 0, 0, 599, None, b"{}"), ("signups", 0, 1, 3600, None, b"{}"), ("signups", 0, 2, 3601, None, b"{}"), ("signups", 0, 3, 0, None, None)]
SENT = [("t", 0, 0, 0, b"k", b"x"), ("t", 0, 1, 100, b"k", b"x"), ("t", 0, 2, 200, b"k", b"x"), ("t", 0, 3, 400, b"k", b"x"), ("t", 0, 4, 520, b"k", b"x"),
        ("t", 0, 5, 100, None, b"x"), ("t", 0, 6, 100, b"", b"x"), ("u", 0, 0, 100, b"k", b"x"), ("t", 1, 0, 86_399, b"k", None), ("t", 1, 1, 86_401, b"k", None)]


def _in_any_order(spark, scratch, records, job, expected):
    """Land the records in three runs of a job, in several orders; the result is the same."""
    for seed in range(3):
        base, rows = f"{scratch}/{seed}", random.Random(seed).sample(records, len(records))
        os.makedirs(f"{base}/feed")
        for i, part in enumerate((rows[:3], rows[3:4], rows[4:])):
            land_file(f"{base}/feed", f"topic_records-{i}.parquet", [(t, p, o, at(s), k, v) for t, p, o, s, k, v in part])
            result = job(spark, f"{base}/feed", work=f"{base}/work")
        assert sorted(map(expected, result.collect())) == sorted(map(expected, job(spark, f"{base}/feed", work=f"{base}/fresh").collect()))
    return sorted(map(expected, result.collect()))


def _seconds(t):
    return int((t - at(0).replace(tzinfo=None)).total_seconds())


def test_late_posts_join_bursts_after_restarts(spark, scratch):
    got = _in_any_order(spark, scratch, POSTS, streams.posting_bursts_stream,
                        lambda r: (bytes(r.key), _seconds(r.started_at), _seconds(r.ended_at), r.n_posts, r.n_hashtags))
    assert got == [(b"", 4801, 4801, 1, 1), (b"k", 0, 4800, 4, 5)]


def test_signups_follow_hashtags_after_restarts(spark, scratch):
    got = _in_any_order(spark, scratch, POSTS, streams.hashtag_signups_stream, lambda r: (r.hashtag, r.n_posts, r.n_signups))
    assert got == [("#a", 3, 2), ("#b", 2, 1), ("#c", 1, 0)]


def test_retries_are_left_out_after_restarts(spark, scratch):
    got = _in_any_order(spark, scratch, SENT, streams.feed_without_retries_stream, lambda r: (r.topic, r.partition, r.offset))
    assert got == [("t", 0, 0), ("t", 0, 3), ("t", 0, 5), ("t", 0, 6), ("t", 1, 0), ("u", 0, 0)]


@pytest.mark.parametrize("job", [streams.posting_bursts_stream, streams.hashtag_signups_stream, streams.feed_without_retries_stream])
def test_empty_feeds(spark, scratch, job):
    land_file(scratch, "topic_records-0.parquet", [])
    assert job(spark, scratch).isEmpty()
