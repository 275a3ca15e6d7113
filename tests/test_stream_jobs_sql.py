"""Stream jobs run to completion equal the batch reference SQL."""

import pytest

from sparkfold.plans import messages, streams
from tests.sqlcheck import assert_matches

CASES = [
    (streams.trending_hashtags_stream, streams.TRENDING_HASHTAGS_STREAM_SQL),
    (streams.top_urls_stream, streams.TOP_URLS_STREAM_SQL),
    (streams.stream_topic_window_counts, streams.STREAM_TOPIC_WINDOW_COUNTS_SQL),
    (streams.records_batch_append, streams.RECORDS_BATCH_APPEND_SQL),
    (streams.posting_bursts_stream, streams.POSTING_BURSTS_STREAM_SQL),
    (streams.hashtag_signups_stream, streams.HASHTAG_SIGNUPS_STREAM_SQL),
    (streams.feed_without_retries_stream, streams.FEED_WITHOUT_RETRIES_STREAM_SQL),
    (messages.hashtag_counts, messages.HASHTAG_COUNTS_SQL),
    (messages.trending_hashtags_hourly, messages.TRENDING_HASHTAGS_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.001"
    assert_matches(job(spark, folder), folder, sql)


def test_landed_records_are_the_feed(spark, data_root):
    folder = f"{data_root}/sf0.01"
    landed = streams.records_to_parquet_stream(spark, folder)
    sql = "SELECT decode(key) AS key, decode(value) AS value FROM topic_records"
    assert_matches(landed, folder, sql)
    assert_matches(streams.landed_records_query(spark, folder), folder, sql)


def test_windows_over_many_batches_and_restart(spark, data_root, scratch):
    import os

    import numpy as np
    import pyarrow.parquet as pq

    from sparkfold.streaming import feeds, jobs

    folder = f"{data_root}/sf0.001"
    table = pq.read_table(f"{folder}/topic_records.parquet")
    order = np.random.default_rng(5).permutation(table.num_rows)
    parts = np.array_split(order, 4)
    feed, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(feed)

    def run():
        events = jobs.post_hashtag_events(feeds.landed_records(spark, feed, max_files_per_trigger=1))
        jobs.window_ranking_stream(events, "event_time", "hashtag", out, ckpt, 300, 1, 10,
                                   available_now=True).awaitTermination()

    for i in (0, 1):
        pq.write_table(table.take(parts[i]), f"{feed}/topic_records-{i}.parquet")
    run()
    for i in (2, 3):
        pq.write_table(table.take(parts[i]), f"{feed}/topic_records-{i}.parquet")
    run()
    assert len(os.listdir(f"{out}/windows")) >= 4
    got = jobs.read_window_ranking(spark, out).select("window_start", "window_end", "hashtag", "n", "rank")
    assert_matches(got, folder, streams.TRENDING_HASHTAGS_STREAM_SQL)
