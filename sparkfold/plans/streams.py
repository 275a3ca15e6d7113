"""Streaming jobs over the message feed, run to completion over what is available.

Each function starts the stream with a checkpoint in a fresh folder under the
session's checkpoint root, processes everything available, and returns the
landed or ranked result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.text import decode_utf8, hashtags
from sparkfold.session import scratch_path
from sparkfold.streaming import feeds, jobs

LANDED_VIEW = "landed_records"
LANDED_SQL = f"SELECT key, value FROM {LANDED_VIEW}"


def _run(query) -> None:
    query.awaitTermination()


def land_feed(spark: SparkSession, folder: str, path: str, checkpoint: str,
              topics: Sequence[str] | None = None) -> None:
    """Land the feed found in ``folder`` into ``path``, resuming from ``checkpoint``."""
    records = feeds.landed_records(spark, folder)
    _run(jobs.land_records(records, path, checkpoint, topics, available_now=True))


def records_to_parquet_stream(spark: SparkSession, folder: str, topics: Sequence[str] | None = None,
                              work: str | None = None) -> DataFrame:
    """Land every record exactly once; a second start resumes and lands nothing twice."""
    base = work or scratch_path(spark, "records-landing")
    for _ in range(2):
        land_feed(spark, folder, f"{base}/table", f"{base}/checkpoint", topics)
    return jobs.read_landed(spark, f"{base}/table", "key string, value string")


def query_landed(spark: SparkSession, path: str) -> DataFrame:
    """SQL over the committed files of a landed folder, through a temporary view."""
    jobs.read_landed(spark, path, "key string, value string").createOrReplaceTempView(LANDED_VIEW)
    return spark.sql(LANDED_SQL)


def landed_records_query(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Land the feed, then query the landed table with SQL as a separate batch job."""
    base = work or scratch_path(spark, "records-landing")
    land_feed(spark, folder, f"{base}/table", f"{base}/checkpoint")
    return query_landed(spark, f"{base}/table")


def records_batch_append(spark: SparkSession, folder: str,
                         topics: Sequence[str] = ("weblog", "chatter"),
                         work: str | None = None) -> DataFrame:
    """Append each non-empty 1-second batch of two topics to Parquet, idempotently."""
    base = work or scratch_path(spark, "records-append")
    records = feeds.landed_records(spark, folder)
    query = jobs.append_batches(records, f"{base}/table", f"{base}/checkpoint", topics,
                                processing_time="1 second")
    query.processAllAvailable()
    query.stop()
    return jobs.read_appended(spark, f"{base}/table")


def _windows(spark, events, key, name, length, slide, k, processing_time=None):
    base = scratch_path(spark, name)
    query = jobs.window_ranking_stream(events, "event_time", key, f"{base}/out", f"{base}/checkpoint",
                                       length, slide, k, processing_time=processing_time,
                                       available_now=processing_time is None)
    if processing_time is None:
        _run(query)
    else:
        query.processAllAvailable()
        query.stop()
    return jobs.read_window_ranking(spark, f"{base}/out", key, k is not None)


def trending_hashtags_stream(spark: SparkSession, folder: str, length: int = 300,
                             slide: int = 1, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags per sliding event-time window of the posts feed (1 s micro-batches)."""
    events = jobs.post_hashtag_events(feeds.landed_records(spark, folder))
    out = _windows(spark, events, "hashtag", "trending-hashtags", length, slide, k, "1 second")
    return out.select("window_start", "window_end", "hashtag", "n", "rank")


def hashtags_by_arrival_time(spark: SparkSession, folder: str, length: int = 300,
                             slide: int = 1, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags per sliding window of arrival (processing) time."""
    events = jobs.post_hashtag_events(feeds.landed_records(spark, folder),
                                      time=F.current_timestamp)
    out = _windows(spark, events, "hashtag", "arrival-hashtags", length, slide, k)
    return out.select("window_start", "window_end", "hashtag", "n", "rank")


def top_urls_stream(spark: SparkSession, folder: str, length: int = 300, slide: int = 1,
                    k: int = 10, from_offset: int = 0) -> DataFrame:
    """Top ``k`` URLs per sliding event-time window of the web-log feed.

    Records before ``from_offset`` (in every partition) are skipped, the
    file-feed counterpart of a Kafka starting offset.
    """
    records = feeds.landed_records(spark, folder).filter(F.col("offset") >= F.lit(from_offset))
    events = jobs.weblog_url_events(records)
    out = _windows(spark, events, "url", "top-urls", length, slide, k, "1 second")
    return out.select("window_start", "window_end", "url", "n", "rank")


def stream_topic_window_counts(spark: SparkSession, folder: str, length: int = 300,
                               slide: int = 1) -> DataFrame:
    """Records per topic and sliding event-time window."""
    records = feeds.landed_records(spark, folder).select(
        F.col("timestamp").alias("event_time"), "topic")
    out = _windows(spark, records, "topic", "topic-windows", length, slide, None)
    return out.select("window_start", "window_end", "topic", "n")


def feed_health_monitor(spark: SparkSession, folder: str, name: str = "feed_health", work: str | None = None) -> DataFrame:
    """Volume, empty messages, lost offsets and newest record per partition of the feed.

    While the stream runs, SQL can query the table by ``name``. Started again with the
    same ``work`` folder it goes on without recounting.
    """
    base = work or scratch_path(spark, "feed-health")
    _run(jobs.running_table(jobs.feed_health(feeds.landed_records(spark, folder)), f"{base}/table", f"{base}/checkpoint",
                            name, available_now=True))
    return spark.table(name)


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    posts = feeds.landed_records(spark, folder).filter("topic = 'chatter' AND value IS NOT NULL")
    return posts.select("key", "timestamp", hashtags(decode_utf8("value")).alias("hashtags"))


def posting_bursts_stream(spark: SparkSession, folder: str, gap: int = 1800, work: str | None = None) -> DataFrame:
    """Each account's bursts of posts, with no more than ``gap`` seconds between posts.

    Started again with the same ``work`` folder it goes on where it stopped.
    """
    base = work or scratch_path(spark, "posting-bursts")
    sums = {"n_posts": F.lit(1), "n_hashtags": F.size("hashtags")}
    _run(jobs.burst_stream(_posts(spark, folder).filter("key IS NOT NULL"), ["key"], "timestamp", gap, sums, f"{base}/slots", f"{base}/checkpoint", available_now=True))
    return jobs.read_bursts(spark, f"{base}/slots", {"key": "binary"}, gap, list(sums))


def feed_without_retries_stream(spark: SparkSession, folder: str, horizon: int = 120, work: str | None = None) -> DataFrame:
    """The landed message feed without records sent again within ``horizon`` seconds.

    Started again with the same ``work`` folder it goes on where it stopped.
    """
    base = work or scratch_path(spark, "feed-without-retries")
    _run(jobs.land_without_retries(feeds.landed_records(spark, folder), f"{base}/out", f"{base}/checkpoint", horizon, available_now=True))
    return jobs.read_without_retries(spark, f"{base}/out")


def hashtag_signups_stream(spark: SparkSession, folder: str, within: int = 600, work: str | None = None) -> DataFrame:
    """Posts with each hashtag, and sign-ups that follow one of them within ``within`` seconds.

    Posts and sign-ups are separate streams; each resumes on its own from the same ``work``
    folder. What they kept is matched when it is read, so it doesn't matter which came first.
    """
    base = work or scratch_path(spark, "hashtag-signups")
    tags = _posts(spark, folder).select("timestamp", F.explode(F.array_distinct("hashtags")).alias("hashtag"))
    signups = feeds.landed_records(spark, folder).filter("topic = 'signups' AND value IS NOT NULL").select(F.col("timestamp").alias("at"))
    both = [jobs.burst_stream(tags, ["hashtag"], "timestamp", within, {"n_posts": F.lit(1)}, f"{base}/slots", f"{base}/checkpoint-posts", available_now=True),
            signups.writeStream.format("parquet").option("path", f"{base}/signups").option("checkpointLocation", f"{base}/checkpoint-signups")
            .trigger(availableNow=True).start()]
    for query in both:
        _run(query)
    used = jobs.read_bursts(spark, f"{base}/slots", {"hashtag": "string"}, within, ["n_posts"])
    following = jobs.following_times(jobs.read_landed(spark, f"{base}/signups", "at timestamp"), used, "hashtag", within)
    return (used.groupBy("hashtag").agg(F.sum("n_posts").alias("n_posts")).join(following, "hashtag")
            .select("hashtag", "n_posts", F.col("n_following").alias("n_signups")))


FEED_HEALTH_MONITOR_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS n_records, count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_empty,
       max("offset") AS last_offset, (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS n_missing,
       max("timestamp") AS newest_at
FROM topic_records GROUP BY topic, "partition"
"""

# Reference SQL (DuckDB) for the event-time jobs. Every record lies in the 300
# one-second-aligned windows starting at floor(t) - 299 .. floor(t).
_POST_TAGS_SQL = """
WITH posts AS (
  SELECT CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS s, decode(value) AS txt
  FROM topic_records WHERE topic = 'chatter' AND value IS NOT NULL
), tags AS (
  SELECT s, tag FROM (SELECT s, unnest(string_split(txt, ' ')) AS tag FROM posts)
  WHERE starts_with(tag, '#')
)
"""

TRENDING_HASHTAGS_STREAM_SQL = _POST_TAGS_SQL + """
, w AS (SELECT unnest(generate_series(s - 299, s)) AS ws, tag FROM tags),
c AS (SELECT ws, tag, count(*) AS n FROM w GROUP BY ws, tag)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end,
       tag AS hashtag, n::BIGINT AS n, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, tag) AS rank FROM c)
WHERE rank <= 10
"""

STREAM_TOPIC_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT topic, CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS s FROM topic_records),
w AS (SELECT topic, unnest(generate_series(s - 299, s)) AS ws FROM r)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end,
       topic, count(*)::BIGINT AS n
FROM w GROUP BY ws, topic
"""

TOP_URLS_STREAM_SQL = r"""
WITH l AS (
  SELECT CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS s, decode(value) AS v
  FROM topic_records WHERE topic = 'weblog' AND value IS NOT NULL
), u AS (
  SELECT s, CASE WHEN regexp_matches(v, '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"$')
                  AND len(string_split(regexp_extract(v, '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"$', 5), ' ')) = 3
             THEN string_split(regexp_extract(v, '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"$', 5), ' ')[2]
             ELSE '[error]' END AS url
  FROM l
), w AS (SELECT unnest(generate_series(s - 299, s)) AS ws, url FROM u),
c AS (SELECT ws, url, count(*) AS n FROM w GROUP BY ws, url)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end,
       url, n::BIGINT AS n, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, url) AS rank FROM c)
WHERE rank <= 10
"""

RECORDS_BATCH_APPEND_SQL = """
SELECT decode(key) AS key, decode(value) AS value FROM topic_records WHERE topic IN ('weblog', 'chatter')
"""

_POSTS_SQL = """
WITH posts AS (
  SELECT "key", "timestamp" AS t, list_filter(string_split(decode(value), ' '), lambda x: starts_with(x, '#')) AS tags
  FROM topic_records WHERE topic = 'chatter' AND value IS NOT NULL
)
"""

POSTING_BURSTS_STREAM_SQL = _POSTS_SQL + """
, g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY "key" ORDER BY t) > INTERVAL 1800 SECONDS, true)::INTEGER AS fresh FROM posts WHERE "key" IS NOT NULL),
b AS (SELECT *, sum(fresh) OVER (PARTITION BY "key" ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT "key", min(t) AS started_at, max(t) AS ended_at, count(*)::BIGINT AS n_posts, sum(len(tags))::BIGINT AS n_hashtags FROM b GROUP BY "key", burst
"""

HASHTAG_SIGNUPS_STREAM_SQL = _POSTS_SQL + """
, tags AS (SELECT t, unnest(list_distinct(tags)) AS hashtag FROM posts),
s AS (SELECT "timestamp" AS t, "partition" AS p, "offset" AS o FROM topic_records WHERE topic = 'signups' AND value IS NOT NULL),
f AS (SELECT DISTINCT hashtag, s.p, s.o FROM tags JOIN s ON s.t BETWEEN tags.t AND tags.t + INTERVAL 600 SECONDS)
SELECT hashtag, count(*)::BIGINT AS n_posts, coalesce(any_value(n), 0)::BIGINT AS n_signups
FROM tags LEFT JOIN (SELECT hashtag, count(*) AS n FROM f GROUP BY hashtag) USING (hashtag) GROUP BY hashtag
"""

FEED_WITHOUT_RETRIES_STREAM_SQL = """
SELECT topic, "partition", "offset", "timestamp", "key", value FROM (
  SELECT *, lag("timestamp") OVER (PARTITION BY topic, "key", value ORDER BY "timestamp", "partition", "offset") AS earlier FROM topic_records
) WHERE earlier IS NULL OR "timestamp" - earlier > INTERVAL 120 SECONDS
"""
