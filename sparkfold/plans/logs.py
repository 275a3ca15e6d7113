"""Web-server access-log reports.

Every report starts from the lenient parse, which never drops a line, and
derives event time from the log's own time field (offset applied, in UTC), so
late deliveries land in the hour they happened, not the hour they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.logs import (combined_fields_from_match, combined_match, lenient_fields,
                                     log_time_to_timestamp)
from sparkfold.operators.ordering import top_k_per_group
from sparkfold.operators.quantiles import outliers
from sparkfold.operators.sketches import approx_distinct
from sparkfold.operators.timeline import as_of_join, open_per_minute
from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table


def parse_access_log_lines(lines: DataFrame, id_col: str | None = "line_id",
                           value_col: str = "value") -> DataFrame:
    """Lenient field-by-field parse of log lines (batch or streaming)."""
    keep = [id_col] if id_col else []
    fields = lenient_fields(value_col)
    return lines.select(*keep, *[c.alias(n) for n, c in fields.items()])


def parse_combined_log_lines(lines: DataFrame, id_col: str | None = "line_id",
                             value_col: str = "value") -> DataFrame:
    """Strict whole-line combined-format parse plus the requested URL."""
    keep = [id_col] if id_col else []
    matched = lines.select(*keep, value_col, combined_match(value_col).alias("_match"))
    fields = combined_fields_from_match(value_col, "_match")
    return matched.select(*keep, *[c.alias(n) for n, c in fields.items()])


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Add ``event_time``, the log time converted to an instant; NULL when unusable."""
    return parsed.withColumn("event_time", log_time_to_timestamp("time"))


def _hour_start(ts):
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def parsed_log(spark: SparkSession, folder: str) -> DataFrame:
    return parse_access_log_lines(read_table(spark, folder, "access_log"))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """One parsed row per access-log line; a missed field is '' or NULL."""
    return parsed_log(spark, folder)


def parse_combined_log(spark: SparkSession, folder: str) -> DataFrame:
    """One strictly parsed row per line; non-matching lines are all NULL and '[error]'."""
    return parse_combined_log_lines(read_table(spark, folder, "access_log"))


def hourly_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per UTC hour of log time and status (NULL status is a group)."""
    p = with_event_time(parsed_log(spark, folder)).filter(F.col("event_time").isNotNull())
    return (p.groupBy(_hour_start(F.col("event_time")).alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("n")))


def top_urls_daily(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints per UTC day, ties by endpoint."""
    p = (with_event_time(parsed_log(spark, folder))
         .filter(F.col("event_time").isNotNull() & (F.col("endpoint") != "")))
    counts = (p.groupBy(_utc_day(F.col("event_time")).alias("day"), "endpoint")
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k_per_group(counts, ["day"], [F.col("n").desc(), F.col("endpoint").asc()], k)
    return ranked.select("day", "endpoint", "n", F.col("rank").cast("int"))


def host_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per host ('' for no usable host) and each host's share of all lines."""
    lines = read_table(spark, folder, "access_log")
    total = lines.count()
    counts = parse_access_log_lines(lines).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.lit(float(max(total, 1))))


def error_share_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and error lines (status >= 400) per endpoint, and their ratio."""
    p = parsed_log(spark, folder).filter(F.col("endpoint") != "")
    agg = p.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("n_errors"))
    return agg.withColumn("error_share", F.col("n_errors") / F.col("n"))


def bytes_by_host_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and bytes served per host and UTC day."""
    p = (with_event_time(parsed_log(spark, folder))
         .filter((F.col("host") != "") & F.col("event_time").isNotNull()))
    return (p.groupBy("host", _utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum("content_size"), F.lit(0)).cast("bigint").alias("total_bytes")))


def approx_distinct_hosts_daily(spark: SparkSession, folder: str,
                                rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts per UTC day (HyperLogLog++)."""
    p = (with_event_time(parsed_log(spark, folder))
         .filter((F.col("host") != "") & F.col("event_time").isNotNull()))
    return (p.groupBy(_utc_day(F.col("event_time")).alias("day"))
            .agg(approx_distinct("host", rsd).cast("bigint").alias("n_hosts_approx")))


def approx_response_size_quantiles(spark: SparkSession, folder: str,
                                   accuracy: int = 1000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response size per status.

    ``accuracy`` 1000 bounds the rank error by n / 1000, ten times inside the
    one-percent budget, with a summary of a few thousand entries per status.
    """
    p = parsed_log(spark, folder).filter(
        F.col("status").isNotNull() & F.col("content_size").isNotNull())
    q = F.percentile_approx("content_size", [0.5, 0.95, 0.99], accuracy)
    agg = p.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("status", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p95"),
                      F.col("_q")[2].cast("bigint").alias("p99"))


REQUESTS_SCHEMA = ("line_id bigint, day date, requested_at timestamp, host string, method string, endpoint string, "
                   "protocol string, status int, content_size bigint")


def clean_requests(lines: DataFrame) -> DataFrame:
    """One row per request: its first delivery, with event time and UTC day.

    Lines of exactly the same text are one request delivered again. Lines without a
    real log time or a status are left out. Each distinct line is parsed once.
    """
    first = (lines.groupBy("value").agg(F.min(F.struct("arrived_at", "line_id")).alias("_first"))
             .select(F.col("_first.line_id").alias("line_id"), "value"))
    parsed = with_event_time(parse_access_log_lines(first)).withColumnRenamed("event_time", "requested_at")
    return (parsed.filter("requested_at IS NOT NULL AND status IS NOT NULL")
            .withColumn("day", _utc_day(F.col("requested_at")))
            .select("line_id", "day", "requested_at", "host", "method", "endpoint", "protocol", "status", "content_size"))


def unusable_lines(lines: DataFrame) -> DataFrame:
    """The lines, unchanged, that have no real log time or no status."""
    fields = lenient_fields("value")
    return lines.filter(log_time_to_timestamp(fields["time"]).isNull() | fields["status"].isNull())


def load_access_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load raw log lines into a clean table by UTC day, and return that table.

    The table is written to ``out/requests`` and unusable lines to ``out/set-aside``;
    ``out`` is by default a new folder under the checkpoint folder.
    """
    base = out or scratch_path(spark, "access-log")
    lines = read_table(spark, folder, "access_log")
    # Rebalancing gives each day few files, and a day with very many requests more than one.
    clean_requests(lines).hint("rebalance", "day").write.partitionBy("day").parquet(f"{base}/requests")
    unusable_lines(lines).write.parquet(f"{base}/set-aside")
    names = [field.split()[0] for field in REQUESTS_SCHEMA.split(", ")]
    return spark.read.schema(REQUESTS_SCHEMA).parquet(f"{base}/requests").select(names)


def sessions(requests: DataFrame, gap: int = 1800) -> DataFrame:
    """Visits per host: runs of requests with no more than ``gap`` seconds between neighbours.

    Requests of one host within one slot of ``gap`` seconds always share a visit, so they
    are summed up first. Only those sums, a few per host and hour, are put in order, and
    a crawler with a third of all requests meets no single task.
    """
    slot = F.floor(F.unix_seconds("requested_at") / F.lit(gap))
    slots = requests.filter("host != ''").groupBy("host", slot.alias("_slot")).agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status") >= 400).alias("n_errors"),
        F.sum("content_size").alias("total_bytes"),
        F.min(F.struct("requested_at", "line_id", "endpoint")).alias("_entry"))
    in_order = Window.partitionBy("host").orderBy("_slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    visits = (slots.withColumn("_new", F.coalesce(pause > gap * 1_000_000, F.lit(True)).cast("int"))
              .withColumn("_visit", F.sum("_new").over(in_order)))
    return visits.groupBy("host", "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("n_requests").alias("n_requests"), F.sum("n_errors").alias("n_errors"),
        F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min("_entry")["endpoint"].alias("entry_endpoint")).drop("_visit")


def visitor_sessions(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Each client's requests grouped into visits, with length, volume, errors and entry page."""
    return sessions(clean_requests(read_table(spark, folder, "access_log")), gap)


def concurrent_visits(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """How many visits are open in each UTC minute, and how many start in it."""
    return open_per_minute(visitor_sessions(spark, folder, gap), "started_at", "ended_at")


def requests_after_posts(spark: SparkSession, folder: str, topic: str = "chatter") -> DataFrame:
    """Each request with the latest post that came before it."""
    requests = load_access_log(spark, folder).select("line_id", "requested_at")
    posts = (read_table(spark, folder, "topic_records").filter((F.col("topic") == topic) & F.col("value").isNotNull())
             .select(F.col("timestamp").alias("posted_at"), F.col("partition").alias("post_partition"), F.col("offset").alias("post_offset")))
    return as_of_join(requests, posts, "requested_at", "posted_at", ["post_partition", "post_offset"])


def outsized_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses far larger than is normal for their status code."""
    sizes = load_access_log(spark, folder).select("line_id", "status", "content_size")
    return outliers(sizes, "status", "content_size").select("line_id", "status", "content_size", "q1", "median", "q3")


# Reference SQL (DuckDB) for the exact reports above.
PARSED_LOG_SQL = r"""
WITH p AS (
  SELECT line_id,
    coalesce(regexp_extract(value, '^(\S+\.[\S+\.]+\S+)\s', 1), '') AS host,
    coalesce(regexp_extract(value, '\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]', 1), '') AS time,
    coalesce(regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 1), '') AS method,
    coalesce(regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 2), '') AS endpoint,
    coalesce(regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 3), '') AS protocol,
    TRY_CAST(nullif(regexp_extract(value, '\s(\d{3})\s(\S*)', 1), '') AS INTEGER) AS status,
    CASE WHEN regexp_matches(regexp_extract(value, '\s(\d{3})\s(\S*)', 2), '^\d+$')
         THEN TRY_CAST(regexp_extract(value, '\s(\d{3})\s(\S*)', 2) AS BIGINT) END AS content_size
  FROM access_log
)
"""

PARSE_ACCESS_LOG_SQL = PARSED_LOG_SQL + "SELECT * FROM p"

_EVENT_SQL = r""", e AS (
  SELECT *, epoch(try_strptime(time, '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS secs FROM p
)
"""

HOURLY_STATUS_COUNTS_SQL = PARSED_LOG_SQL + _EVENT_SQL + r"""
SELECT make_timestamp((secs - secs % 3600) * 1000000) AS hour, status, count(*)::BIGINT AS n
FROM e WHERE secs IS NOT NULL GROUP BY 1, 2
"""

TOP_URLS_DAILY_SQL = PARSED_LOG_SQL + _EVENT_SQL + r"""
, c AS (
  SELECT (DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER)) AS day, endpoint,
         count(*)::BIGINT AS n
  FROM e WHERE secs IS NOT NULL AND endpoint <> '' GROUP BY 1, 2
)
SELECT day, endpoint, n, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, endpoint) AS rank FROM c
) WHERE rank <= 10
"""

HOST_REQUEST_COUNTS_SQL = PARSED_LOG_SQL + r"""
SELECT host, count(*)::BIGINT AS n,
       count(*)::DOUBLE / (SELECT count(*) FROM access_log)::DOUBLE AS share
FROM p GROUP BY host
"""

ERROR_SHARE_BY_ENDPOINT_SQL = PARSED_LOG_SQL + r"""
SELECT endpoint, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE status >= 400)::BIGINT AS n_errors,
       (count(*) FILTER (WHERE status >= 400))::DOUBLE / count(*)::DOUBLE AS error_share
FROM p WHERE endpoint <> '' GROUP BY endpoint
"""

BYTES_BY_HOST_DAILY_SQL = PARSED_LOG_SQL + _EVENT_SQL + r"""
SELECT host, (DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER)) AS day,
       count(*)::BIGINT AS n, coalesce(sum(content_size), 0)::BIGINT AS total_bytes
FROM e WHERE host <> '' AND secs IS NOT NULL GROUP BY 1, 2
"""

PARSE_COMBINED_LOG_SQL = r"""
WITH m AS (
  SELECT line_id, value,
    regexp_matches(value, '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"$') AS ok
  FROM access_log
), f AS (
  SELECT line_id, ok,
    regexp_extract(value, '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"$',
      ['ip', 'client', 'usr', 'tm', 'request', 'status', 'bytes', 'referer', 'agent']) AS g
  FROM m
)
SELECT line_id,
  CASE WHEN ok THEN nullif(g.ip, '') END AS ip,
  CASE WHEN ok THEN g.client END AS client,
  CASE WHEN ok THEN g.usr END AS "user",
  CASE WHEN ok THEN g.tm END AS time,
  CASE WHEN ok THEN g.request END AS request,
  CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status,
  CASE WHEN ok THEN g.bytes END AS bytes,
  CASE WHEN ok THEN g.referer END AS referer,
  CASE WHEN ok THEN g.agent END AS agent,
  CASE WHEN ok AND len(string_split(g.request, ' ')) = 3 THEN string_split(g.request, ' ')[2]
       ELSE '[error]' END AS url
FROM f
"""

_REQUESTS_SQL = PARSED_LOG_SQL + _EVENT_SQL + r"""
, firsts AS (
  SELECT line_id FROM (SELECT line_id, row_number() OVER (PARTITION BY value ORDER BY arrived_at, line_id) AS r FROM access_log)
  WHERE r = 1
), q AS (
  SELECT line_id, DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER) AS day, make_timestamp(secs * 1000000) AS requested_at,
         host, method, endpoint, protocol, status, content_size, secs
  FROM e SEMI JOIN firsts USING (line_id) WHERE secs IS NOT NULL AND status IS NOT NULL
)
"""

LOAD_ACCESS_LOG_SQL = _REQUESTS_SQL + "SELECT * EXCLUDE (secs) FROM q"

VISITOR_SESSIONS_SQL = _REQUESTS_SQL + r"""
, gaps AS (
  SELECT *, coalesce(secs - lag(secs) OVER (PARTITION BY host ORDER BY secs, line_id) > 1800, true)::INTEGER AS fresh
  FROM q WHERE host <> ''
), visits AS (SELECT *, sum(fresh) OVER (PARTITION BY host ORDER BY secs, line_id) AS visit FROM gaps)
SELECT host, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE status >= 400)::BIGINT AS n_errors, coalesce(sum(content_size), 0)::BIGINT AS total_bytes,
       arg_min(endpoint, (secs, line_id)) AS entry_endpoint
FROM visits GROUP BY host, visit
"""

CONCURRENT_VISITS_SQL = f"""
WITH v AS ({VISITOR_SESSIONS_SQL}),
m AS (SELECT started_at, unnest(generate_series(date_trunc('minute', started_at), date_trunc('minute', ended_at), INTERVAL 1 MINUTE)) AS minute FROM v)
SELECT minute, count(*)::BIGINT AS n_open, count(*) FILTER (WHERE date_trunc('minute', started_at) = minute)::BIGINT AS n_started
FROM m GROUP BY minute
"""

REQUESTS_AFTER_POSTS_SQL = _REQUESTS_SQL + """
, posts AS (
  SELECT epoch_us("timestamp") AS us, max(("partition", "offset")) AS last, any_value("timestamp") AS posted_at
  FROM topic_records WHERE topic = 'chatter' AND value IS NOT NULL GROUP BY 1
)
SELECT line_id, requested_at, posted_at, last[1] AS post_partition, last[2] AS post_offset
FROM q ASOF LEFT JOIN posts ON q.secs * 1000000 >= posts.us
"""

OUTSIZED_RESPONSES_SQL = _REQUESTS_SQL + """
, g AS (SELECT status, quantile_disc(content_size, [0.25, 0.5, 0.75]) AS x FROM q WHERE content_size IS NOT NULL GROUP BY status)
SELECT line_id, status, content_size, x[1] AS q1, x[2] AS median, x[3] AS q3
FROM q JOIN g USING (status) WHERE content_size > x[3] + 3 * (x[3] - x[1])
"""
