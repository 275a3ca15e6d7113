"""Batch reports over message-queue records (topic, partition, offset, key, value)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.text import decode_utf8, hashtags
from sparkfold.operators.ordering import top_k_per_group
from sparkfold.operators.sketches import heavy_hitters
from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table

SIGNUPS_VIEW = "signups"
TEEN_LABEL_SQL = (f"SELECT concat('Name: ', name) AS label FROM {SIGNUPS_VIEW} "
                  "WHERE name IS NOT NULL AND age BETWEEN 13 AND 19")


def _records(spark, folder):
    return read_table(spark, folder, "topic_records")


def post_hashtags(records: DataFrame, topic: str = "chatter") -> DataFrame:
    """One row per hashtag occurrence of a topic's posts, with the record's identity."""
    posts = records.filter((F.col("topic") == topic) & F.col("value").isNotNull())
    return posts.select("partition", "offset", "timestamp",
                        F.explode(hashtags(decode_utf8("value"))).alias("hashtag"))


def records_per_topic_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records and time range per (topic, key); NULL key is one group."""
    return _records(spark, folder).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of two or more records with identical topic, key and value bytes.

    Candidates are found first from a 64-bit hash of (topic, key, value), so
    the first shuffle moves a few bytes per record instead of every payload.
    Only records whose hash repeats are then grouped on their exact bytes,
    which also separates any hash collisions.
    """
    records = _records(spark, folder)
    hashed = records.withColumn("_h", F.xxhash64("topic", "key", "value"))
    repeats = (hashed.groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_c"))
               .filter(F.col("_c") >= 2).select("topic", "_h"))
    candidates = hashed.join(repeats, ["topic", "_h"], "left_semi")
    return (candidates.groupBy("topic", "key", "value")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .filter(F.col("n_copies") >= 2))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each hashtag and the number of posts holding it.

    Counting first per (post, hashtag) and then per hashtag keeps both sums
    algebraic, so a hashtag found in most posts is combined map-side.
    """
    tags = post_hashtags(_records(spark, folder))
    per_post = tags.groupBy("partition", "offset", "hashtag").agg(F.count(F.lit(1)).alias("_c"))
    return per_post.groupBy("hashtag").agg(F.sum("_c").cast("bigint").alias("n"),
                                           F.count(F.lit(1)).alias("n_posts"))


def trending_hashtags_hourly(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags in every UTC hour."""
    tags = post_hashtags(_records(spark, folder))
    secs = F.unix_seconds(F.col("timestamp"))
    hour = F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
    counts = tags.groupBy(hour.alias("hour"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["hour"], [F.col("n").desc(), F.col("hashtag").asc()], k)
    return ranked.select("hour", "hashtag", "n", F.col("rank").cast("int"))


def approx_hashtag_heavy_hitters(spark: SparkSession, folder: str, min_share: float = 0.005,
                                 error: float = 0.0005) -> DataFrame:
    """Hashtags with at least ``min_share`` of all uses, from one bounded-memory pass."""
    return heavy_hitters(post_hashtags(_records(spark, folder)), "hashtag", min_share, error)


# Strict JSON: no single quotes, no NaN.
_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER = r"^-?(0|[1-9][0-9]*)\z"


def is_json_object(text: str) -> Column:
    """Whether column ``text`` is one whole JSON object; only white space may surround it.

    Spark's JSON functions stop after the first value. So the text is read as the first
    item of a list whose last item is a hash of the text, which must be found there.
    """
    mark = F.xxhash64(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", _JSON)
    return F.coalesce(F.col(text).rlike(r"^\s*\{") & (F.size(items) == 2) & (F.get(items, F.lit(1)) == mark), F.lit(False))


def parse_signups(values: DataFrame, value_col: str = "value") -> DataFrame:
    """``name, age`` of the JSON sign-ups in ``value_col``; anything but a JSON object is skipped.

    An age given as ``17`` or ``"17"`` counts; one that is no integer is NULL. Other
    fields, whatever their names and types, change nothing.
    """
    record = F.from_json(value_col, "name string, age string", _JSON)
    parsed = values.filter(is_json_object(value_col)).select(record.alias("_r"))
    return parsed.select("_r.name", F.when(F.col("_r.age").rlike(_INTEGER), F.col("_r.age").try_cast("int")).alias("age"))


def inferred_type(values: DataFrame, value_col: str = "value") -> str:
    """The type that all JSON values together have, with every field that any of them names."""
    return values.agg(F.schema_of_variant_agg(F.try_parse_json(value_col))).first()[0]


def signups_to_parquet(records: DataFrame, table_path: str) -> DataFrame:
    """Append parsed sign-ups to a Parquet table, reread it and label the teenagers by SQL.

    A rerun appends again, so the labels repeat once per run. The inferred type of the
    sign-ups is printed, so that new or changed fields are noticed.
    """
    spark = records.sparkSession
    signups = records.filter(F.col("topic") == "signups").select(decode_utf8("value").alias("value"))
    print("Sign-ups:", inferred_type(signups))
    parse_signups(signups).write.mode("append").parquet(table_path)
    spark.read.parquet(table_path).createOrReplaceTempView(SIGNUPS_VIEW)
    return spark.sql(TEEN_LABEL_SQL)


def signups_report(spark: SparkSession, path: str) -> DataFrame:
    """Sign-ups per day from archived JSON files: volume, broken ones, missing ages, teenagers, mean age.

    Each line of the files is an object with the ``day`` and the raw ``value`` of one
    sign-up; their schema is inferred.
    """
    archive = spark.read.json(path)
    if "value" not in archive.columns:  # nothing was archived
        archive = spark.createDataFrame([], "day string, value string")
    age = F.from_json("value", "age string", _JSON)["age"]
    read = archive.select(F.col("day").cast("date").alias("day"), is_json_object("value").alias("_whole"),
                          F.when(age.rlike(_INTEGER), age.cast("double")).alias("_age"))
    aged = F.when(F.col("_whole"), F.col("_age"))
    return read.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(~F.col("_whole")).alias("n_broken"),
        F.count_if(F.col("_whole") & F.col("_age").isNull()).alias("n_without_age"),
        F.count_if(aged.between(13, 19)).alias("n_teens"), F.avg(aged).alias("avg_age"))


def signups_json_to_parquet(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Land the sign-up topic into a fresh Parquet table and label its teenagers."""
    target = table_path or scratch_path(spark, "signups")
    return signups_to_parquet(_records(spark, folder), target)


RECORDS_PER_TOPIC_KEY_SQL = """
SELECT topic, key, count(*)::BIGINT AS n, min("timestamp") AT TIME ZONE 'UTC' AS first_ts,
       max("timestamp") AT TIME ZONE 'UTC' AS last_ts
FROM topic_records GROUP BY topic, key
"""

REPEATED_MESSAGES_SQL = """
SELECT topic, key, value, count(*)::BIGINT AS n_copies, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM topic_records GROUP BY topic, key, value HAVING count(*) >= 2
"""

_CHATTER_TAGS_SQL = """
WITH tags AS (
  SELECT "partition", "offset", "timestamp", tag FROM (
    SELECT "partition", "offset", "timestamp", unnest(string_split(decode(value), ' ')) AS tag
    FROM topic_records WHERE topic = 'chatter' AND value IS NOT NULL)
  WHERE starts_with(tag, '#')
)
"""

HASHTAG_COUNTS_SQL = _CHATTER_TAGS_SQL + """
SELECT tag AS hashtag, count(*)::BIGINT AS n, count(DISTINCT ("partition", "offset"))::BIGINT AS n_posts
FROM tags GROUP BY tag
"""

TRENDING_HASHTAGS_HOURLY_SQL = _CHATTER_TAGS_SQL + """
, c AS (
  SELECT CAST(floor(epoch_us("timestamp") / 3600000000) AS BIGINT) AS h, tag, count(*)::BIGINT AS n
  FROM tags GROUP BY 1, 2
)
SELECT make_timestamp(h * 3600000000) AS hour, tag AS hashtag, n, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY h ORDER BY n DESC, tag) AS rank FROM c) WHERE rank <= 10
"""
