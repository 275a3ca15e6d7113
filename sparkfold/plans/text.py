"""Word counts and vocabulary reports over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.text import normalized_words, space_tokens
from sparkfold.operators.ordering import global_row_number, top_k_per_group
from sparkfold.operators.sketches import approx_distinct
from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table


def _lines(spark, folder):
    return read_table(spark, folder, "book_lines")


def count_lines(lines: DataFrame) -> DataFrame:
    """One row: the number of lines, blank and repeated lines included."""
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def raw_word_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of each single-space-separated token, compared exactly."""
    return (lines.select(F.explode(space_tokens(value_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def normalized_word_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of each lower-cased word split on non-word characters."""
    return (lines.select(F.explode(normalized_words(value_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Case- and punctuation-preserving word counts."""
    return raw_word_counts(_lines(spark, folder))


def word_count_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word counts."""
    return normalized_word_counts(_lines(spark, folder))


def word_count_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised word counts ranked from rarest to most frequent (ties by word)."""
    return global_row_number(normalized_word_counts(_lines(spark, folder)), ["n", "word"],
                             name="rank")


def top_words_per_book(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised words of every book."""
    words = _lines(spark, folder).select("book_id", F.explode(normalized_words("value")).alias("word"))
    counts = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["book_id"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("book_id", "word", "n", F.col("rank").cast("int"))


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Total word occurrences and distinct words of the whole text."""
    counts = normalized_word_counts(_lines(spark, folder))
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
                      F.count(F.lit(1)).alias("n_distinct"))


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised words per book."""
    words = _lines(spark, folder).select("book_id", F.explode(normalized_words("value")).alias("word"))
    return words.groupBy("book_id").agg(approx_distinct("word", rsd).cast("bigint").alias("n_words_approx"))


def book_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best tell each book apart: frequent in it, found in few others.

    The score is the word's occurrences times the logarithm of how rare it is among
    books; it is compared after rounding to 9 decimals.
    """
    words = _lines(spark, folder).select("book_id", F.explode(normalized_words("value")).alias("word"))
    counts = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))
    n_all = words.select("book_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    score = F.col("n") * F.ln(F.lit(n_all + 1.0) / (F.col("n_books") + 1))
    ranked = top_k_per_group(counts.join(spread, "word").withColumn("score", score), ["book_id"],
                             [F.round("score", 9).desc(), F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("book_id", "word", "n", "n_books", "score", F.col("rank").cast("int"))


# Reference SQL (DuckDB).
_RAW_TOKENS_SQL = """
WITH w AS (SELECT unnest(string_split(value, ' ')) AS word FROM book_lines)
"""
_NORM_TOKENS_SQL = """
WITH w AS (
  SELECT book_id, lower(unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines
)
"""

LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS n_lines FROM book_lines"

WORD_COUNT_RAW_SQL = _RAW_TOKENS_SQL + "SELECT word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY word"

WORD_COUNT_NORMALIZED_SQL = _NORM_TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY word
"""

WORD_COUNT_RANKED_SQL = _NORM_TOKENS_SQL + """
SELECT word, n, row_number() OVER (ORDER BY n, word)::BIGINT AS rank
FROM (SELECT word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY word)
"""

TOP_WORDS_PER_BOOK_SQL = _NORM_TOKENS_SQL + """
SELECT book_id, word, n, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank
  FROM (SELECT book_id, word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY 1, 2)
) WHERE rank <= 10
"""

VOCABULARY_SIZE_SQL = _NORM_TOKENS_SQL + """
SELECT count(*)::BIGINT AS n_tokens, count(DISTINCT word)::BIGINT AS n_distinct FROM w WHERE word <> ''
"""

BOOK_KEYWORDS_SQL = _NORM_TOKENS_SQL + """
, c AS (SELECT book_id, word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY 1, 2),
s AS (
  SELECT *, n * ln(((SELECT count(DISTINCT book_id) FROM c) + 1.0)::DOUBLE / (n_books + 1)) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS n_books FROM c)
)
SELECT book_id, word, n, n_books, score, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(score, 9) DESC, n DESC, word) AS rank FROM s
) WHERE rank <= 10
"""


def word_index(lines: DataFrame) -> DataFrame:
    """For each word and book, its occurrences and the ascending numbers of the lines that hold it."""
    words = lines.select("book_id", "line_no", F.explode(normalized_words("value")).alias("word"))
    per_line = words.groupBy("word", "book_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word", "book_id").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def book_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the word index of all books to ``out`` and return it.

    Files and their row groups hold ranges of words, so a search for a word reads few of
    them. ``out`` is by default a new folder under the checkpoint folder.
    """
    path = out or scratch_path(spark, "book-index")
    index = word_index(_lines(spark, folder))
    index.repartitionByRange("word", "book_id").sortWithinPartitions("word", "book_id").write.parquet(path)
    return spark.read.schema(index.schema).parquet(path)


BOOK_INDEX_SQL = """
WITH w AS (SELECT book_id, line_no, lower(unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines)
SELECT word, book_id, count(*)::BIGINT AS n, list_sort(list(DISTINCT line_no)) AS line_nos FROM w WHERE word <> '' GROUP BY word, book_id
"""
