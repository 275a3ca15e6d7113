"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written
before the next one reads it. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.jobs import tokenizer_file
from sparkfold.llm.line_dedup import remove_repeated_lines
from sparkfold.llm.near_duplicates import near_duplicates
from sparkfold.llm.packing import pack_documents
from sparkfold.llm.quality import judge_quality
from sparkfold.llm.storage import stored
from sparkfold.llm.toxicity import fit_toxicity, score_toxicity
from sparkfold.sources.tables import read_table

# Five words on one line.
FIVE_WORDS = r"(?<!\S)\S++(?:[ \t\x0B\f\r]++\S++){4}"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity score of one half or more."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, score_col="_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that meet the quality rules."""
    judged = judge_quality(docs.select("doc_id", "text", "lang", "source"))
    return docs.join(judged.filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents that consisted of nothing else.

    A document that lost lines goes when none of the others has the five words
    that a line needs to be compared: what is left may well be repeated too.
    """
    size = F.char_length("text")
    left = remove_repeated_lines(docs, min_words=5).filter((F.col("n_removed") == 0) | F.col("text").rlike(FIVE_WORDS))
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, size.cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each repeated id and text."""
    # Only rows with a repeated id are compared by text.
    repeated = stored(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    docs = docs.join(repeated, "doc_id", "left_anti").unionByName(once)
    gone = near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
