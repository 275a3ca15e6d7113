"""Jobs over whole tables: each applies one operator with production settings.

Every function takes a session and the folder of the tables, and returns one row
per document, piece, conversation or neighbour with figures and digests that
downstream checks can compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import (bpe_words, collocations, language_id, license_scan, line_dedup, near_duplicates, packing, quality,
                           source_divergence, token_counts, toxicity, vector_search)
from sparkfold.sources.tables import read_table


def fold(column: Column | str, folds: int) -> Column:
    """The fold of an id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(column).cast("string") if isinstance(column, str) else column.cast("string")), F.lit(folds))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels, usable=fold("id", 5) != 0)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the known ones."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit_languages(docs, usable=fold("id", 4) != 2)
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe_words.decode_texts(bpe_words.encode_texts(docs, path), path)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, one row per piece."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    rows = read_table(spark, folder, "embeddings")
    found = vector_search.nearest_vectors(rows, rows.filter("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it meets the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge_quality(docs).drop("lang", "source")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=3, percent=85)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat an earlier one, and how many those were."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
