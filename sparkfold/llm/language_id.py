"""Language identification with string kernels.

Two texts are alike by the character n-grams of several lengths that both hold
(a blended spectrum of presences, as a cosine). Kernel ridge regression is fitted
one language against the rest on the Nyström map of a few landmark texts.

The kernel of a text with the landmarks is its presence row times the landmark
matrix. That product is linear, so the landmark matrix times the regression weights
is kept instead, and texts are scored in blocks, by one matrix product each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.llm.ngrams import ngram_presence
from sparkfold.llm.text_arrays import with_fields

FEATURE_BITS = 15
# Texts scored by one matrix product; their presence rows take 128 KB each.
BLOCK_TEXTS = 128
ORDERS = (1, 2, 3)
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and one column of n-gram weights and a bias for each."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def fit_kernel_ridge(rows: list[np.ndarray], languages: list[str], landmarks: int = 256,
                     ridge: float = 1e-3, seed: int = 5) -> LanguageModel:
    """Fit from distinct n-gram features per text and the texts' languages."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    chosen = rng.permutation(len(rows))[:landmarks]
    marks = np.zeros((1 << FEATURE_BITS, len(chosen)), np.float32)
    for k, i in enumerate(chosen):
        marks[rows[i], k] = 1 / np.sqrt(max(1, len(rows[i])))
    kernel = np.array([marks[x].sum(axis=0) / np.sqrt(max(1, len(x))) for x in rows], float)
    own = marks.T.astype(float) @ marks
    value, vector = np.linalg.eigh(own)
    keep = value > 1e-6 * max(value.max(initial=0), 1e-12)
    root = vector[:, keep] / np.sqrt(value[keep])  # Nyström map: kernel @ root
    mapped = kernel @ root
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    # Rare languages weigh as much as common ones.
    weight = np.array([len(languages) / len(names) / languages.count(x) for x in languages])[:, None]
    middle, level = (weight * mapped).sum(0) / weight.sum(), (weight * target).sum(0) / weight.sum()
    centred = mapped - middle
    solved = np.linalg.solve(centred.T @ (weight * centred) + ridge * len(rows) * np.eye(mapped.shape[1]),
                             centred.T @ (weight * (target - level)))
    return LanguageModel(names, (marks @ (root @ solved)).astype(np.float32), level - middle @ solved)


def fit_languages(docs: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", max_texts: int = 2000) -> LanguageModel | None:
    """Learn from texts with a known language; None if there are none.

    ``usable`` is a condition on the id column ``id``. Every language gives the
    same number of texts, ``max_texts`` in all (at least one each), chosen by a
    hash of the id. Of rows that repeat an id and language, one text is learned.
    """
    known = (docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
             .filter("id IS NOT NULL AND lang IS NOT NULL").filter(F.lit(True) if usable is None else usable))
    n = known.agg(F.count_distinct("lang")).first()[0]
    if not n:
        return None
    # The rank limit is applied in every task before the shuffle, so a common language stays small.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = known.distinct().withColumn("rank", rank).filter(F.col("rank") <= max(1, max_texts // n)).select("id", "lang")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.zeros((batch.num_rows, 1 << FEATURE_BITS), bool)
            for row, found in ngram_presence(batch.column("text"), ORDERS, FEATURE_BITS):
                held[row, found] = True
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([np.packbits(x).tobytes() for x in held], pa.binary())],
                                             names=["lang", "held"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
    # max_texts rows of 4 KB reach the driver, however long the texts are.
    rows = (texts.join(F.broadcast(chosen), ["id", "lang"]).groupBy("id", "lang").agg(F.min("text").alias("text"))
            .select("lang", "text")
            .mapInArrow(features, "lang string, held binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["held"])))
    return fit_kernel_ridge([np.flatnonzero(np.unpackbits(np.frombuffer(r["held"], np.uint8))) for r in rows],
                            [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                       lang_col: str = "lang_pred", score_col: str = "lang_score") -> DataFrame:
    """``docs`` with the likeliest language of each whole text and its share of the votes.

    Texts that are null or hold no letter, and all texts without a model, are
    ``und`` with score 0. Columns of the two result names are replaced.
    """
    docs = docs.drop(lang_col, score_col)
    name = text_col

    def predict(column: pa.Array) -> tuple[list[str], np.ndarray]:
        if model is None:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        raw = np.zeros((len(column), len(model.languages)))
        held = np.zeros((min(BLOCK_TEXTS, len(column)), 1 << FEATURE_BITS), np.float32)
        for start in range(0, len(column), BLOCK_TEXTS):
            block = column.slice(start, BLOCK_TEXTS)
            held[:] = 0
            for row, found in ngram_presence(block, ORDERS, FEATURE_BITS):
                held[row, found] = 1 / np.sqrt(max(1, len(found)))
            raw[start:start + len(block)] = held[:len(block)] @ model.weights + model.bias
        votes = np.exp(4 * (raw - raw.max(axis=1, keepdims=True))) if len(raw) else raw
        best = votes.argmax(axis=1) if len(raw) else np.empty(0, int)
        score = votes.max(axis=1) / votes.sum(axis=1) if len(raw) else np.empty(0)
        languages = [model.languages[k] for k in best]
        for row, text in enumerate(column):
            if not text.is_valid or not _LETTER.search(text.as_py()):
                languages[row], score[row] = UNKNOWN, 0.0
        return languages, score

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, score = predict(batch.column(name))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(score, pa.float64())],
                                             names=[*batch.schema.names, lang_col, score_col])

    return docs.mapInArrow(identified, with_fields(docs, **{lang_col: "string", score_col: "double"}))
