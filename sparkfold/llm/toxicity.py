"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic texts are few and the rest of a corpus is unlabelled, not clean.
Linear classifiers are therefore trained with a risk estimate that corrects the
unlabelled texts for the share of toxic ones among them, and never lets the
estimated risk on clean text fall below zero.

Features are how often words, and beginnings of words, occur in a whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored
from sparkfold.llm.text_arrays import byte_values, span_hashes, text_blocks, with_fields

FEATURE_BITS = 18
# Bytes of a word's beginning that count as a feature beside the whole word.
PREFIXES = (6, 7)
# Words added to a text's length, so that one word in a short text is no proof.
SMOOTHING = 50

_LETTERS = byte_values(bytes(b for b in range(128) if not chr(b).isalpha()), lower=True)


@dataclass(frozen=True)
class ToxicityModel:
    """Chosen features and one row of weights per classifier, the bias last."""

    features: np.ndarray
    weights: np.ndarray


def word_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(row, word count, hashed features of all its words)``."""
    for lo, hi, data, offsets in text_blocks(column):
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = (_LETTERS != 0)[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
        ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
        first = np.searchsorted(starts, offsets)
        found = np.full((len(starts), len(PREFIXES) + 1), -1, np.int64)
        shift = np.uint64(64 - FEATURE_BITS)
        found[:, 0] = span_hashes(data, starts, ends, _LETTERS) >> shift
        for k, size in enumerate(PREFIXES, 1):
            long = ends - starts > size
            found[long, k] = span_hashes(data, starts[long], starts[long] + size, _LETTERS) * np.uint64(2 * k + 1) >> shift
        for row in range(lo, hi):
            part = found[first[row - lo]:first[row - lo + 1]].ravel()
            yield row, int(first[row - lo + 1] - first[row - lo]), part[part >= 0]


def rates(counts: np.ndarray, n_words: int) -> np.ndarray:
    """Occurrences per hundred words, at most 2."""
    return np.minimum(2.0, counts * 100.0 / (n_words + SMOOTHING))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature and task: toxic texts with it, and summed rates of both kinds."""
    totals = np.zeros((4, 1 << FEATURE_BITS))
    for batch in batches:
        toxic = batch.column("toxic").to_pylist()
        for row, n, found in word_features(batch.column("text")):
            feature, counts = np.unique(found, return_counts=True)
            x = rates(counts, n)
            if toxic[row]:
                totals[0, feature] += 1
                totals[1, feature] += x
            else:
                totals[2, feature] += x
                totals[3, feature] += x * x
    some = np.flatnonzero(totals.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(t[some]) for t in totals)],
                                     names=["feature", "texts", "toxic", "rest", "square"])


def _vectors(features: np.ndarray):
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[features] = np.arange(len(features))

    def vector(found: np.ndarray, n_words: int) -> np.ndarray:
        at = place[found]
        return np.append(rates(np.bincount(at[at >= 0], minlength=len(features)), n_words), 1.0)

    return vector


def train_classifiers(toxic: np.ndarray, rest: np.ndarray, prior: float, members: int = 3,
                      steps: int = 300, rate: float = 0.05, decay: float = 1e-5, seed: int = 7) -> np.ndarray:
    """Weights of ``members`` linear classifiers, each on half of the unlabelled rows.

    The risk is ``prior * R(toxic, +) + max(0, R(rest, -) - prior * R(toxic, -))``
    with the sigmoid loss. While the second part is negative its gradient is
    followed upwards instead.
    """
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(members):
        part = rest[rng.permutation(len(rest))[:max(1, len(rest) // 2)]]
        w = np.zeros(toxic.shape[1])
        w[-1] = -1.0
        mean, spread = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, steps + 1):
            p, u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (toxic, part))
            slope_p = prior * toxic.T @ (p * (1 - p)) / len(toxic)
            clean = part.T @ (u * (1 - u)) / len(part) - slope_p
            gradient = (clean - slope_p if u.mean() >= prior * p.mean() else -clean) + decay * w
            mean = 0.9 * mean + 0.1 * gradient
            spread = 0.99 * spread + 0.01 * gradient ** 2
            w -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        out.append(w)
    return np.array(out)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
                 text_col: str = "text", max_toxic: int = 2000, max_rest: int = 6000, max_features: int = 500,
                 min_texts: int = 3) -> ToxicityModel:
    """Learn from confirmed toxic texts and unlabelled ones.

    ``labels`` has the documents' ids and ``toxic`` (0 or 1); ``usable`` is a
    condition on the id column ``id`` that both must meet. At most
    ``max_toxic`` and ``max_rest`` texts are read, chosen by a hash of the id.
    Unlabelled texts are drawn from all documents, with their labels hidden. The share of
    toxic texts is taken from the usable labels. A feature needs ``min_texts`` toxic texts,
    fewer if under ten times as many are known. Without any toxic text the model scores
    everything 0.
    """
    usable = F.lit(True) if usable is None else usable
    marks = (labels.select(F.col(id_col).alias("id"), "toxic").filter("id IS NOT NULL AND toxic IS NOT NULL")
             .filter(usable).groupBy("id").agg(F.max("toxic").alias("toxic")))
    prior = marks.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("id", F.lit(11))
    ids = docs.select(F.col(id_col).alias("id")).filter("id IS NOT NULL").filter(usable)
    toxic = marks.filter("toxic = 1").orderBy(order, "id").limit(max_toxic)
    # A sample of all texts: the risk estimate corrects for the toxic ones among them.
    rest = ids.distinct().orderBy(order, "id").limit(max_rest).withColumn("toxic", F.lit(0))
    # The chosen ids are bounded by the two limits; they go to every scan task.
    chosen = F.broadcast(toxic.unionByName(rest))
    sample = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
                    .select("text", "toxic"), "toxicity-sample")
    found = (sample.mapInArrow(_summed, "feature long, texts double, toxic double, rest double, square double")
             .groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("texts", "toxic", "rest", "square"))))
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    nothing = ToxicityModel(np.empty(0, np.int64), np.array([[-30.0]]))
    if not size.get(1) or not size.get(0):
        return nothing
    gain = (F.col("toxic") / size[1] - F.col("rest") / size[0]) / F.sqrt(F.col("square") / size[0] + 0.002)
    best = (found.filter(F.col("texts") >= min(min_texts, 1 + size[1] // 10)).select("feature", gain.alias("gain")).filter("gain > 0")
            .orderBy(F.desc("gain"), "feature").limit(max_features).collect())
    features = np.array([r["feature"] for r in best], np.int64)
    if not len(features):
        return nothing

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = _vectors(features)
        for batch in batches:
            x = [vector(f, n).astype(np.float32).tobytes() for _, n, f in word_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(x, pa.binary())], names=["toxic", "x"])

    # At most max_toxic + max_rest vectors of max_features numbers.
    found = sample.mapInArrow(rows, "toxic int, x binary").collect()
    matrix = {k: np.array([np.frombuffer(r["x"], np.float32) for r in found if r["toxic"] == k], float) for k in (0, 1)}
    return ToxicityModel(features, train_classifiers(matrix[1], matrix[0], min(0.9, max(0.001, prior))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 of each whole text; higher is likelier toxic.

    Null and empty texts are scored as texts without words. A column named
    ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    name = text_col

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = _vectors(model.features)
        for batch in batches:
            z = np.array([model.weights @ vector(f, n) for _, n, f in word_features(batch.column(name))])
            score = (1 / (1 + np.exp(-np.clip(z, -30, 30)))).mean(axis=1) if len(z) else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())],
                                             names=[*batch.schema.names, score_col])

    return docs.mapInArrow(scored, with_fields(docs, **{score_col: "double"}))
