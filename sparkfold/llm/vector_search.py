"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are normalised, rotated at random and put into lists around centroids.
A query probes its nearest lists; how many is measured on a few queries. Within a
list distances grow block of columns by block of columns; after each block a
hypothesis test asks whether a candidate can still beat the query's current best,
and abandons it if not. Survivors are scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored

# Rows of a list, and queries that probe it, that are compared at a time; longer lists are split.
BLOCK_ROWS = 4096
# Pairs of a query and a row whose distances are held in memory at a time.
PAIRS = 1 << 17


@dataclass(frozen=True)
class VectorIndex:
    """A rotation and the centroids of the lists, in rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` without null, zero or non-finite vectors or components."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return (rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)))


def scaled(x: np.ndarray) -> np.ndarray:
    """Rows divided by a power of two near their largest component, so that no square overflows; cosines stay the same."""
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])


def unit(x: np.ndarray) -> np.ndarray:
    x = scaled(x)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def fit_index(vectors: DataFrame, dimensions: int, max_rows: int = 20_000, lists: int = 64,
              rounds: int = 12, seed: int = 3) -> VectorIndex:
    """Fit on at most ``max_rows`` vectors, chosen by a hash of the id, with spherical k-means."""
    sample = vectors.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_rows).select("vector").collect()
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    x = np.unique(unit(np.array([r["vector"] for r in sample])), axis=0) @ rotation
    centroids = x[rng.permutation(len(x))[:lists]]
    for _ in range(rounds):
        near = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, x)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centroids = np.where(size > 0, sums / np.maximum(size, 1e-300), centroids)
    return VectorIndex(rotation, centroids)


def lists_to_probe(vectors: DataFrame, asked: DataFrame, index: VectorIndex, k: int, recall: float,
                   max_queries: int = 256, seed: int = 3) -> int:
    """How many lists hold the share ``recall`` of the true neighbours.

    At most ``max_queries`` queries, chosen by a hash of the id, are compared with
    every vector. Each task keeps the ``k`` best rows of each query.
    """
    sample = asked.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_queries).collect()
    if not sample:
        return 1
    names = np.array([r["id"] for r in sample])
    queries = unit(np.array([r["vector"] for r in sample])) @ index.rotation

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, place = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int32)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unit(np.array(batch.column("vector").to_pylist())) @ index.rotation
            near = np.where(names[:, None] == batch.column("id").to_numpy(), -np.inf, queries @ x.T)
            score = np.concatenate([score, near], axis=1)
            lists = (x @ index.centroids.T).argmax(axis=1).astype(np.int32)
            place = np.concatenate([place, np.broadcast_to(lists, near.shape)], axis=1)
            top = np.argsort(-score, axis=1, kind="stable")[:, :k]
            score, place = np.take_along_axis(score, top, 1), np.take_along_axis(place, top, 1)
        query, at = np.nonzero(score > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(score[query, at]), pa.array(place[query, at])],
                                         names=["query", "score", "list"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "list"))
    true = (vectors.mapInArrow(best, "query int, score double, list int").withColumn("rank", rank)
            .filter(F.col("rank") <= k).select("query", "list").collect())
    if not true:
        return 1
    position = np.argsort(np.argsort(-(queries @ index.centroids.T), axis=1, kind="stable"), axis=1)
    needed = np.sort([position[r["query"], r["list"]] for r in true])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def scan_block(queries: np.ndarray, rows: np.ndarray, lead: np.ndarray, bound: np.ndarray, k: int, columns: int = 16,
               significance: float = 1.5) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row that may be among the query's ``k`` nearest, by position.

    All vectors are rotated and of length 1. ``bound`` is the squared distance that
    each query must beat; the rows at ``lead`` are measured in full and may lower it.
    The squared distance over ``d`` of ``D`` rotated columns is about ``d / D`` of the
    whole. A candidate goes when it exceeds that share of the bound by more than
    ``significance / sqrt(d)``, relatively.
    """
    total = rows.shape[1]
    if len(lead) >= k:
        full = squared_distances(queries, rows[lead])
        bound = np.minimum(bound, np.partition(full, k - 1, axis=1)[:, k - 1])

    def limit(end: int) -> np.ndarray:
        slack = (1 + significance / np.sqrt(end)) ** 2 if end < total else 1 + 1e-9
        return bound * end / total * slack + 1e-12

    end = min(total, columns)
    partial = squared_distances(queries[:, :end], rows[:, :end])
    query, row = np.nonzero(partial <= limit(end)[:, None])
    partial = partial[query, row]
    while end < total:
        at, end = end, min(total, end + columns)
        partial = partial + ((rows[row, at:end] - queries[query, at:end]) ** 2).sum(axis=1)
        keep = partial <= limit(end)[query]
        query, row, partial = query[keep], row[keep], partial[keep]
    return query, row


def best_of_block(ids: np.ndarray, x: np.ndarray, names: np.ndarray, q: np.ndarray, least: np.ndarray,
                  index: VectorIndex, centre: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best ids among the rows of one block: query, id and cosine.

    ``least`` is the cosine that the query has reached ``k`` times elsewhere, or -1.
    """
    x, q = scaled(x), scaled(q)
    turned, asking = unit(x) @ index.rotation, unit(q) @ index.rotation
    size, length = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
    once = np.unique(ids, return_index=True)[1]  # an id that repeats must not set the bound alone
    lead = once[np.argsort(((turned[once] - centre) ** 2).sum(axis=1), kind="stable")[:4 * (k + 1)]]
    found = []
    step = max(1, PAIRS // len(x))
    for start in range(0, len(q), step):
        some = slice(start, start + step)
        query, row = scan_block(asking[some], turned, lead, 2 - 2 * least[some], k + 1)
        query = query + start
        other = ids[row] != names[query]
        query, row = query[other], row[other]
        score = (x[row] * q[query]).sum(axis=1) / (size[row] * length[query])
        order = np.lexsort((-score, ids[row], query))
        query, name, score = query[order], ids[row][order], score[order]
        first = np.ones(len(query), bool)
        first[1:] = (query[1:] != query[:-1]) | (name[1:] != name[:-1])
        query, name, score = query[first], name[first], score[first]
        order = np.lexsort((name, -score, query))
        query, name, score = query[order], name[order], score[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((names[query[kept]], name[kept], score[kept]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 5, max_lists: int = 1024, recall: float = 0.95,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest rows by cosine, without the row of its own id.

    There are as many lists as the square root of the row count, up to
    ``max_lists``. A query probes as many of them as hold the share ``recall`` of the
    true neighbours of a few hundred queries: few where vectors form clusters, many
    where they are spread evenly. The first tenth of the probes sets the bound that
    candidates of the others must beat.

    Returns ``query_id, rank, id, score``: rank 1 is the nearest, equal cosines go
    by id, and the score is the cosine of the original vectors in double
    precision. Vectors that are null, zero, of another length than most, or with
    null or non-finite components take no part. A query that finds fewer than ``k``
    rows in the lists it probes scans all lists.
    """
    spark = rows.sparkSession
    vectors = usable_vectors(rows, id_col, vector_col)
    widths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").collect()
    if not widths:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    width = widths[0]["n"]
    vectors = vectors.filter(F.size("vector") == width)
    asked = usable_vectors(queries, id_col, vector_col).filter(F.size("vector") == width)
    lists = max(1, min(max_lists, round(widths[0]["count"] ** 0.5)))
    index = fit_index(vectors, width, lists=lists)
    probes = lists_to_probe(vectors, asked, index, k, recall)

    def assign(start: int, end: int):
        """Copies of each row for its nearest lists from number ``start`` to before ``end``."""
        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                near = unit(np.array(batch.column("vector").to_pylist())) @ index.rotation @ index.centroids.T
                best = np.argsort(-near, axis=1, kind="stable")[:, start:end]
                at = pa.array(np.repeat(np.arange(len(near)), best.shape[1]))
                yield pa.RecordBatch.from_arrays([*(c.take(at) for c in batch.columns), pa.array(best.ravel().astype(np.int32))],
                                                 names=[*batch.schema.names, "list"])
        return assigned

    def blocks(placed: DataFrame, name: str) -> DataFrame:
        """The number of blocks that each list is cut into."""
        return placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty(0)] * 3
        if left.num_rows and right.num_rows:
            found = best_of_block(left.column("id").to_numpy(), np.array(left.column("vector").to_pylist()),
                                  right.column("id").to_numpy(), np.array(right.column("vector").to_pylist()),
                                  right.column("least").to_numpy(), index, index.centroids[left.column("list")[0].as_py()], k)
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        names=["query_id", "id", "score"])

    placed = vectors.mapInArrow(assign(0, 1), "id long, vector array<double>, list int")
    parts = blocks(placed, "parts")

    def scan(some: DataFrame, start: int, end: int) -> DataFrame:
        """Compare every block of a list with every block of the queries that probe it."""
        probing = some.mapInArrow(assign(start, end), "id long, vector array<double>, least double, list int")
        both = F.broadcast(parts.join(blocks(probing, "crowds"), "list"))  # one row a list
        part, crowd = F.pmod(F.xxhash64("id"), F.col("parts")), F.pmod(F.xxhash64("id"), F.col("crowds"))
        left = placed.join(both, "list").select(
            "id", "vector", "list", part.cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)).alias("crowd"))
        right = probing.join(both, "list").select(
            "id", "vector", "least", "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), crowd.cast("int").alias("crowd"))
        keys = ["list", "part", "crowd"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")

    few = -(-probes // 10)
    unbounded = asked.withColumn("least", F.lit(-1.0))
    near = stored(ranked(scan(unbounded, 0, few)), "neighbours")
    if few < probes:
        reached = near.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
        bounded = asked.join(reached, "id", "left").select("id", "vector", F.coalesce("least", F.lit(-1.0)).alias("least"))
        near = stored(ranked(near.select("query_id", "id", "score").unionByName(scan(bounded, few, probes))), "neighbours")
    full = near.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = unbounded.join(full, "id", "left_anti")
    return near.join(full, near["query_id"] == full["id"], "left_semi").unionByName(ranked(scan(short, 0, lists)))
