"""How differently the sources of a language use its words.

Tasks index their texts in one pass: postings gather in memory, and each time it
fills they leave as a run sorted by term. The runs of a term's shard are merged by
Spark's sort into frequencies per source. Two sources are then compared over the whole
vocabulary without visiting it once per pair: a sum over terms that neither holds
comes first, and a stream over the frequencies adds what each held term changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.llm.span_counts import SpanCounts
from sparkfold.llm.storage import stored
from sparkfold.llm.text_arrays import byte_values, mix, span_hashes, text_blocks, word_spans

# A term is a run of ASCII letters and characters beyond ASCII, without case of A-Z.
_LETTERS = byte_values(bytes([*range(65), *range(91, 97), *range(123, 128)]), lower=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
RUN_SCHEMA = "lang string, source string, term string, docs long, n long"
# Shares are whole numbers of this part of one, so that sums are exact in any order.
SCALE = 1_000_000_000


def index_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each term per language and source, as term-sorted runs."""
    index, groups = SpanCounts(2), {}

    def run() -> Iterator[pa.RecordBatch]:
        langs, sources = (pa.array(c, pa.string()) for c in zip(*groups, strict=True)) if groups else (None, None)
        for _, group, terms, sums in index.take():
            order = pc.sort_indices(terms)
            group, sums = pa.array(group[order]), sums[order]
            for lo in range(0, len(order), 50_000):
                part = slice(lo, lo + 50_000)
                some = group.slice(lo, 50_000)
                yield pa.RecordBatch.from_arrays([langs.take(some), sources.take(some), terms.take(order.slice(lo, 50_000)),
                                                  pa.array(sums[part, 0]), pa.array(sums[part, 1])], names=["lang", "source", "term", "docs", "n"])

    for batch in batches:
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        group = np.array([groups.setdefault(p, len(groups)) for p in pairs], np.int64)
        for lo, hi, data, offsets in text_blocks(batch.column("text")):
            starts, ends = word_spans(data, offsets, _LETTERS)
            if not len(starts):
                continue
            row = np.searchsorted(offsets, starts, side="right") - 1
            owner = group[lo:hi]
            keys = mix(span_hashes(data, starts, ends, _LETTERS) + mix(owner.astype(np.uint64))[row])
            order = np.argsort(keys, kind="stable")
            keys, row = keys[order], row[order]
            fresh = np.append(True, keys[1:] != keys[:-1])
            first = np.flatnonzero(fresh)
            fresh[1:] |= row[1:] != row[:-1]
            sums = np.stack([np.add.reduceat(fresh.astype(np.int64), first), np.diff(np.append(first, len(keys)))], axis=1)
            at = order[first]
            index.add(keys[first], sums, owner[row[first]], _LOWER[data], starts[at], ends[at])
            if index.full:
                yield from run()
    yield from run()


def _share(n: Column | str) -> Column:
    """The smoothed share of a term with ``n`` occurrences in a group of ``total`` over ``vocabulary`` terms."""
    return F.expr(f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * ({n} + 2) div (total + 2 * vocabulary)")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms held by both sources of a pair add to the sums over single sources."""
    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // (p + q)

    for batch in batches:
        lists = batch.column("sources")
        held = lists.flatten()
        names = held.field("source").dictionary_encode()
        code, p, rest = names.indices.to_numpy(), held.field("p").to_numpy(), held.field("rest").to_numpy()
        langs = batch.column("lang").dictionary_encode()
        size = pc.list_value_length(lists).to_numpy()
        term = np.repeat(np.arange(len(size)), size)
        lang, width = np.repeat(langs.indices.to_numpy().astype(np.int64), size), len(names.dictionary)
        keys, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        for lag in range(1, int(size.max(initial=0))):
            i = np.flatnonzero(term[lag:] == term[:-lag])
            j = i + lag
            value = distance(p[i], p[j]) - distance(p[i], rest[j]) - distance(rest[i], p[j]) + distance(rest[i], rest[j])
            key = (lang[i] * width + code[i]) * width + code[j]
            keys, inverse = np.unique(np.concatenate([keys, key]), return_inverse=True)
            value, sums = np.concatenate([sums, value]), np.zeros(len(keys), np.int64)
            np.add.at(sums, inverse, value)
        pair = keys % (width * width)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(keys // (width * width))), names.dictionary.take(pa.array(pair // width)),
             names.dictionary.take(pa.array(pair % width)), pa.array(sums)], names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 10, k: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    The vocabulary of a language is its terms in at least ``min_docs`` of its
    documents. Returns ``lang, source, part, item, value, rank``. In part ``pair`` the
    item is another source of the language and the value their distance over the
    vocabulary; in part ``term`` it is one of the ``k`` terms that the source uses more
    than its language, by the largest difference. Null texts, languages and sources are
    empty ones. A source without any term counts, and a language without vocabulary has
    distances of 0. Other columns are ignored.
    """
    rows = docs.select(*(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    runs = rows.mapInArrow(index_runs, RUN_SCHEMA)
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    frequencies = shards.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    kept = frequencies.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"),
                                                   F.collect_list(F.struct("source", "n")).alias("held")).filter(F.col("docs") >= min_docs)
    kept = stored(kept.select("lang", "term", "n_lang", F.inline("held")), "term-frequencies")

    languages = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("vocabulary"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
              .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "lang_total", "vocabulary"))))
    # ``rest`` is the share of each term that the source does not hold.
    groups = stored(groups.withColumn("rest", F.when(F.col("vocabulary") > 0, _share("0"))), "source-totals")
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", _share("n"))

    return _ranked(_pairs(groups, shares), None).unionByName(_ranked(_own_terms(shares), k))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("item_rest"))
    pairs = groups.join(other, "lang").filter("source != item")
    none = pairs.select("lang", "source", "item", F.expr(f"coalesce(vocabulary * ({_distance('rest', 'item_rest')}), 0)").alias("value"))
    # Terms that a source holds, against the other's share of terms that it lacks.
    one = (shares.groupBy("lang", "source", "rest", "p").count().join(other, "lang").filter("source != item")
           .groupBy("lang", "source", "item").agg(F.sum(F.expr(f"count * ({_distance('p', 'item_rest')} - {_distance('rest', 'item_rest')})")).alias("value")))
    both = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "rest")).alias("sources")).select("lang", "sources")
            .mapInArrow(pair_corrections, "lang string, source string, item string, value long"))

    def turned(df: DataFrame) -> DataFrame:
        return df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    parts = none.unionByName(one).unionByName(turned(one)).unionByName(both).unionByName(turned(both))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))


def _own_terms(shares: DataFrame) -> DataFrame:
    usual = F.expr(f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * (n_lang + 2) div (lang_total + 2 * vocabulary)")
    return (shares.withColumn("q", usual).filter("p > q")
            .select("lang", "source", F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"), F.lit("term").alias("part")))


def _ranked(items: DataFrame, k: int | None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = items.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))
    return ranked if k is None else ranked.filter(F.col("rank") <= k)


# Reference SQL (DuckDB): every source is compared with every other one over each term.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), w AS (SELECT doc, lang, source, unnest(terms) AS term FROM d),
k AS (SELECT lang, term, count(*) AS n_lang FROM w GROUP BY lang, term HAVING count(DISTINCT doc) >= 10),
v AS (SELECT lang, count(*) AS v, sum(n_lang) AS n_all FROM k GROUP BY lang),
c AS (SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN k USING (lang, term) GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
t AS (SELECT lang, source, sum(n) AS total FROM c GROUP BY ALL),
p AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 2)) // (coalesce(t.total, 0) + 2 * v.v) AS p,
         1 + (1000000000::HUGEINT * (k.n_lang + 2)) // (v.n_all + 2 * v.v) AS q
  FROM g JOIN k USING (lang) JOIN v USING (lang) LEFT JOIN c USING (lang, source, term) LEFT JOIN t USING (lang, source)
), pairs AS (
  SELECT g.lang, g.source, o.source AS item, coalesce(s.value, 0) AS value
  FROM g JOIN g o ON g.lang = o.lang AND g.source <> o.source
  LEFT JOIN (SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
             FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL) s
  ON s.lang = g.lang AND s.source = g.source AND s.item = o.source
), own AS (SELECT lang, source, term AS item, ((p - q) * (p - q)) // (p + q) AS value FROM p WHERE n > 0 AND p > q)
SELECT lang, source, 'pair' AS part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INTEGER AS rank FROM pairs
UNION ALL
SELECT lang, source, 'term', item, value::BIGINT, rank::INTEGER
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank FROM own) WHERE rank <= 10
"""
