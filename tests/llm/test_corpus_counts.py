"""Counts over whole corpora against plain versions: source vocabularies, phrases and tokens."""

import os
import random
import tracemalloc

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from sparkfold.llm import collocations, source_divergence, span_counts, token_counts

# Made-up texts with odd rows: nothing, white space only, one word, long words, and marks between words.
ODD = ["", None, " \n\t ", "one", "Été à la plage’s end", "a " * 3000, "x" * 5000, "<|endoftext|>", "it's  don't\r\n1234 　 end", "日本語。テキスト,テキスト"]
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, value long"


def rows(seed=1, n=150):
    rng = random.Random(seed)
    words = ["New", "York", "city", "of", "the", "los", "angeles", "Ünder", "x1y", "sea", "de", "und"]
    weights = [9, 9, 3, 5, 9, 2, 2, 1, 1, 3, 2, 2]
    out = []
    for i in range(n):
        parts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 9))) for _ in range(12)]
        text = "".join(p + rng.choice([". ", ", ", "\n", "  ", "\t", "; "]) for p in parts)
        out.append((i, text, rng.choice(["en", "en", "de", None, "und"]), rng.choice(["web", "web", "news", None, "wiki"]), "old", i))
    out += [(n + i, text, None if i % 2 else "en", None if i % 3 else "odd", "old", i) for i, text in enumerate(ODD)]
    return [*out, *out[:20], (900, "Nothing here twice", "fr", "a", None, 1), (901, None, "fr", "b", None, 1)]


def duckdb_answer(docs, sql, tmp_path):
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents/*.parquet'")
    return sorted(con.execute(sql).fetchall())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("job,sql", [(source_divergence.source_divergence, source_divergence.SOURCE_DIVERGENCE_SQL),
                                     (collocations.collocations, collocations.COLLOCATIONS_SQL)])
def test_equals_counting_everything(docs, tmp_path, job, sql):
    found = sorted(map(tuple, job(docs).collect()))
    assert found and found == duckdb_answer(docs, sql, tmp_path)
    assert job(docs.filter("doc_id < 0")).count() == 0


def test_full_tables_leave_as_sorted_runs(monkeypatch):
    monkeypatch.setattr(span_counts, "MAX_STRINGS", 5)
    texts = [r for r in rows() if r[1]]
    batch = pa.RecordBatch.from_pydict({"lang": [r[2] or "" for r in texts], "source": [r[3] or "" for r in texts], "text": [r[1] for r in texts]})
    runs = [b.to_pandas() for b in source_divergence.index_runs(iter([batch.slice(i, 10) for i in range(0, len(texts), 10)]))]
    assert len(runs) > 10
    assert all(list(r["term"]) == sorted(r["term"], key=str.encode) for r in runs)


def test_summaries_keep_every_frequent_mark():
    rng = np.random.default_rng(3)
    marks = np.concatenate([np.repeat(np.arange(50), 40), rng.integers(100, 60_000, 100_000)]).astype(np.uint32)
    rng.shuffle(marks)
    summary = collocations.Summary(len(marks) // 30 + 1)
    for part in np.array_split(marks, 40):
        summary.merge(*np.unique(part, return_counts=True))
        summary.shrink()
        assert len(summary.marks) <= summary.capacity
    assert 0 < summary.lost < 30
    exact, n = np.unique(marks, return_counts=True)
    assert set(exact[n >= 30]) <= set(summary.frequent(30)) and len(summary.frequent(30)) < len(exact) / 2


def test_phrases_are_counted_in_little_memory():
    rng = np.random.default_rng(4)
    # Made-up text of 1.2 million words of five letters, so that most phrases occur once.
    letters = rng.integers(97, 123, (1_200_000, 6)).astype(np.uint8)
    letters[:, 5] = 32
    texts = [part.tobytes().decode() for part in np.array_split(letters, 300)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    total, mass, largest = 0, 0, 0
    tracemalloc.start()
    for made in collocations._local_summaries(4)(iter([batch])):
        largest = max(largest, made.nbytes)
        for marks, counts, some in zip(made["marks"], made["counts"], made["mass"], strict=True):
            if marks.is_valid:
                found, n = collocations.unpacked_counts(marks, counts)
                assert len(np.unique(found)) == len(n)
                total += int(n.sum())
            mass += some.as_py()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == mass == sum(4 * len(t.split()) - 6 for t in texts)
    assert peak < 120e6 and largest < 8e6


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)

        def count(text):
            return len(model.encode(text))
    else:
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path)
        library.no_truncation()

        def count(text):
            return len(library.encode(text, add_special_tokens=False).ids)
    texts = {r[0]: r[1] or "" for r in rows()}
    for r in token_counts.count_tokens(docs, path).collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), count(text))


def test_pieces_have_as_many_tokens_as_the_whole():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    for _ in range(30):
        text = "".join(rng.choices(["a", "b", " ", "  ", ",", ".", "'s", "日", "é", "\n", "1", "_", "<|endoftext|>", "|", "　", "½", "İ"], k=2000))
        pieces = list(token_counts.safe_pieces(text, 40))
        assert len(pieces) > 5 and "".join(pieces) == text
        assert sum(len(library.encode(p, add_special_tokens=False)) for p in pieces) == len(library.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_each_distinct_piece_is_encoded_once(monkeypatch, name):
    counter = token_counts.PieceCounts(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library, encoded = counter.count, []

    def count(pieces):
        encoded.extend(pieces)
        return library(pieces)
    monkeypatch.setattr(counter, "count", count)
    rng = random.Random(3)
    # Made-up texts: words and marks in an order that never repeats, then awkward characters in any order.
    plain = [" ".join(rng.choices(["sea", "Été", "x1", "море,", "end."], k=400)) for _ in range(50)]
    awkward = ["".join(rng.choices(["a", "é", "日", " ", "  ", ",", "'s", "\n", "\r\n", "1", "_", "|", "|>", "<|endoftext|>", "　", "İ", "😀"], k=30)) for _ in range(500)]
    for texts, most in ((plain, 40), (plain, 0), (["", *awkward, ""], len(awkward) * 30)):
        encoded.clear()
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
        assert counter.count_block(data, offsets).tolist() == library(texts)
        assert len(encoded) <= most and len(encoded) == len(set(encoded))
