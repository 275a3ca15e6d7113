"""Document operators against plain versions, on small made-up texts with odd rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkfold.llm import bpe_words, language_id, license_scan, line_dedup, near_duplicates, packing, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string"
ODD = ["", None, " \n\t ", "one", "Été à la plage’s end", "a " * 3000, "x" * 5000, "<|endoftext|>", "it's  don't\r\n1234 　 end", "日本語 テキスト"]


def sentences(seed, n, words=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(800)]
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Fresh texts, exact and near copies, and odd rows, with a column whose name clashes with a result."""
    rng = random.Random(1)
    texts = sentences(2, 40)
    for text in texts[:12]:
        words = text.split(" ")
        words[rng.randrange(60)] = "changed"
        texts += [text, " ".join(words)]
    texts += ODD + ODD[:3]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "web", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        w = WORD.findall(lowered(r.text))
        sets[r.doc_id] = {tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set()
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert found == {k: (len(s), root[k], root[k] == k) for k, s in sets.items()}


def test_large_group_of_near_copies_is_one_group(spark):
    base = sentences(3, 1, 200)[0].split(" ")
    rows = [(i, " ".join(base[:i % 190] + ["w%d" % i] + base[i % 190 + 1:])) for i in range(300)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert found.filter("component_id != 0").isEmpty()


def test_repeated_lines_equal_all_pairs(spark):
    lines = sentences(4, 12, 30)
    rng = random.Random(5)
    near = [" ".join(x.split(" ")[:-1] + ["other"]) for x in lines[:6]]
    rows = [(i, "\n".join(rng.choices(lines + near + ["short line", ""], k=5))) for i in range(40)] + [(90, None), (91, "")]
    seen, want = [], {}
    for doc, text in sorted(rows):
        left = []
        for line in (text or "").split("\n"):
            words = set(WORD.findall(lowered(line)))
            match = len(WORD.findall(line)) >= 5 and any(10 * len(words & s) >= 9 * len(words | s) for s in seen)
            left += [] if match else [line]
            if len(WORD.findall(line)) >= 5:
                seen.append(words)
        want[doc] = None if text is None else "\n".join(left)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_lines_go_without_a_shuffle_of_texts(spark):
    shared = sentences(21, 20, 30)
    rows = [(i, f"{own}\n{shared[i % 20]}") for i, own in enumerate(sentences(22, 400, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).cache()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if no list of lines were small
    try:
        found = line_dedup.remove_repeated_lines(docs)
        assert {r.doc_id: r.text for r in found.collect()} == {i: t if i < 20 else t.split("\n")[0] for i, t in rows}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved, nodes = 0, [found._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec" and "text#" in node.output().toString():
            moved += node.metrics().apply("shuffleRecordsWritten").value()
        inner = "executedPlan" if kind == "AdaptiveSparkPlanExec" else "plan" if kind.endswith("QueryStageExec") else None
        children = node.children()
        nodes += [getattr(node, inner)()] if inner else [children.apply(i) for i in range(children.size())]
    assert moved < 40


def test_lines_that_a_full_filter_names_by_mistake_stay(spark, monkeypatch):
    lines = sentences(23, 30, 30)
    rows = [(i, "\n".join([lines[i], lines[i // 2], "short"])) for i in range(30)] + [(7, lines[7]), (None, lines[0]), (40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).cache()
    want = sorted(map(str, line_dedup.remove_repeated_lines(docs).collect()))
    monkeypatch.setattr(line_dedup, "line_filter", lambda lines: np.full(4096, 255, np.uint8))
    assert sorted(map(str, line_dedup.remove_repeated_lines(docs).collect())) == want


def test_copy_beyond_many_lines_with_the_same_rare_word_goes(spark):
    rng = random.Random(14)
    common = ["w%d" % i for i in range(200)]
    _, _, hashes, _ = next(line_dedup.line_words(pa.array([" ".join(common)])))
    waiting, swaps = {}, []
    for word, low in zip(common, (hashes & np.uint64(63)).tolist(), strict=True):
        if low in waiting:
            swaps.append((waiting.pop(low), word))  # exchanging these leaves the parity of a line as it is
        else:
            waiting[low] = word
    line = [a for a, _ in swaps[:17]]
    swapped = lambda *at: [swaps[k][1] if k in at else w for k, w in enumerate(line)]
    rare = ["r1", "r2", "r3"]
    # Lines that look like a match under each rare word, over a thousand others with these words, then the original.
    alike = [rare + swapped(k, k + 1) for k in (0, 2, 4, 6)] + [["r3", *swapped(k)] for k in (8, 9, 10, 11)]
    others = [rare + rng.sample(common, 37) * 8 for _ in range(1100)]
    rows = [(i, " ".join(words)) for i, words in enumerate([*alike, *others, rare + line])]
    copy = spark.createDataFrame([(5000, rows[-1][1])], "doc_id long, text string")  # in a scan task of its own
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").union(copy))
    assert {(r.doc, r.line) for r in found.collect()} == {(5000, 0)}


def test_documents_with_lines_of_their_own_stay(spark):
    shared = "\n".join(sentences(15, 30, 40))
    rows = [(1, shared), (2, shared + "\nthis line stands nowhere else"), (3, shared + "\nThe end\nof it all now"), (4, "short")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {1: (shared, len(shared)), 2: ("this line stands nowhere else", 29), 4: ("short", 5)}


def test_rows_loaded_twice_are_kept_once(spark):
    a, b, c = sentences(16, 3)
    docs = spark.createDataFrame([(1, a), (1, a), (1, b), (2, c), (None, "x"), (None, "x")], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert collections.Counter(map(tuple, left)) == {(1, a): 1, (1, b): 1, (2, c): 1, (None, "x"): 2}


def test_ids_and_text_equal_the_tokenizer_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = bpe_words.decode_texts(bpe_words.encode_texts(docs.select("doc_id", "text", F.col("text").alias("given")), path), path).collect()
    for r in rows:
        ids = library.encode(r.given or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == (r.given or "")


def test_packing_holds_every_id_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = bpe_words.WordEncoder(path)
    rows = packing.pack_documents(docs, path, end_id=2, capacity=256, window=4096).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        want = encoder.library.encode(r.text or "", add_special_tokens=False).ids + [2]
        joined = []
        for start, ids in sorted(pieces[r.doc_id]):
            assert start == len(joined)
            joined += ids
        assert joined == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0  # full, or a power of two


def test_statistics_equal_plain_counts(docs):
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for r in docs.collect():
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        x = found[r.doc_id]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))
        assert x.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (x.base_failed and x.kept)


def test_outliers_go_and_ordinary_texts_stay(spark):
    good = [(i, t) for i, t in enumerate(sentences(6, 400))]
    bad = [(1000 + i, " | ".join(t.split(" ")[::2]) + " ### $$$") for i, t in enumerate(sentences(7, 10))]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string").withColumn("lang", F.lit("en")).withColumn("source", F.lit("a"))
    assert {r.doc_id for r in quality.judge_quality(docs).filter("NOT kept").collect()} == {i for i, _ in bad}


def test_small_groups_are_judged_by_their_own_language(spark):
    # Two rare languages have longer words than the common ones.
    rows = [(i, t, "a%d" % (i % 4), "web") for i, t in enumerate(sentences(11, 400, 200))]
    rows += [(1000 + i, t.replace(" ", "longer "), "bb" if i < 12 else "cc", "web") for i, t in enumerate(sentences(12, 15, 200))]
    rows += [(2000 + i, " | ".join(t.split(" ")) + " ### $$$", "bb", "web") for i, t in enumerate(sentences(13, 3, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.judge_quality(docs).filter("NOT kept").collect()} == {2000, 2001, 2002}


def test_licenses(spark):
    texts = {1: "x\nReleased under the MIT-License.", 2: "Apache, license; GENERAL public License apache license", 3: None, 4: "mit licenses",
             5: "Redistribution and use in source and binary forms, with or without modification, are permitted provided that these conditions are met"}
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].labels) == (6, 1, 4, "mit,mit-release")
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].base_labels) == (3, 0, 5, "apache,gpl")
    assert (found[3].n_words, found[3].first_word, found[3].labels, found[3].score) == (0, None, "", 0.0)
    assert found[4].base_labels == "" and found[5].labels == "bsd-notice"


def test_wrapped_notices_are_found(spark):
    mit = """ * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    apart = bsd.replace("\n", "\n" + "unrelated " * 40 + "\n")
    docs = spark.createDataFrame(list(enumerate([mit, "Some code\n\n" + bsd, apart])), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()} == {0: "mit-notice", 1: "bsd-notice", 2: ""}


def test_creative_commons_names_are_told_apart(spark):
    texts = {"Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0", "Text: CC-BY": "cc-by", "send it cc by mail": "", "CC0 1.0 Universal": "cc0-1.0",
             "This work is licensed under the Creative Commons Attribution 4.0 International License": "cc-by-4.0",
             "This work is licensed under a Creative Commons\nAttribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa-4.0",
             "see https://creativecommons.org/licenses/by-nd/3.0/": "cc-by-nd-3.0"}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in license_scan.scan_licenses(docs).collect()}
    assert found == {i: (label, float(label != "")) for i, label in enumerate(texts.values())}


def test_toxicity_is_learned_from_positives(spark):
    # Made-up insults mark the toxic texts.
    texts = sentences(8, 500)
    rows = [(i, t + " you wretched blockhead" * 2 if i % 5 == 0 else t) for i, t in enumerate(texts)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 250) if i % 2 == 0], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).filter("doc_id >= 250").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 5 == 0 and r.doc_id < 900) for r in scored) >= 0.97 * len(scored)


def test_languages_are_told_apart(spark):
    a, b = sentences(9, 80), [t.translate(str.maketrans("abcdefgh", "stuvwxyz")) for t in sentences(10, 80)]
    rows = [(i, t, "aa" if i < 80 else "bb") for i, t in enumerate(a + b)] + [(900, None, None), (901, "123 !", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, usable=F.col("id") % 4 != 2)
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, model).collect()}
    assert found[900] == found[901] == "und"
    assert all(found[i] == lang for i, _, lang in rows[:160] if i % 4 == 2)


def test_ids_repeated_in_two_languages_keep_their_own_texts(spark):
    a, b = sentences(11, 60), [t.translate(str.maketrans("abcdefgh", "stuvwxyz")) for t in sentences(12, 60)]
    rows = [(i, t, lang) for texts, lang in ((a, "aa"), (b, "bb")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    assert len(found) == 125 and all(r.lang == r.lang_pred for r in found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (near_duplicates.near_duplicates(docs), line_dedup.remove_repeated_lines(docs), quality.judge_quality(docs),
                   license_scan.scan_licenses(docs), packing.pack_documents(docs, path, 2), toxicity.score_toxicity(docs, model),
                   language_id.identify_languages(docs, language_id.fit_languages(docs)), bpe_words.encode_texts(docs, path)):
        assert result.count() == 0


def test_toxicity_learns_from_full_or_few_labels(spark):
    rng = random.Random(8)
    # Made-up texts: the toxic ones hold words of their own.
    words = ["river", "stone", "green", "walk", "letter", "bread", "window", "small"]
    texts = [" ".join(rng.choices(words + (["zork", "blag"] if i % 10 == 0 else []), k=40)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    full = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(300)], "doc_id long, toxic int")
    for labels in (full, full.filter("doc_id < 20")):
        score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
        toxic, clean = ([v for k, v in score.items() if (k % 10 == 0) == t] for t in (True, False))
        assert min(toxic) > max(clean) and max(toxic) > 0.1


def test_results_replace_older_columns(docs):
    clashing = docs.withColumn("n_words", F.lit("old")).withColumn("_doc", F.lit(1)).withColumn("kept", F.lit("old"))
    assert dict(quality.judge_quality(clashing).dtypes)["kept"] == "boolean"
    assert quality.judge_quality(clashing).count() == license_scan.scan_licenses(clashing).count() == docs.count()
    assert line_dedup.remove_repeated_lines(clashing).count() == docs.count()


def test_long_words_with_equal_letter_counts_get_their_own_ids(spark):
    from tokenizers import Tokenizer
    word = "a"
    while len(word) < 4096:
        word += word.translate(str.maketrans("ab", "ba"))
    rows = spark.createDataFrame([(0, word), (1, word.translate(str.maketrans("ab", "ba")))], "doc_id long, text string").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in rows.collect()}
    for r in bpe_words.encode_texts(rows, path).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids
