"""Jobs compared with plain-Python implementations of their rules."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sparkfold.plans import graph, logs, messages, text


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


A = re.ASCII


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_lenient_log_parse(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = {}
    for r in table(folder, "access_log"):
        v = r["value"]
        host = re.search(r"^(\S+\.[\S+\.]+\S+)\s", v, A)
        tm = re.search(r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]", v, A)
        req = re.search(r'"(\S+)\s(\S+)\s*(\S*)"', v, A)
        st = re.search(r"\s(\d{3})\s", v, A)
        size = None
        if st:
            nxt = re.match(r"\S*", v[st.end():], A).group(0)
            size = int(nxt) if re.fullmatch(r"\d+", nxt, A) else None
        want[r["line_id"]] = (host.group(1) if host else "", tm.group(1) if tm else "",
                              req.group(1) if req else "", req.group(2) if req else "",
                              req.group(3) if req else "", int(st.group(1)) if st else None, size)
    got = {r["line_id"]: (r["host"], r["time"], r["method"], r["endpoint"], r["protocol"],
                          r["status"], r["content_size"])
           for r in logs.parse_access_log(spark, folder).collect()}
    assert got == want


def test_hashtags_and_words(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tags, posts = Counter(), Counter()
    for r in table(folder, "topic_records"):
        if r["topic"] != "chatter" or r["value"] is None:
            continue
        found = [t for t in r["value"].decode("utf-8", "replace").split(" ") if t.startswith("#")]
        tags.update(found)
        posts.update(set(found))
    got = {r["hashtag"]: (r["n"], r["n_posts"]) for r in messages.hashtag_counts(spark, folder).collect()}
    assert got == {t: (tags[t], posts[t]) for t in tags}
    raw, norm = Counter(), Counter()
    for r in table(folder, "book_lines"):
        raw.update(t for t in r["value"].split(" ") if t)
        norm.update(t.lower() for t in re.split(r"[^A-Za-z0-9_]+", r["value"]) if t)
    assert {r["word"]: r["n"] for r in text.word_count_raw(spark, folder).collect()} == dict(raw)
    assert {r["word"]: r["n"] for r in text.word_count_normalized(spark, folder).collect()} == dict(norm)


def test_adjacency_and_names(spark, data_root):
    folder = f"{data_root}/odd"
    conn = Counter()
    for r in table(folder, "hero_links"):
        toks = r["value"].split()
        if not toks or not re.fullmatch(r"[+-]?\d+", toks[0]):
            continue
        conn[int(toks[0])] += sum(1 for t in toks[1:] if re.fullmatch(r"[+-]?\d+", t))
    got = {r["id"]: r["connections"] for r in graph.hero_connection_counts(spark, folder).collect()}
    assert got == dict(conn)
    names = {}
    for r in table(folder, "hero_names"):
        m = re.match(r'([+-]?\d+)\s+"(.*)"', r["value"], re.S | A)
        if m:
            i = int(m.group(1))
            names[i] = max(names.get(i, m.group(2)), m.group(2))
    assert {r["id"]: r["name"] for r in graph.hero_name_dictionary(spark, folder).collect()} == names


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_signup_labels(spark, data_root, scratch, scale):
    folder = f"{data_root}/{scale}"
    want = Counter()
    for r in table(folder, "topic_records"):
        if r["topic"] != "signups" or r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8", "replace"))
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("name"), str):
            continue
        age = obj.get("age")
        if isinstance(age, bool):
            continue
        if isinstance(age, str) and re.fullmatch(r"[+-]?\d+", age):
            age = int(age)
        if isinstance(age, int) and 13 <= age <= 19:
            want["Name: " + obj["name"]] += 1
    got = Counter(r["label"] for r in
                  messages.signups_json_to_parquet(spark, folder, table_path=f"{scratch}/t").collect())
    assert got == want
