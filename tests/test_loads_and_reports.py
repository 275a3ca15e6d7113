"""Loads, graph scores and feed reports on small inputs with worked-out answers. All rows are made up."""

import datetime

import pytest

from sparkfold.operators import graph as G
from sparkfold.plans import logs, messages, people, ratings, streams
from sparkfold.sources.tables import SCHEMAS


def _log(host, clock, status=200, path="/a"):
    return f'{host} - - [02/Mar/2026:{clock} +0000] "GET {path} HTTP/1.1" {status} 10 "-" "probe"'


def _access_log(tables, values):
    start = datetime.datetime(2026, 3, 3)
    rows = [(k, start + datetime.timedelta(minutes=k), "f", v) for k, v in enumerate(values)]
    return tables("access_log", rows, SCHEMAS["access_log"])


def test_access_log_load_drops_repeats_and_sets_lines_aside(spark, tables, scratch):
    line = _log("h.a.example", "10:00:00")
    bad = _log("h.a.example", "10:00:00").replace("02/Mar", "31/Feb")
    folder = _access_log(tables, [line, "junk", line, bad, None, ""])
    got = logs.load_access_log(spark, folder, f"{scratch}/out").collect()
    assert [(r["line_id"], str(r["day"]), r["status"]) for r in got] == [(0, "2026-03-02", 200)]
    aside = [r["value"] for r in spark.read.parquet(f"{scratch}/out/set-aside").collect()]
    assert sorted(aside, key=str) == sorted(["junk", bad, None, ""], key=str)


def test_visits_end_after_a_pause(spark, tables):
    clocks = ["10:00:00", "10:30:00", "11:01:00"]
    folder = _access_log(tables, [_log("h.a.example", c, 404 if k else 200, f"/{k}") for k, c in enumerate(clocks)])
    got = sorted((r["started_at"].hour, r["n_requests"], r["n_errors"], r["total_bytes"], r["entry_endpoint"])
                 for r in logs.visitor_sessions(spark, folder).collect())
    assert got == [(10, 2, 1, 20, "/0"), (11, 1, 1, 10, "/2")]


def _graph(spark, edges, ids):
    vertices = spark.createDataFrame([(i, f"v{i}") for i in ids], "id long, name string")
    return vertices, spark.createDataFrame(edges, "src long, dst long, n long")


def test_influence_equals_the_exact_solution(spark):
    import numpy as np
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 3, 2), (4, 5, 1), (5, 4, 1), (5, 6, 7), (1, 4, 1), (7, 1, 1)]
    size = 8  # vertex 8 has no edges, vertex 6 only an incoming one
    spread = np.zeros((size, size))
    for a, b, n in edges:
        spread[b - 1, a - 1] = n
    out = spread.sum(axis=0)
    spread = np.where(out > 0, spread / np.where(out > 0, out, 1), 1 / size)
    exact = np.linalg.solve(np.eye(size) - 0.85 * spread, np.full(size, 0.15 / size))
    got = {r["id"]: r["influence"] for r in G.influence(*_graph(spark, edges, range(1, size + 1))).collect()}
    assert [got[i + 1] for i in range(size)] == pytest.approx(exact, rel=1e-3)


def test_groups_of_the_graph(spark):
    chain = [(i, i + 1, 1) for i in range(100, 140)]
    vertices, edges = _graph(spark, [(1, 2, 2), (3, 2, 1), (5, 4, 1), (6, 6, 1), *chain], [1, 2, 3, 4, 5, 6, 7, *range(100, 141)])
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in G.groups(vertices, edges).collect()}
    assert [got[i] for i in range(1, 8)] == [(1, 3)] * 3 + [(4, 2)] * 2 + [(6, 1), (7, 1)]
    assert {got[i] for i in range(100, 141)} == {(100, 41)}
    assert G.groups(*_graph(spark, [], [])).count() == 0 and G.influence(*_graph(spark, [], [])).count() == 0


def test_profile_lines(spark, scratch):
    lines = ["4, Ana,30,", "5,Li, Bo,30,7", "6,Cy\nDee,,2", "x,Ed,1,2", "7,Fay,1.5,2", "8,Gus,9", ",Hal,1,2", "9,Ida,1\n,2", None]
    out = f"{scratch}/lines"
    got = people.load_profile_lines(spark.createDataFrame([(v,) for v in lines], "value string"), out)
    assert sorted(map(tuple, got.collect())) == [(4, " Ana", 30, None), (6, "Cy\nDee", None, 2)]
    assert spark.read.parquet(f"{out}/set-aside").count() == 7


WHOLE = ['{"name": "a", "age": 15}', ' {"name": "b", "age": "25"}\n', '{"age": null}', '{"Name": "x", "name": "c", "x y": {"q`": 1}, "age": 14}',
         '{"k": 1, "k": 2, "name": "d"}', '{"name": "e", "age": "+17"}', '{"name": "f", "age": 17.0}', "{}"]
BROKEN = ['{"age":', '{"name": "g"} junk', '{"name": "g"}{}', '{"name": "g"},{}', '{"name": "g"}]x', "[1]", "5", "", "{'name': 'g'}", '"{"', '{"age": NaN}']


def test_only_whole_json_objects_are_sign_ups(spark):
    values = spark.createDataFrame([(v,) for v in [*WHOLE, *BROKEN, None]], "value string")
    got = sorted(((r["name"] or "", r["age"]) for r in messages.parse_signups(values).collect()), key=str)
    assert got == sorted([("a", 15), ("b", 25), ("", None), ("c", 14), ("d", None), ("e", None), ("f", None), ("", None)], key=str)


def test_daily_sign_up_report(spark, scratch):
    rows = [("2026-03-02", v) for v in ['{"age": 15}', '{"age": "25"}', '{"age": null}', '{"age":']] + [("2026-03-03", "line\nbreak")]
    spark.createDataFrame(rows, "day string, value string").write.json(f"{scratch}/json")
    got = sorted(tuple(r)[1:] for r in messages.signups_report(spark, f"{scratch}/json").collect())
    assert got == [(1, 1, 0, 0, None), (4, 1, 1, 1, 20.0)]


def test_feed_health_goes_on_after_a_stop(spark, scratch):
    when = datetime.datetime(2026, 3, 2)
    for part, offsets in enumerate([[3, 4, 7], [5]]):
        rows = [("t", 0, o, when + datetime.timedelta(seconds=o), None, None if o == 4 else b"") for o in offsets]
        spark.createDataFrame(rows, SCHEMAS["topic_records"]).write.parquet(f"{scratch}/topic_records{part}.parquet")
        streams.feed_health_monitor(spark, scratch, "health_test", f"{scratch}/work")
        if part == 0:
            assert [tuple(r)[2:6] for r in spark.sql("SELECT * FROM health_test").collect()] == [(3, 1, 7, 2)]
    again = streams.feed_health_monitor(spark, scratch, "health_test", f"{scratch}/work").collect()
    assert [tuple(r)[2:6] for r in again] == [(4, 1, 7, 1)] and again[0]["newest_at"].second == 7


def test_recommendations_are_weighted_by_similarity(spark, tables):
    # Items 1, 2 and 3 are rated alike by 60 users; user 100 has not rated item 3.
    rows = [(u, i, 4, 0) for u in range(60) for i in (1, 2, 3)] + [(100, 1, 5, 0), (100, 2, 2, 0)]
    folder = tables("ratings", rows, SCHEMAS["ratings"])
    tables("titles", [(3, "Three", None, "A|A||B")], SCHEMAS["titles"])
    got = [tuple(r) for r in ratings.item_based_recommendations(spark, folder).collect()]
    assert [(u, i, t, round(p, 6), r) for u, i, t, p, r in got] == [(100, 3, "Three", 7.0, 1)]
    trends = sorted((r["genre"], r["year"], r["n_ratings"], r["n_users"], r["top_title"]) for r in ratings.genre_trends(spark, folder).collect())
    assert trends == [("A", 1970, 60, 60, "Three"), ("B", 1970, 60, 60, "Three")]
