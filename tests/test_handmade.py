"""Small hand-built inputs with worked-out answers, including awkward rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from sparkfold.plans import graph, logs, people, purchases, ratings, text, weather
from sparkfold.sources.tables import SCHEMAS


def _none_last(row):
    return tuple((1, 0) if x is None else (0, x) for x in row)


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_none_last)


def test_friends_by_age_mean_and_truncated(spark, tables):
    folder = tables("people", [(1, "a", 30, 1), (2, "b", 30, 2), (3, "c", 41, 7),
                               (4, None, None, 5), (5, "e", 41, None)], SCHEMAS["people"])
    assert rows_of(people.friends_by_age(spark, folder), "age", "avg_friends") == [(30, 1.5), (41, 7.0)]
    trunc = people.friends_by_age_truncated(spark, folder)
    assert rows_of(trunc, "age", "total_friends", "n_people", "avg_friends") == [(30, 3, 2, 1), (41, 7, 1, 7)]


def test_teen_filter_and_under_21(spark, tables):
    folder = tables("people", [(i, f"p{i}", age, 0) for i, age in
                               enumerate([12, 13, 19, 20, 21, None])], SCHEMAS["people"])
    teens = people.teen_people_sql(spark, folder)
    assert sorted(r["age"] for r in teens.collect()) == [13, 19]
    overview = people.profile_people(spark.read.parquet(f"{folder}/people.parquet"))
    assert overview.under_21.count() == 4
    counts = dict(rows_of(people.people_overview(spark, folder), "age", "n"))
    assert sum(counts.values()) == 6 and counts[None] == 1


def test_extreme_temperatures_example(spark, tables):
    rows = [("A", 20240101, "TMIN", -100.0, None, None), ("A", 20240102, "TMIN", 50.0, "X", None),
            ("A", 20240101, "TMAX", 250.0, None, None), ("A", 20240101, "PRCP", -999.0, None, None),
            ("A", 20240103, "TMAX", -9999.0, None, None), ("B", 20240101, "TMAX", None, None, None)]
    folder = tables("readings", rows, SCHEMAS["readings"])
    got = rows_of(weather.extreme_temperatures(spark, folder), "station_id", "min_f", "max_f")
    assert got == [("A", 14.0, 77.0), ("B", None, None)]
    monthly = weather.monthly_station_extremes(spark, folder)
    assert rows_of(monthly, "station_id", "month", "n_days") == [("A", 202401, 2), ("B", 202401, 0)]


def test_customer_spend_exact_cents(spark, tables):
    rows = [(1, 10, 0.10), (1, 11, 0.20), (2, 10, 0.30), (3, 10, None), (4, 12, 19.990000000001),
            (4, 12, -5.0)]
    folder = tables("purchases", rows, SCHEMAS["purchases"])
    spend = dict(rows_of(purchases.customer_spend(spark, folder), "cust_id", "total_spent"))
    assert spend == {1: Decimal("0.30"), 2: Decimal("0.30"), 3: None, 4: Decimal("14.99")}
    top = rows_of(purchases.top_spenders(spark, folder), "rank", "cust_id")
    assert top == [(1, 4), (2, 1), (3, 2)]
    ranked = rows_of(purchases.customer_spend_sorted(spark, folder), "rank", "cust_id")
    assert ranked == [(1, 1), (2, 2), (3, 4), (4, 3)]


def test_word_counts_example(spark, tables):
    folder = tables("book_lines", [(1, 1, 1, "Go, go! it's "), (2, 1, 2, ""), (3, 1, 3, "café\tbar")],
                    SCHEMAS["book_lines"])
    raw = dict(rows_of(text.word_count_raw(spark, folder), "word", "n"))
    assert raw == {"Go,": 1, "go!": 1, "it's": 1, "café\tbar": 1}
    norm = dict(rows_of(text.word_count_normalized(spark, folder), "word", "n"))
    assert norm == {"go": 2, "it": 1, "s": 1, "caf": 1, "bar": 1}
    vocab = text.vocabulary_size(spark, folder).first()
    assert (vocab["n_tokens"], vocab["n_distinct"]) == (6, 5)


RATINGS = [(1, 10, 3, 100), (1, 20, 4, 100), (2, 10, 4, 100), (2, 20, 3, 100), (3, 10, 5, 100),
           # superseded and repeated rows must not change the answer
           (1, 10, 1, 50), (2, 20, 3, 100), (3, 30, None, 200)]


def test_item_similarity_example(spark, tables):
    folder = tables("ratings", RATINGS, SCHEMAS["ratings"])
    sims = ratings.item_similarity(spark, folder).collect()
    assert len(sims) == 1
    assert (sims[0]["item1"], sims[0]["item2"], sims[0]["num_pairs"]) == (10, 20, 2)
    assert abs(sims[0]["score"] - 0.96) < 1e-12


def test_zero_norm_scores_null(spark, tables):
    folder = tables("ratings", [(1, 10, 0, 1), (1, 20, 4, 1)], SCHEMAS["ratings"])
    row = ratings.item_similarity(spark, folder).first()
    assert row["score"] is None and row["num_pairs"] == 1


def test_similar_items_thresholds(spark, tables):
    folder = tables("ratings", RATINGS, SCHEMAS["ratings"])
    tables("titles", [(20, "Twenty", None, "x"), (20, None, None, "y")], SCHEMAS["titles"])
    hit = ratings.similar_items(spark, folder, item=10, min_score=0.9, min_pairs=1).collect()
    assert [(r["item_id"], r["title"], r["strength"], r["rank"]) for r in hit] == [(20, "Twenty", 2, 1)]
    assert ratings.similar_items(spark, folder, item=10, min_score=0.9, min_pairs=2).count() == 0
    assert ratings.similar_items(spark, folder, item=999, min_score=0.0, min_pairs=0).count() == 0


def test_latest_ratings_rules(spark, tables):
    rows = [(1, 1, 3, 10), (1, 1, 5, 10), (1, 1, 1, 5), (1, 1, None, 20), (2, 2, None, 1)]
    folder = tables("ratings", rows, SCHEMAS["ratings"])
    got = rows_of(ratings.latest_ratings(spark, folder), "user_id", "item_id", "rating", "rated_at")
    assert got == [(1, 1, 5, 10)]


GRAPH_LINES = ["1 2 ", "1 3", "2 4", "3 4", "4 5", "6"]


def graph_folder(tables, names=True, extra=()):
    lines = [(i, v) for i, v in enumerate(GRAPH_LINES + list(extra))]
    folder = tables("hero_links", lines, SCHEMAS["hero_links"])
    named = [(i, f'{i} "V{i}"') for i in range(1, 7)] if names else [(0, "junk")]
    tables("hero_names", named, SCHEMAS["hero_names"])
    return folder


def test_connection_counts_example(spark, tables):
    folder = graph_folder(tables, extra=["", "x12 3", "  7\t8  x9 8 "])
    got = dict(rows_of(graph.hero_connection_counts(spark, folder), "id", "connections"))
    assert got == {1: 2, 2: 1, 3: 1, 4: 1, 6: 0, 7: 2}
    lists = dict(rows_of(graph.adjacency_lists(spark, folder), "id", "neighbors"))
    assert lists[7] == [8, 8] and lists[6] == []
    top = graph.most_connected_hero(spark, folder).first()
    assert (top["id"], top["connections"]) == (7, 2)


def test_top_degrees_example(spark, tables):
    folder = graph_folder(tables)
    got = rows_of(graph.graph_top_degrees(spark, folder), "rank", "id", "degree")
    assert got == [(1, 4, 3), (2, 1, 2), (3, 2, 2), (4, 3, 2), (5, 5, 1)]


def test_degrees_of_separation_example(spark, tables):
    folder = graph_folder(tables)
    def sep(t):
        r = graph.degrees_of_separation(spark, folder, source=1, target=t).first()
        return (r["distance"], r["directions"])
    assert sep(4) == (2, 2)
    assert sep(6) == (None, 0)
    assert sep(1) == (0, 0)


def test_shortest_hops_example(spark, tables):
    folder = graph_folder(tables)
    got = dict(rows_of(graph.graph_shortest_hops(spark, folder, root=1), "id", "distance"))
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: None}
    got2 = dict(rows_of(graph.graph_shortest_hops(spark, folder, root=1, max_hops=2), "id", "distance"))
    assert got2[5] is None and got2[4] == 2
    hist = dict(rows_of(graph.hop_distance_histogram(spark, folder, root=1), "distance", "n_vertices"))
    assert hist == {0: 1, 1: 2, 2: 1, 3: 1, None: 1}
    missing = rows_of(graph.graph_shortest_hops(spark, folder, root=99), "distance")
    assert all(d is None for (d,) in missing)


def test_name_dictionary_rules(spark, tables):
    lines = [(1, '1 "ALPHA"'), (2, '1 "BETA"'), (3, '2 "A "Q" B"'), (4, '3 NO QUOTES'),
             (5, 'x4 "BAD"'), (6, '5 "SLASH/NAME"')]
    folder = tables("hero_names", lines, SCHEMAS["hero_names"])
    got = dict(rows_of(graph.hero_name_dictionary(spark, folder), "id", "name"))
    assert got == {1: "BETA", 2: 'A "Q" B', 5: "SLASH/NAME"}


# Log lines are made up for the test.
LOG_LINE = '192.0.2.1 - - [02/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 404 12 "-" "probe"'


def test_log_parsers_example(spark, tables):
    lines = [(1, LOG_LINE), (2, "not a log"),
             (3, 'web.example.org - - [02/Jan/2024:10:00:00 -0700] "GET /b" 200 - '),
             (4, 'localhost - - [02/Jan/2024:10:00:00 +0000] "POST /c HTTP/1.0" 500 7')]
    folder = tables("access_log", [(i, None, "f", v) for i, v in lines],
                    "line_id bigint, arrived_at timestamp, source_file string, value string")
    lenient = {r["line_id"]: r for r in logs.parse_access_log(spark, folder).collect()}
    assert (lenient[1]["endpoint"], lenient[1]["status"], lenient[1]["content_size"]) == ("/a", 404, 12)
    assert lenient[1]["time"] == "02/Jan/2024:10:00:00 +0000"
    assert (lenient[2]["host"], lenient[2]["status"], lenient[2]["content_size"]) == ("", None, None)
    assert lenient[3]["host"] == "web.example.org" and lenient[3]["content_size"] is None
    assert lenient[4]["host"] == ""
    strict = {r["line_id"]: r for r in logs.parse_combined_log(spark, folder).collect()}
    assert (strict[1]["ip"], strict[1]["url"], strict[1]["status"]) == ("192.0.2.1", "/a", 404)
    assert strict[2]["url"] == "[error]" and strict[2]["status"] is None
    assert strict[3]["request"] is None
    hourly = rows_of(logs.hourly_status_counts(spark, folder), "status", "n")
    assert sorted(hourly) == [(200, 1), (404, 1), (500, 1)]


def test_dictionary_lookup_latin1(spark, scratch):
    from sparkfold.sources.files import read_dictionary
    path = f"{scratch}/names.txt"
    with open(path, "wb") as fh:
        fh.write("1::café::x\n2\n".encode("latin-1"))
    names = read_dictionary(spark, path, sep="::", encoding="ISO-8859-1")
    wanted = spark.createDataFrame([(1,), (2,)], "item_id bigint")
    got = rows_of(wanted.join(names, "item_id", "left"), "item_id", "title")
    assert got == [(1, "café"), (2, None)]


def test_holdout_and_folds_examples(spark, tables):
    rows = [(1, 10, 5, 1), (1, 11, 4, 2), (1, 12, 3, 3), (2, 10, 1, 1)]
    folder = tables("ratings", rows, SCHEMAS["ratings"])
    split = ratings.user_holdout_split(spark, folder, start=2, stop=3)
    test_rows = rows_of(split.filter(F.col("split") == "test"), "user_id", "item_id")
    assert test_rows == [(1, 11), (1, 12)]
    capped = ratings.user_holdout_split(spark, folder, start=1, stop=3, max_test=2)
    assert rows_of(capped.filter(F.col("split") == "test"), "user_id", "position") == [(1, 1), (1, 2)]
    ids = spark.createDataFrame([(i,) for i in range(10, 0, -1)], "id bigint")
    from sparkfold.operators.splits import k_fold
    folds = rows_of(k_fold(ids, ["id"], 5), "id", "fold")
    assert [f for _, f in folds] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    folds7 = [f for _, f in rows_of(k_fold(ids, ["id"], 3), "id", "fold")]
    assert folds7 == [1, 1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_strict_parse_with_separator_inside_a_field(spark, tables):
    # Made-up line whose agent holds a control character used internally for packing.
    line = '10.0.0.1 - - [02/Jan/2024:10:00:00 +0000] "GET /x?a=1 HTTP/1.1" 200 5 "-" "bot\u0001v2"'
    folder = tables("access_log", [(1, None, "f", line)],
                    "line_id bigint, arrived_at timestamp, source_file string, value string")
    row = logs.parse_combined_log(spark, folder).first()
    assert (row["ip"], row["agent"], row["url"], row["bytes"]) == ("10.0.0.1", "bot\u0001v2", "/x?a=1", "5")
