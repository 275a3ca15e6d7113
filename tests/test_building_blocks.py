"""Readers, field parsing, schema binding, Python extension points and sinks."""

import pytest
from pyspark.sql import functions as F

from sparkfold.functions.fields import conform, name_by_position, parse_fields
from sparkfold.operators import graph as G
from sparkfold.operators.ratings import item_similarity
from sparkfold.operators.udfs import (cosine_of_pairs, dictionary_lookup, lookup_column,
                                      register_adjacency_edges)
from sparkfold.sources import files
from sparkfold.sources.tables import SCHEMAS, read_table


def test_csv_inferred_then_conformed(spark, scratch):
    people = spark.createDataFrame([(1, "  Ann ", 17, 3), (2, None, None, 5), (3, "Bo, Jr", 30, None),
                                    (4, "", 15, 1)], SCHEMAS["people"])
    (people.write.option("header", True).option("nullValue", "\\N").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/people"))
    raw = files.read_csv_inferred(spark, f"{scratch}/people", null_value="\\N")
    assert dict(raw.dtypes)["id"] == "int"
    bound = conform(raw, SCHEMAS["people"])
    assert bound.dtypes == [("id", "bigint"), ("name", "string"), ("age", "int"), ("friends", "int")]
    assert sorted(map(tuple, bound.collect()), key=lambda r: r[0]) == \
        [(1, "  Ann ", 17, 3), (2, None, None, 5), (3, "Bo, Jr", 30, None), (4, "", 15, 1)]


def test_parse_fields_and_positional_names(spark):
    # Made-up comma-separated rows, one with a bad number and one too short.
    lines = spark.createDataFrame([("1,Ann,17,3",), ("2,Bo,x,4",), ("3",)], "value string")
    parsed = parse_fields(lines, ",", {0: ("id", "bigint"), 2: ("age", "int"), 1: ("name", "string")})
    assert [tuple(r) for r in parsed.orderBy("id").collect()] == [(1, "Ann", 17), (2, "Bo", None), (3, None, None)]
    assert name_by_position(parsed, ["a", "b", "c"]).columns == ["a", "b", "c"]


def test_delimited_multichar_separator(spark, scratch):
    path = f"{scratch}/ratings.dat"
    with open(path, "w") as fh:
        fh.write("1::10::5::978300760\n2::11::3::978302109::extra\nbad::12::4::1\n")
    df = files.read_delimited(spark, path, "user_id bigint, item_id bigint, rating int, rated_at bigint", "::")
    assert [tuple(r) for r in df.orderBy("item_id").collect()] == [
        (1, 10, 5, 978300760), (2, 11, 3, 978302109), (None, 12, 4, 1)]


def test_json_and_parquet_round_trip(spark, scratch):
    with open(f"{scratch}/people.json", "w") as fh:
        fh.write('{"name": "Ann", "age": 15}\n{"name": "Bo"}\n')
    df = files.read_json(spark, f"{scratch}/people.json")
    files.write_parquet(df, f"{scratch}/t")
    files.write_parquet(df, f"{scratch}/t")
    assert files.read_parquet(spark, f"{scratch}/t").count() == 4
    with pytest.raises(Exception):
        files.write_parquet(df, f"{scratch}/t", mode="errorifexists")


def test_sorted_text_export_order(spark, scratch):
    df = spark.createDataFrame([(i % 7, i, None if i % 5 == 0 else i * 0.5) for i in range(200)],
                               "a long, b long, c double").repartition(9)
    files.write_sorted_text(df, ["a", "b"], f"{scratch}/out")
    lines = [line.split(",") for line in
             (r["value"] for r in spark.read.text(f"{scratch}/out").collect())]
    keys = [(int(a), int(b)) for a, b, _ in lines]
    assert keys == sorted(keys) and len(keys) == 200
    assert sum(1 for *_, c in lines if c == "") == 40


def test_dictionary_lookup_udf_checks_size(spark, data_root):
    folder = f"{data_root}/sf0.001"
    names = G.parse_names(read_table(spark, folder, "hero_names"))
    lookup = dictionary_lookup(spark, names, "id", "name")
    counts = G.connection_counts(G.parse_adjacency(read_table(spark, folder, "hero_links")))
    via_udf = counts.select("id", lookup_column(lookup, "id").alias("name"))
    via_join = counts.join(names, "id", "left").select("id", "name")
    assert sorted(map(tuple, via_udf.collect())) == sorted(map(tuple, via_join.collect()))
    with pytest.raises(ValueError):
        dictionary_lookup(spark, names, "id", "name", max_entries=1)


def test_udtf_edges_match_native_parse(spark, data_root):
    folder = f"{data_root}/sf0.01"
    register_adjacency_edges(spark)
    read_table(spark, folder, "hero_links").createOrReplaceTempView("links")
    via_udtf = spark.sql("SELECT e.src, e.dst FROM links, LATERAL adjacency_edges(value) e")
    native = G.listed_edges(G.parse_adjacency(read_table(spark, folder, "hero_links")))
    assert sorted(map(tuple, via_udtf.collect())) == sorted(map(tuple, native.collect()))


def test_grouped_cosine_matches_native(spark):
    ratings = spark.createDataFrame([(1, 10, 3), (1, 20, 4), (2, 10, 4), (2, 20, 3), (3, 10, 5),
                                     (3, 30, 0), (4, 30, 0), (4, 10, 2)],
                                    "user_id long, item_id long, rating int")
    native = {(r["item1"], r["item2"]): r["score"] for r in item_similarity(ratings).collect()}
    a, b = ratings.alias("a"), ratings.alias("b")
    pairs = a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.item_id") < F.col("b.item_id")))
    grouped = pairs.groupBy(F.col("a.item_id").alias("i1"), F.col("b.item_id").alias("i2")).agg(
        cosine_of_pairs(F.col("a.rating"), F.col("b.rating")).alias("s"))
    udaf = {(r["i1"], r["i2"]): r["s"] for r in grouped.collect()}
    assert udaf.keys() == native.keys()
    for k, v in native.items():
        assert (v is None and udaf[k] is None) or v == pytest.approx(udaf[k])


def test_memory_monitor_sink(spark, scratch):
    from sparkfold.streaming import jobs
    with open(f"{scratch}/a.txt", "w") as fh:
        fh.write("x\ny\nx\n")
    stream = spark.readStream.text(scratch).groupBy("value").count()
    q = jobs.monitor(stream, "monitor_test", mode="complete", sink="memory", available_now=True)
    q.awaitTermination()
    assert {r["value"]: r["count"] for r in spark.table("monitor_test").collect()} == {"x": 2, "y": 1}
