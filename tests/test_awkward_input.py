"""Inputs that are laid out or filled in ways that simple samples are not."""

import pytest
from pyspark.sql import functions as F

from sparkfold.functions import logs as log_fields
from sparkfold.plans import logs, ml, people, streams
from sparkfold.sources.files import read_dictionary, read_text, write_dictionary


def test_stream_reads_tables_stored_as_folders(spark, data_root, tmp_path):
    records = spark.read.parquet(f"{data_root}/sf0.001/topic_records.parquet")
    records.repartition(3).write.parquet(f"{tmp_path}/topic_records.parquet")
    one = streams.records_to_parquet_stream(spark, f"{data_root}/sf0.001")
    many = streams.records_to_parquet_stream(spark, str(tmp_path))
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()


def test_line_with_trailing_return_is_not_a_combined_line(spark, tables):
    # Made-up log lines; the second ends in a carriage return.
    line = '1.2.3.4 - - [07/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "probe"'
    rows = spark.createDataFrame([(line,), (line + "\r",), (line + "\n",)], "value string")
    assert [r[0] for r in rows.select(F.col("value").rlike(log_fields.COMBINED_PATTERN)).collect()] == [True, False, False]


def test_copies_of_a_point_are_split(spark, tables):
    folder = tables("regression_points", [(1.0, 2.0)] * 400 + [(float(i), float(i)) for i in range(1600)],
                    "label double, features_raw double")
    test = ml.regression_fit_predict(spark, folder)
    assert abs(test.count() / 2000 - 0.5) < 0.04
    assert 120 < test.filter("label = 1.0 AND features_raw = 2.0").count() < 280


def test_people_overview_lists_everyone(spark, tables, scratch):
    folder = tables("people", [(i, f"n{i}", i % 40, 1) for i in range(50)], "id long, name string, age int, friends int")
    people.people_overview(spark, folder, out=f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/names").count() == 50
    assert spark.read.parquet(f"{scratch}/out/under_21").filter("age >= 21").isEmpty()


def test_text_files_keep_odd_values(spark, scratch):
    rows = [(1, ""), (2, "a\nb"), (3, 'say "x" \\ y'), (4, " padded "), (5, "a\rb"), (6, "a|b")]
    write_dictionary(spark.createDataFrame(rows, "item_id long, title string"), f"{scratch}/titles")
    assert sorted(map(tuple, read_dictionary(spark, f"{scratch}/titles").collect())) == rows
    spark.createDataFrame([("a\rb",), ("c",)], "value string").write.text(f"{scratch}/lines")
    assert read_text(spark, f"{scratch}/lines").count() == 2


def test_csv_keeps_line_breaks_and_quotes(spark, scratch):
    from sparkfold.plans.people import teens_from_csv
    from sparkfold.sources.files import write_csv
    # Made-up names that plain CSV would tear apart.
    rows = [(1, "a\nb", 15, 3), (2, ' "x", \\y ', 16, None), (3, "", 17, 1), (4, None, 18, 2), (5, "a,b\r", 19, 0), (6, "old", 40, 1)]
    write_csv(spark.createDataFrame(rows, "id long, name string, age int, friends int").coalesce(1), f"{scratch}/people")
    found = teens_from_csv(spark, f"{scratch}/people", null_value="\\N")
    assert sorted(map(tuple, found.collect())) == rows[:5]
