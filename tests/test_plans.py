"""Physical-plan properties that matter at scale."""

import pytest
from pyspark.sql import functions as F

from sparkfold.operators.ordering import global_row_number
from sparkfold.plans import graph, logs, messages, people, purchases, ratings, text, weather


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


RELATIONAL_JOBS = [
    logs.parse_access_log, logs.hourly_status_counts, logs.top_urls_daily,
    logs.error_share_by_endpoint, logs.bytes_by_host_daily,
    messages.hashtag_counts, messages.trending_hashtags_hourly, messages.repeated_messages,
    graph.hero_connection_counts, graph.graph_edges, graph.graph_vertices, graph.graph_top_degrees,
    people.friends_by_age, purchases.spend_by_age, purchases.customer_spend_sorted,
    ratings.item_similarity, ratings.similar_items, ratings.popular_items_named,
    ratings.k_fold_split, ratings.user_holdout_split, text.word_count_ranked,
    text.top_words_per_book, weather.monthly_station_extremes,
]


@pytest.mark.parametrize("job", RELATIONAL_JOBS, ids=[j.__name__ for j in RELATIONAL_JOBS])
def test_no_cartesian_or_python(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = weather.extreme_temperatures(spark, f"{data_root}/sf0.001")
    plan = plan_of(df)
    assert "q_flag" not in plan and "obs_time" not in plan
    counts = ratings.rating_histogram(spark, f"{data_root}/sf0.001")
    scan = [line for line in plan_of(counts).splitlines() if "FileScan" in line]
    assert scan and all("user_id" not in line for line in scan)


def test_filter_reaches_scan(spark, data_root):
    df = people.teen_people_sql(spark, f"{data_root}/sf0.001")
    spark_plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,13), LessThanOrEqual(age,19)]" in spark_plan


def test_global_numbering_without_single_partition_sort(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(0, 1000).withColumn("k", F.col("id") % 7)
        numbered = global_row_number(df, ["k", "id"], name="rn")
        plan = plan_of(numbered)
        assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
        rows = numbered.orderBy("rn").collect()
        assert [r["rn"] for r in rows] == list(range(1, 1001))
        keys = [(r["k"], r["id"]) for r in rows]
        assert keys == sorted(keys)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_top_k_per_group_limits_before_shuffle(spark, data_root):
    plan = plan_of(text.top_words_per_book(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_numbering_spreads_a_run_of_equal_keys(spark):
    df = spark.range(0, 4000).withColumn("k", F.when(F.col("id") < 3000, 1).otherwise(F.col("id")))
    numbered = global_row_number(df, ["k"], name="rn", partitions=8)
    per_part = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_part) < 1500
    assert sorted(r["rn"] for r in numbered.collect()) == list(range(1, 4001))


def test_hot_user_pairs_are_spread(spark, monkeypatch):
    from sparkfold.operators import ratings as operators
    monkeypatch.setattr(operators, "BLOCK", 20)
    # User 0 holds a third of all rows.
    hot = spark.range(0, 70).selectExpr("0L AS user_id", "id AS item_id", "CAST(id % 5 AS INT) AS rating")
    rest = spark.range(0, 140).selectExpr("1 + id % 35 AS user_id", "id AS item_id", "CAST(id % 5 AS INT) AS rating")
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = operators.co_rated_pairs(hot.unionByName(rest))
        tasks = pairs.filter("user_id = 0").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) >= 4
        assert sum(r["count"] for r in tasks) == 70 * 69 // 2
        found = pairs.agg(F.count("*").alias("n"), F.count_distinct("user_id", "item1", "item2").alias("d")).first()
        assert found["n"] == found["d"] == 70 * 69 // 2 + 35 * 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_limit_returns_rows_of_the_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = ratings.read_table(spark, folder, "ratings")
    some = ratings.limit_rows(spark, folder)
    assert 0 < some.count() <= table.count() and some.exceptAll(table).isEmpty()


def test_naive_bayes_scoring_is_map_only(spark, data_root):
    from sparkfold.plans import ml
    plan = plan_of(ml.naive_bayes_predict(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in plan and "Join" not in plan
