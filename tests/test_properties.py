"""Invariants, brute-force comparisons and held-out accuracy checks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.operators.ml import NaiveBayesModel, fit_naive_bayes
from sparkfold.plans import graph, logs, messages, ml, ratings, text
from sparkfold.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


def test_similar_items_equals_filtered_similarity(spark, sample):
    sims = ratings.item_similarity(spark, sample).filter((F.col("item1") == 1) | (F.col("item2") == 1))
    want = sorted(
        ((r["item2"] if r["item1"] == 1 else r["item1"]), r["score"], r["num_pairs"])
        for r in sims.collect() if r["score"] is not None and r["score"] > 0.5 and r["num_pairs"] > 3)
    want.sort(key=lambda t: (-t[1], -t[2], t[0]))
    got = [(r["item_id"], r["score"], r["strength"])
           for r in ratings.similar_items(spark, sample, item=1, min_score=0.5, min_pairs=3,
                                          k=1000).orderBy("rank").collect()]
    assert got == want


def test_item_similarity_laws(spark, sample):
    sims = ratings.item_similarity(spark, sample)
    bad = sims.filter((F.col("item1") >= F.col("item2")) | (F.col("score") > 1 + 1e-9)
                      | (F.col("score") < 0)).count()
    assert bad == 0
    pairs = ratings.co_rated_pairs(spark, sample).groupBy("item1", "item2").count()
    joined = pairs.join(sims, ["item1", "item2"])
    assert joined.filter(F.col("count") != F.col("num_pairs")).count() == 0
    assert joined.count() == sims.count() == pairs.count()


def test_separation_agrees_with_hops(spark, sample):
    hops = {r["id"]: r["distance"] for r in graph.graph_shortest_hops(spark, sample, root=1).collect()}
    for target in [14, 3, 7, 1]:
        r = graph.degrees_of_separation(spark, sample, source=1, target=target).first()
        assert r["distance"] == hops.get(target)
        if r["distance"]:
            assert r["directions"] >= 1


def test_hash_split_repeatable_and_disjoint(spark, sample):
    a = ml.train_test_split(spark, sample, seed=7)
    b = ml.train_test_split(spark, sample, seed=7).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = read_table(spark, sample, "svm_samples").count()
    assert a.count() == n and a.select("sample_id").distinct().count() == n


def test_hash_split_share_large(spark):
    from sparkfold.operators.splits import hash_split
    ids = spark.range(0, 20000).withColumnRenamed("id", "sample_id")
    share = hash_split(ids, "sample_id", 42).agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.4) < 0.01


def test_folds_are_equal_and_contiguous(spark, sample):
    folds = ratings.k_fold_split(spark, sample, k=5)
    n = folds.count()
    sizes = sorted(r["count"] for r in folds.groupBy("fold").count().collect())
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    bounds = folds.groupBy("fold").agg(F.min("rated_at").alias("lo"), F.max("rated_at").alias("hi")).orderBy("fold").collect()
    for prev, cur in zip(bounds, bounds[1:]):
        assert prev["hi"] <= cur["lo"]


def test_holdout_laws(spark, sample):
    split = ratings.user_holdout_split(spark, sample)
    assert split.count() == read_table(spark, sample, "ratings").count()
    per_user = split.filter(F.col("split") == "test").groupBy("user_id").count()
    assert per_user.filter(F.col("count") > 10).count() == 0


def _brute_force_nb(rows, num_features=692, smoothing=1.0):
    labels = sorted({r["label"] for r in rows})
    counts = {c: 0 for c in labels}
    sums = {c: np.zeros(num_features) for c in labels}
    for r in rows:
        counts[r["label"]] += 1
        for i, v in zip(r["indices"], r["values"]):
            sums[r["label"]][i - 1] += v
    n = len(rows)
    prior = {c: math.log((counts[c] + smoothing) / (n + len(labels) * smoothing)) for c in labels}
    weight = {c: np.log((sums[c] + smoothing) / (sums[c].sum() + num_features * smoothing)) for c in labels}
    out = {}
    for r in rows:
        x = np.zeros(num_features)
        for i, v in zip(r["indices"], r["values"]):
            x[i - 1] += v
        scores = [prior[c] + float(x @ weight[c]) for c in labels]
        out[r["sample_id"]] = labels[int(np.argmax(scores))]
    return out


def test_naive_bayes_matches_brute_force(spark, sample):
    rows = read_table(spark, sample, "svm_samples").collect()
    want = _brute_force_nb(rows)
    got = {r["sample_id"]: r["prediction"] for r in ml.naive_bayes_predict(spark, sample).collect()}
    assert got == want


def test_naive_bayes_toy_and_round_trip(spark, scratch):
    train = spark.createDataFrame([(1, 0.0, [1], [3.0]), (2, 1.0, [2], [3.0])], SCHEMAS["svm_samples"])
    model = fit_naive_bayes(train, num_features=2)
    test = spark.createDataFrame([(3, 0.0, [1], [2.0]), (4, 1.0, [2], [2.0]), (5, 0.0, [], [])],
                                 SCHEMAS["svm_samples"])
    before = {r["sample_id"]: r["prediction"] for r in model.predict(test).collect()}
    assert before[3] == 0.0 and before[4] == 1.0 and before[5] == 0.0
    model.save(f"{scratch}/nb")
    with pytest.raises(Exception):
        model.save(f"{scratch}/nb")
    model.save(f"{scratch}/nb", overwrite=True)
    loaded = NaiveBayesModel.load(spark, f"{scratch}/nb")
    after = {r["sample_id"]: r["prediction"] for r in loaded.predict(test).collect()}
    assert after == before


def test_naive_bayes_accuracy_shape(spark, sample):
    r = ml.naive_bayes_accuracy(spark, sample).first()
    assert r["n_train"] + r["n_test"] == read_table(spark, sample, "svm_samples").count()
    assert 0.0 <= r["accuracy"] <= 1.0


def _closed_form(xs, ys, reg=0.3, l1=0.8):
    x, y = np.asarray(xs), np.asarray(ys)
    sx, sy = x.std(), y.std()
    r = np.corrcoef(x, y)[0, 1]
    slope = np.sign(r) * max(abs(r) - reg * l1 / sy, 0) / (1 + reg * (1 - l1) / sy) * sy / sx
    return slope, y.mean() - slope * x.mean()


def test_regression_matches_closed_form(spark, sample):
    pts = read_table(spark, sample, "regression_points").filter(F.col("features_raw").isNotNull()).collect()
    slope, intercept = _closed_form([p["features_raw"] for p in pts], [p["label"] for p in pts])
    got = ml.regression_fit(spark, sample).first()
    assert got["n_rows"] == len(pts)
    assert got["slope"] == pytest.approx(slope, rel=1e-6)
    assert got["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)


def test_regression_exact_line(spark):
    from sparkfold.operators.ml import fit_elastic_net
    pts = spark.createDataFrame([(2.0 * x + 1.0, float(x)) for x in range(10)], "label double, x double")
    model = fit_elastic_net(pts, ["x"], reg=0.0)
    assert model.coefficients[0] == pytest.approx(2.0) and model.intercept == pytest.approx(1.0)


def test_regression_predictions_from_train_half(spark, sample):
    preds = ml.regression_fit_predict(spark, sample).collect()
    usable = read_table(spark, sample, "regression_points").filter(F.col("features_raw").isNotNull()).collect()
    from collections import Counter
    rest = Counter((p["features_raw"], p["label"]) for p in usable)
    rest.subtract(Counter((p["features_raw"], p["label"]) for p in preds))
    train = list(rest.elements())
    slope, intercept = _closed_form([t[0] for t in train], [t[1] for t in train])
    for p in preds[:50]:
        assert p["prediction"] == pytest.approx(slope * p["features_raw"] + intercept, rel=1e-6, abs=1e-6)


def test_heavy_hitters_against_exact(spark, sample):
    exact = {r["hashtag"]: r["n"] for r in messages.hashtag_counts(spark, sample).collect()}
    total = sum(exact.values())
    got = {r["hashtag"]: r["n_approx"] for r in messages.approx_hashtag_heavy_hitters(spark, sample).collect()}
    for tag, n in exact.items():
        if n >= 0.005 * total:
            assert tag in got
        if n < 0.004 * total:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * total


def test_heavy_hitters_many_partitions(spark):
    from sparkfold.operators.sketches import heavy_hitters
    rng = np.random.default_rng(3)
    tokens = [f"t{int(v)}" for v in rng.zipf(1.3, 60000) if v < 100000]
    df = spark.createDataFrame([(t,) for t in tokens], "tok string").repartition(7)
    got = {r["tok"]: r["n_approx"] for r in heavy_hitters(df, "tok").collect()}
    from collections import Counter
    exact = Counter(tokens)
    n = len(tokens)
    for t, c in exact.items():
        if c >= 0.005 * n:
            assert t in got
        if c < 0.004 * n:
            assert t not in got
    assert all(abs(got[t] - exact[t]) <= 0.001 * n for t in got)


def test_approx_distinct_within_bounds(spark, sample):
    exact = {r["item_id"]: r["n"] for r in read_table(spark, sample, "ratings").groupBy("item_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r["item_id"]: r["n_users_approx"] for r in ratings.approx_item_raters(spark, sample).collect()}
    assert approx.keys() == exact.keys()
    errs = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    words = text.approx_distinct_words(spark, sample).collect()
    assert all(r["n_words_approx"] > 0 for r in words)


def test_quantiles_are_observed_values(spark, sample):
    parsed = logs.parse_access_log(spark, sample).filter(
        F.col("status").isNotNull() & F.col("content_size").isNotNull())
    sizes = {}
    for r in parsed.select("status", "content_size").collect():
        sizes.setdefault(r["status"], []).append(r["content_size"])
    for r in logs.approx_response_size_quantiles(spark, sample).collect():
        vals = sorted(sizes[r["status"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in [(0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])]:
            assert v in vals
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_als_recommendations_checks(spark, sample):
    recs = ratings.als_recommendations(spark, sample, users=[1, 2, 999999]).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) == {1, 2}
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))


def test_als_beats_mean_on_train(spark, sample):
    from sparkfold.operators.ml import als_predict, fit_als
    from sparkfold.operators.ratings import latest_ratings
    cur = latest_ratings(read_table(spark, sample, "ratings"))
    model = fit_als(cur)
    mean = cur.agg(F.avg("rating")).first()[0]
    scored = als_predict(model, cur)
    err = scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("m"),
                     F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("b")).first()
    assert err["m"] < err["b"]
    holdout = ratings.als_holdout_rmse(spark, sample).first()
    assert holdout["n_scored"] > 0 and holdout["baseline_rmse"] > 0


def test_als_takes_ids_of_any_size(spark):
    from sparkfold.operators.ml import als_predict, als_recommend, fit_als
    big = 3_000_000_000
    rows = spark.createDataFrame([(big + u, -big - i, 1 + (u + i) % 5) for u in range(6) for i in range(5)] + [(None, 1, 3), (1, 1, None)],
                                 "user_id bigint, item_id bigint, rating int")
    model = fit_als(rows)
    assert als_predict(model, rows).count() == 30
    names = spark.createDataFrame([(-big, "first")], "item_id bigint, title string")
    found = als_recommend(model, rows.filter(F.col("user_id") == big), names, k=5).collect()
    assert {r["item_id"] for r in found} == {-big - i for i in range(5)}
    assert {r["user_id"] for r in found} == {big}


def test_cross_validation_scores_every_fold(spark, sample):
    folds = sorted(ratings.ratings_cross_validation_rmse(spark, sample, k=3).collect())
    rated = read_table(spark, sample, "ratings").filter("rating IS NOT NULL").count()
    assert [r["fold"] for r in folds] == [1, 2, 3]
    assert all(r["n_train"] + r["n_test"] == rated and 0 < r["n_scored"] <= r["n_test"] for r in folds)
    assert all(0 <= r["rmse"] < float("inf") and r["baseline_rmse"] > 0 for r in folds)


def test_host_shares_sum_to_one(spark, sample):
    shares = [r["share"] for r in logs.host_request_counts(spark, sample).collect()]
    assert sum(shares) == pytest.approx(1.0)


def test_signups_rerun_appends(spark, sample, scratch):
    first = messages.signups_json_to_parquet(spark, sample, table_path=f"{scratch}/t").count()
    second = messages.signups_json_to_parquet(spark, sample, table_path=f"{scratch}/t").count()
    assert second == 2 * first and first > 0


def test_signup_parsing_rules(spark):
    # Made-up sign-up payloads covering each parsing rule.
    values = ['{"name": "Zoë", "age": 17}', '{"name": "Ann", "age": "15"}', '{"name": "Bo", "age": null}',
              '{"name": "Cy"}', '{name: broken', '{"name": "Di", "age": 16.5}', '[1, 2]',
              '{"name": "Ed", "age": 40, "extra": true}', '{"age": 14}', "{'name': 'Fay', 'age': 14}"]
    recs = spark.createDataFrame([(v,) for v in values], "value string")
    from sparkfold.plans.messages import parse_signups
    parsed = {r["name"]: r["age"] for r in parse_signups(recs).collect()}
    assert parsed["Zoë"] == 17 and parsed["Ann"] == 15 and parsed["Bo"] is None
    assert parsed["Cy"] is None and parsed["Di"] is None and parsed["Ed"] == 40
    assert "Fay" not in parsed


def test_naive_bayes_equals_spark_ml(spark, sample, scratch):
    from sparkfold.operators.ml import fit_naive_bayes_vectors
    from sparkfold.sources.files import read_libsvm
    samples = read_table(spark, sample, "svm_samples")
    ours = fit_naive_bayes(samples, num_features=692)
    # The same samples as LIBSVM text, read back with 1-based indices.
    lines = ml.to_libsvm_lines(samples.orderBy("sample_id"))
    lines.coalesce(1).write.text(f"{scratch}/svm")
    ml_model = fit_naive_bayes_vectors(read_libsvm(spark, f"{scratch}/svm", num_features=692))
    pi = ml_model.pi.toArray()
    theta = ml_model.theta.toArray()
    classes = {r["label"]: r for r in ours.classes.collect()}
    for c, row in classes.items():
        assert row["log_prior"] == pytest.approx(pi[int(c)], abs=1e-9)
    for r in ours.weights.collect():
        assert r["log_weight"] == pytest.approx(theta[int(r["label"]), r["feature"] - 1], abs=1e-9)
    for c, row in classes.items():
        seen = {r["feature"] for r in ours.weights.filter(F.col("label") == c).collect()}
        unseen = [j for j in range(1, 693) if j not in seen]
        if unseen:
            assert row["default_log_weight"] == pytest.approx(theta[int(c), unseen[0] - 1], abs=1e-9)


def test_sparse_vector_helper(spark):
    from sparkfold.operators.ml import sparse_vectors
    df = spark.createDataFrame([(1, [1, 3], [2.0, 1.0]), (2, [], [])], "id long, indices array<int>, values array<double>")
    rows = {r["id"]: r["v"] for r in df.select("id", sparse_vectors("indices", "values", 4).alias("v")).collect()}
    assert rows[1].toArray().tolist() == [2.0, 0.0, 1.0, 0.0] and rows[2].numNonzeros() == 0
