from collections import Counter
from glob import glob
from itertools import combinations

import pyarrow as pa

from sparkfold.operators import pairs
from sparkfold.operators.ratings import item_similarity
from sparkfold.plans import ratings
from sparkfold.plans.purchases import bought_together
from sparkfold.plans.ratings import item_based_recommendations
from sparkfold.sources.tables import SCHEMAS

SCHEMA = "user_id long, item_id long, rating int"


def _expected(rows):
    sums = {}
    for user in {r[0] for r in rows}:
        for (i, x), (j, y) in combinations(sorted(r[1:] for r in rows if r[0] == user), 2):
            sums.setdefault((i, j), Counter()).update(n=1, xy=x * y, xx=x * x, yy=y * y)
    return sorted((*pair, s["n"], s["xy"], s["xx"], s["yy"]) for pair, s in sums.items())


def test_item_pairs_equal_brute_force(spark):
    # One user has every item; ids are negative or need all 64 bits.
    ids = [-5, 0, 1 << 62, *range(10, 100)]
    rows = [(1, i, n % 6) for n, i in enumerate(ids)] + [(u, i, (u + n) % 6) for u in range(2, 40) for n, i in enumerate(ids) if (u * n) % 7 == 1]
    current = spark.createDataFrame(rows, SCHEMA)
    expected = _expected(rows)
    assert sorted(map(tuple, pairs.item_pairs(current).collect())) == expected
    often = pairs.item_pairs(current, weighted=False, min_users=5)
    assert sorted(map(tuple, often.collect())) == [r[:3] for r in expected if r[2] >= 5]


def test_crowds_hold_whole_users(monkeypatch):
    monkeypatch.setattr(pairs, "CROWD", 4)
    monkeypatch.setattr(pairs, "CELLS", 3)
    rows = [(u, i, (u + i) % 6) for u in range(1, 9) for i in range(1, 3 + u % 5)]
    batches = [pa.RecordBatch.from_pydict({"user_id": [u], "item_id": [i], "rating": [r], "block": pa.array([0], pa.int32())}) for u, i, r in rows]
    packed = list(pairs._pack(iter(batches)))
    assert len(packed) > 2
    found = pairs._compare(True, 1)((pa.scalar(0), pa.scalar(0)), iter(packed))
    assert sorted(tuple(row.values()) for batch in found for row in batch.to_pylist()) == _expected(rows)


def test_similarity_moves_no_sums_of_pairs(spark):
    current = spark.createDataFrame([(1, 10, 3), (1, 20, 4)], SCHEMA)
    plan = item_similarity(current)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item1" not in plan


def test_preferred_items_equal_brute_force(spark):
    rated = {(u, i): (u + i) % 6 for u in range(1, 30) for i in range(1, 25) if (u * i) % 5 in (1, 2)}
    alike = {(i, j): 0.97 + (i * j % 29) / 1000 for i in range(1, 25) for j in range(1, 25) if i != j and (i + j) % 3}
    expected = {}
    for (user, item), rating in rated.items():
        for (known, other), score in alike.items():
            if known == item and (user, other) not in rated:
                expected[user, other] = expected.get((user, other), 0) + score * rating
    current = spark.createDataFrame([(*key, rating) for key, rating in rated.items()], SCHEMA)
    ties = spark.createDataFrame([(*key, score) for key, score in alike.items()], "item_id long, other long, score double")
    for k in (1, 100):
        found = {(r[0], r[1]): r[2] for r in pairs.preferred_items(current, ties, k).collect()}
        assert all(abs(value - expected[key]) < 1e-9 for key, value in found.items())
        for user in {u for u, _ in expected}:
            mine = sorted((key for key in expected if key[0] == user), key=lambda key: (-round(expected[key], 6), key[1]))
            assert set(mine[:k]) <= found.keys()


def test_recommendations_move_no_products_of_ratings_and_similarities(spark, data_root):
    plan = item_based_recommendations(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "LeftAnti" not in plan


def test_baskets_move_no_pairs(spark, data_root):
    plan = bought_together(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "rating2" not in plan


def test_export_is_split_into_ordered_files(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(ratings, "EXPORT_ROWS", 500)
    rows = ratings.similar_items_export(spark, f"{data_root}/sf0.001", f"{scratch}/out").count()
    files = [[tuple(map(int, line.split(",")[:2])) for line in open(name)] for name in sorted(glob(f"{scratch}/out/part-*"))]
    written = [pair for lines in files for pair in lines]
    assert len(written) == rows and written == sorted(written)
    assert len(files) > 1 and max(map(len, files)) < rows / 2


def test_export_counts_pairs_as_it_keeps_them(spark, tables, scratch, monkeypatch):
    # Ratings of 0 have no score; one user has no rating and one a missing item.
    folder = tables("ratings", [(1, 10, 0, 1), (1, 20, 4, 1), (1, 30, 3, 1), (2, 10, None, 1), (2, 20, 5, 1), (3, None, 5, 1)], SCHEMAS["ratings"])
    monkeypatch.setattr(ratings, "EXPORT_ROWS", 2)
    with monkeypatch.context() as patched:
        patched.setattr(type(spark.range(1)), "count", None)
        found = ratings.similar_items_export(spark, folder, f"{scratch}/out")
    assert sorted(map(tuple, found.collect())) == [(10, 20, None, 1), (10, 30, None, 1), (20, 30, 1.0, 1)]
    assert len(glob(f"{scratch}/out/part-*")) == 2


def test_export_of_no_ratings(spark, tables):
    assert ratings.similar_items_export(spark, tables("ratings", [], SCHEMAS["ratings"])).collect() == []
