"""Ratings reports, clean-up, splits and item similarity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import ratings as R
from sparkfold.operators.ml import als_predict, als_recommend, fit_als
from sparkfold.operators.ordering import global_row_number, top_k, top_k_per_group
from sparkfold.operators.pairs import preferred_items
from sparkfold.operators.sketches import approx_distinct
from sparkfold.operators.splits import k_fold, user_holdout
from sparkfold.operators.tables import load_changes
from sparkfold.session import scratch_path
from sparkfold.sources.files import write_sorted_text
from sparkfold.sources.tables import SCHEMAS, read_table


def _ratings(spark, folder):
    return read_table(spark, folder, "ratings")


def _current(spark, folder):
    return R.latest_ratings(_ratings(spark, folder))


def _titles(spark, folder):
    return R.title_dictionary(read_table(spark, folder, "titles"))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per rating value (NULL is a group), read with the declared schema."""
    ratings = spark.read.schema(SCHEMAS["ratings"]).parquet(f"{folder}/ratings.parquet")
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def popular_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per item, ranked from least to most rated (ties by item id)."""
    counts = _ratings(spark, folder).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return global_row_number(counts, ["n_ratings", "item_id"], name="rank")


def popular_items_named(spark: SparkSession, folder: str, k: int = 10,
                        names: DataFrame | None = None) -> DataFrame:
    """The ``k`` most rated items with their titles (ties by item id)."""
    counts = _ratings(spark, folder).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    best = top_k(counts, [F.col("n_ratings").desc(), F.col("item_id").asc()], k)
    titles = names if names is not None else _titles(spark, folder)
    return (best.join(titles, "item_id", "left")
            .select("item_id", "title", "n_ratings", F.col("rank").cast("int")))


def popular_items_named_udf(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """:func:`popular_items_named` with titles looked up by a broadcast-dictionary UDF.

    Only the titles of the ``k`` ranked items enter the dictionary.
    """
    from sparkfold.operators.udfs import dictionary_lookup
    counts = _ratings(spark, folder).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    best = top_k(counts, [F.col("n_ratings").desc(), F.col("item_id").asc()], k)
    titles = _titles(spark, folder).join(best.select("item_id"), "item_id", "left_semi")
    lookup = dictionary_lookup(spark, titles, "item_id", "title", k)
    return best.select("item_id", lookup(F.col("item_id")).alias("title"), "n_ratings",
                       F.col("rank").cast("int"))


def title_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """One title per item: the greatest non-NULL title."""
    return _titles(spark, folder)


def lookup_titles(spark: SparkSession, folder: str,
                  ids: Sequence[int] = (1, 2, 3, 3, 5, 999999999)) -> DataFrame:
    """Dictionary rows whose item id is in ``ids``, in one semi join."""
    wanted = spark.createDataFrame([(int(i),) for i in ids], "item_id bigint")
    return read_table(spark, folder, "titles").join(wanted, "item_id", "left_semi")


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The current rating of every (user, item)."""
    return _current(spark, folder)


def distinct_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with exact repeat rows removed."""
    return _ratings(spark, folder).distinct()


def limit_rows(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Any ``n`` ratings rows, for previews."""
    return _ratings(spark, folder).limit(n)


def item_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: users with a current rating, their mean rating, and the title."""
    stats = _current(spark, folder).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("avg_rating"))
    return (stats.join(_titles(spark, folder), "item_id", "left")
            .select("item_id", "title", "n_users", "avg_rating"))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: rows, distinct items, mean rating and first/last rating time."""
    return _ratings(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("avg_rating"),
        F.timestamp_seconds(F.min("rated_at")).alias("first_at"),
        F.timestamp_seconds(F.max("rated_at")).alias("last_at"))


def ratings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean rating per UTC calendar month."""
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / F.lit(86400)).cast("int"))
    month_start = F.timestamp_seconds(F.unix_date(F.trunc(day, "MM")).cast("bigint") * 86400)
    return (_ratings(spark, folder).groupBy(month_start.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("avg_rating")))


def items_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's distinct rated items as one ascending list.

    ``collect_set`` merges partial sets before the shuffle, so repeated and
    re-rated rows collapse map-side and a list is bounded by the item count.
    """
    return (_ratings(spark, folder).groupBy("user_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
            .withColumn("n_items", F.size("items")))


def approx_item_raters(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per item (HyperLogLog++)."""
    return _ratings(spark, folder).groupBy("item_id").agg(
        approx_distinct("user_id", rsd).cast("bigint").alias("n_users_approx"))


def co_rated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every item pair one user rated, with both current ratings."""
    return R.co_rated_pairs(_current(spark, folder))


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity and co-rater count of every co-rated item pair."""
    return R.item_similarity(_current(spark, folder))


def similar_items(spark: SparkSession, folder: str, item: int = 1, min_score: float = 0.97,
                  min_pairs: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` items most like ``item`` above the score and co-rater thresholds."""
    return R.similar_items(_current(spark, folder), _titles(spark, folder), item,
                           min_score, min_pairs, k)


def similar_items_cluster(spark: SparkSession, folder: str, item: int = 1,
                          min_score: float = 0.97, min_pairs: int = 1000,
                          k: int = 50) -> DataFrame:
    """The large-data preset of :func:`similar_items`; ``folder`` may be any URI."""
    return similar_items(spark, folder, item, min_score, min_pairs, k)


# Pairs that one task sorts and writes.
EXPORT_ROWS = 1_000_000


def similar_items_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every pair similarity as text ordered by pair, and return what was written.

    Lines are ``item1,item2,score,num_pairs`` with an empty score for a zero
    norm. The returned rows are parsed back from the written files. The pairs are kept
    in a table first, because sorting reads them twice, and counted as they are written;
    a file gets about ``EXPORT_ROWS``.
    """
    target, table = out or scratch_path(spark, "similarity-export"), scratch_path(spark, "similarities")
    written = Observation()
    R.item_similarity(_current(spark, folder)).observe(written, F.count(F.lit(1)).alias("n")).write.parquet(table)
    sims = spark.read.parquet(table)
    write_sorted_text(sims, ["item1", "item2"], target, files=written.get.get("n", 0) // EXPORT_ROWS + 1)
    back = spark.read.text(target)
    parts = F.split("value", ",", -1)
    return back.select(F.get(parts, 0).cast("bigint").alias("item1"),
                       F.get(parts, 1).cast("bigint").alias("item2"),
                       F.nullif(F.get(parts, 2), F.lit("")).try_cast("double").alias("score"),
                       F.get(parts, 3).cast("bigint").alias("num_pairs"))


def user_holdout_split(spark: SparkSession, folder: str, start: int = 1, stop: int = 10,
                       max_test: int = 100000) -> DataFrame:
    """Each user's first ratings go to test up to a global cap; the rest to train."""
    split = user_holdout(_ratings(spark, folder), start, stop, max_test)
    return split.select("user_id", "item_id", "rating", "rated_at", "position", "split")


def k_fold_split(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every rating with its fold among ``k`` contiguous folds of time order."""
    order = ["rated_at", "user_id", "item_id", F.col("rating").asc_nulls_first()]
    return k_fold(_ratings(spark, folder), order, k).select(
        "user_id", "item_id", "rating", "rated_at", "fold")


def als_recommendations(spark: SparkSession, folder: str, users: Sequence[int] = (1, 2, 3),
                        k: int = 10, seed: int = 42) -> DataFrame:
    """Top-``k`` titles for ``users`` from a rank-10 factorisation of current ratings."""
    current = _current(spark, folder)
    if current.isEmpty():
        return spark.createDataFrame(
            [], "user_id bigint, item_id bigint, title string, score double, rank int")
    model = fit_als(current, rank=10, max_iter=5, reg=0.01, seed=seed)
    wanted = spark.createDataFrame([(int(u),) for u in users], "user_id bigint")
    known = wanted.join(current.select("user_id").distinct(), "user_id", "left_semi")
    return als_recommend(model, known, _titles(spark, folder), k)


def als_holdout_rmse(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Held-out RMSE of the factorisation next to a predict-the-mean baseline."""
    # The split reads two frozen numberings, so re-reading it is cheap and
    # gives the same rows every time.
    split = user_holdout(_current(spark, folder), 1, 10, 100000)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    if train.isEmpty():
        return spark.createDataFrame([(0, None, None)], "n_scored bigint, rmse double, baseline_rmse double")
    model = fit_als(train, rank=10, max_iter=5, reg=0.01, seed=seed)
    mean = train.agg(F.avg("rating").alias("m")).first()["m"]
    scored = als_predict(model, test)
    err = F.col("rating") - F.col("prediction")
    base = F.col("rating") - F.lit(mean)
    return scored.agg(F.count(F.lit(1)).alias("n_scored"),
                      F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.sqrt(F.avg(base * base)).alias("baseline_rmse"))


def ratings_cross_validation_rmse(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Held-out error of the factorisation on each fold of time order, next to that of a constant guess.

    Every fold is scored by a model fitted on the other folds. Rows whose user or item
    the model has not met are not scored; both errors are NULL where no row is.
    """
    rated = k_fold_split(spark, folder, k).filter("rating IS NOT NULL")
    sizes = {r["fold"]: r["count"] for r in rated.groupBy("fold").count().collect()}
    reports = []
    for fold in range(1, k + 1):
        n_test = sizes.get(fold, 0)
        n_train = sum(sizes.values()) - n_test
        head = [F.lit(fold).alias("fold"), F.lit(n_train).cast("bigint").alias("n_train"), F.lit(n_test).cast("bigint").alias("n_test")]
        if not n_train or not n_test:
            reports.append(spark.range(1).select(*head, F.lit(0).cast("bigint").alias("n_scored"),
                                                 F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("double").alias("baseline_rmse")))
            continue
        train = rated.filter(F.col("fold") != fold)
        model = fit_als(train, rank=10, max_iter=5, reg=0.01, seed=seed)
        mean = train.agg(F.avg("rating").alias("m")).first()["m"]
        error, base = F.col("rating") - F.col("prediction"), F.col("rating") - F.lit(mean)
        scored = als_predict(model, rated.filter(F.col("fold") == fold))
        reports.append(scored.agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(error * error)).alias("rmse"),
                                  F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
                       .select(*head, "n_scored", "rmse", "baseline_rmse"))
    return reduce(DataFrame.unionByName, reports)


def item_based_recommendations(spark: SparkSession, folder: str, min_score: float = 0.97,
                               min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Up to ``k`` titles for every user, from the similarity of items to those they rated.

    An item's preference is the sum of similarity times rating over the user's rated
    items that are like it; it is compared after rounding to 6 decimals.
    """
    current = _current(spark, folder)
    alike = R.item_similarity(current, min_pairs + 1).filter(F.col("score") > min_score)
    alike = alike.select(F.explode(F.array(F.struct(F.col("item1").alias("item_id"), F.col("item2").alias("other"), "score"),
                                           F.struct(F.col("item2").alias("item_id"), F.col("item1").alias("other"), "score"))).alias("_p")).select("_p.*")
    best = top_k_per_group(preferred_items(current, alike, k), ["user_id"], [F.round("preference", 6).desc(), F.col("item_id").asc()], k)
    return (best.join(_titles(spark, folder), "item_id", "left")
            .select("user_id", "item_id", "title", "preference", F.col("rank").cast("int")))


def genre_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, raters, mean rating and most-rated title of every genre and UTC year.

    A rating counts once in each genre that any titles row of its item names.
    """
    genres = (read_table(spark, folder, "titles").select("item_id", F.explode(F.split("genres", r"\|")).alias("genre"))
              .filter("genre != ''").distinct())
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / F.lit(86400)).cast("int"))
    rated = _current(spark, folder).select("user_id", "item_id", "rating", F.year(day).alias("year")).join(genres, "item_id")
    totals = rated.groupBy("genre", "year").agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                                                F.avg("rating").alias("avg_rating"))
    top = (rated.groupBy("genre", "year", "item_id").agg(F.count(F.lit(1)).alias("n")).groupBy("genre", "year")
           .agg(F.max(F.struct("n", -F.col("item_id")))["col2"].alias("_top")))
    return (totals.join(top, ["genre", "year"]).withColumn("item_id", -F.col("_top")).join(_titles(spark, folder), "item_id", "left")
            .select("genre", "year", "n_ratings", "n_users", "avg_rating", F.col("item_id").alias("top_item_id"), F.col("title").alias("top_title")))


# Reference SQL (DuckDB) for the exact reports above.
_CURRENT_SQL = """
WITH cur AS (
  SELECT user_id, item_id, arg_max(rating, rated_at * 16 + rating) AS rating, max(rated_at) AS rated_at
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id
), titles_one AS (
  SELECT item_id, max(title) AS title FROM titles WHERE title IS NOT NULL GROUP BY item_id
)
"""

RATING_HISTOGRAM_SQL = "SELECT rating, count(*)::BIGINT AS n FROM ratings GROUP BY rating"

POPULAR_ITEMS_SQL = """
SELECT item_id, n_ratings, row_number() OVER (ORDER BY n_ratings, item_id)::BIGINT AS rank
FROM (SELECT item_id, count(*)::BIGINT AS n_ratings FROM ratings GROUP BY item_id)
"""

POPULAR_ITEMS_NAMED_SQL = _CURRENT_SQL + """
, c AS (SELECT item_id, count(*)::BIGINT AS n_ratings FROM ratings GROUP BY item_id)
SELECT c.item_id, t.title, c.n_ratings, r::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY n_ratings DESC, item_id) AS r FROM c
) c LEFT JOIN titles_one t USING (item_id) WHERE r <= 10
"""

TITLE_DICTIONARY_SQL = """
SELECT item_id, max(title) AS title FROM titles WHERE title IS NOT NULL GROUP BY item_id
"""

LOOKUP_TITLES_SQL = """
SELECT * FROM titles WHERE item_id IN (1, 2, 3, 5, 999999999)
"""

LATEST_RATINGS_SQL = _CURRENT_SQL + "SELECT user_id, item_id, rating::INTEGER AS rating, rated_at FROM cur"

DISTINCT_RATINGS_SQL = "SELECT DISTINCT * FROM ratings"

ITEM_RATING_STATS_SQL = _CURRENT_SQL + """
SELECT c.item_id, t.title, count(*)::BIGINT AS n_users, avg(c.rating)::DOUBLE AS avg_rating
FROM cur c LEFT JOIN titles_one t USING (item_id) GROUP BY c.item_id, t.title
"""

USER_RATING_STATS_SQL = """
SELECT user_id, count(*)::BIGINT AS n_rows, count(DISTINCT item_id)::BIGINT AS n_items,
       avg(rating)::DOUBLE AS avg_rating, to_timestamp(min(rated_at)) AT TIME ZONE 'UTC' AS first_at,
       to_timestamp(max(rated_at)) AT TIME ZONE 'UTC' AS last_at
FROM ratings GROUP BY user_id
"""

RATINGS_BY_MONTH_SQL = """
SELECT date_trunc('month', to_timestamp(rated_at) AT TIME ZONE 'UTC') AS month,
       count(*)::BIGINT AS n_rows, avg(rating)::DOUBLE AS avg_rating
FROM ratings GROUP BY 1
"""

ITEMS_PER_USER_SQL = """
SELECT user_id, list_sort(list(DISTINCT item_id)) AS items, count(DISTINCT item_id)::INTEGER AS n_items
FROM ratings GROUP BY user_id
"""

CO_RATED_PAIRS_SQL = _CURRENT_SQL + """
SELECT a.user_id, a.item_id AS item1, b.item_id AS item2, a.rating::INTEGER AS rating1,
       b.rating::INTEGER AS rating2
FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.item_id < b.item_id
"""

ITEM_SIMILARITY_SQL = _CURRENT_SQL + """
, s AS (
  SELECT a.item_id AS item1, b.item_id AS item2, count(*)::BIGINT AS num_pairs,
         sum(a.rating * b.rating)::BIGINT AS sxy, sum(a.rating * a.rating)::BIGINT AS sxx,
         sum(b.rating * b.rating)::BIGINT AS syy
  FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY 1, 2
)
SELECT item1, item2,
       CASE WHEN sqrt(sxx::DOUBLE) * sqrt(syy::DOUBLE) = 0 THEN NULL
            ELSE sxy::DOUBLE / (sqrt(sxx::DOUBLE) * sqrt(syy::DOUBLE)) END AS score,
       num_pairs
FROM s
"""

SIMILAR_ITEMS_SQL = _CURRENT_SQL + """
, s AS (
  SELECT a.item_id AS item1, b.item_id AS item2, count(*)::BIGINT AS num_pairs,
         sum(a.rating * b.rating)::BIGINT AS sxy, sum(a.rating * a.rating)::BIGINT AS sxx,
         sum(b.rating * b.rating)::BIGINT AS syy
  FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.item_id < b.item_id
  WHERE a.item_id = 1 OR b.item_id = 1
  GROUP BY 1, 2
), cand AS (
  SELECT CASE WHEN item1 = 1 THEN item2 ELSE item1 END AS item_id,
         CASE WHEN sqrt(sxx::DOUBLE) * sqrt(syy::DOUBLE) = 0 THEN NULL
              ELSE sxy::DOUBLE / (sqrt(sxx::DOUBLE) * sqrt(syy::DOUBLE)) END AS score,
         num_pairs AS strength
  FROM s
)
SELECT c.item_id, t.title, c.score, c.strength, c.rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, strength DESC, item_id) AS rank
  FROM cand WHERE score > 0.97 AND strength > 50
) c LEFT JOIN titles_one t USING (item_id) WHERE c.rank <= 10
"""

SIMILAR_ITEMS_CLUSTER_SQL = SIMILAR_ITEMS_SQL.replace("strength > 50", "strength > 1000").replace(
    "c.rank <= 10", "c.rank <= 50")

SIMILAR_ITEMS_EXPORT_SQL = ITEM_SIMILARITY_SQL

K_FOLD_SPLIT_SQL = """
WITH n AS (SELECT count(*) AS n FROM ratings),
r AS (SELECT *, row_number() OVER (ORDER BY rated_at, user_id, item_id, rating NULLS FIRST) AS rn FROM ratings)
SELECT user_id, item_id, rating, rated_at,
  CASE WHEN rn <= (n % 5) * (n // 5 + 1) THEN (rn - 1) // (n // 5 + 1) + 1
       ELSE (n % 5) + (rn - (n % 5) * (n // 5 + 1) - 1) // (n // 5) + 1 END::INTEGER AS fold
FROM r, n
"""

USER_HOLDOUT_SPLIT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id, rating NULLS FIRST) AS position
  FROM ratings
), c AS (
  SELECT *, CASE WHEN position BETWEEN 1 AND 10
                 THEN row_number() OVER (PARTITION BY position BETWEEN 1 AND 10 ORDER BY user_id, position) END AS taken
  FROM r
)
SELECT user_id, item_id, rating, rated_at, position::BIGINT AS position,
       CASE WHEN taken IS NOT NULL AND taken <= 100000 THEN 'test' ELSE 'train' END AS split
FROM c
"""

ITEM_BASED_RECOMMENDATIONS_SQL = ITEM_SIMILARITY_SQL.replace("SELECT item1, item2,\n", ", sims AS (SELECT item1, item2,\n") + """
), alike AS (
  SELECT item1 AS item_id, item2 AS other, score FROM sims WHERE score > 0.97 AND num_pairs > 50
  UNION ALL SELECT item2, item1, score FROM sims WHERE score > 0.97 AND num_pairs > 50
), p AS (
  SELECT c.user_id, a.other AS item_id, sum(a.score * c.rating) AS preference
  FROM cur c JOIN alike a USING (item_id) GROUP BY 1, 2
), r AS (
  SELECT p.*, row_number() OVER (PARTITION BY user_id ORDER BY round(preference, 6) DESC, item_id) AS rank
  FROM p ANTI JOIN cur USING (user_id, item_id)
)
SELECT user_id, item_id, title, preference, rank::INTEGER AS rank FROM r LEFT JOIN titles_one USING (item_id) WHERE rank <= 10
"""

GENRE_TRENDS_SQL = _CURRENT_SQL + """
, g AS (
  SELECT DISTINCT item_id, genre FROM (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM titles) WHERE genre <> ''
), r AS (
  SELECT genre, year(to_timestamp(rated_at) AT TIME ZONE 'UTC')::INTEGER AS year, item_id, user_id, rating FROM cur JOIN g USING (item_id)
), tops AS (
  SELECT genre, year, item_id, row_number() OVER (PARTITION BY genre, year ORDER BY count(*) DESC, item_id) AS place
  FROM r GROUP BY genre, year, item_id
), totals AS (
  SELECT genre, year, count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users, avg(rating)::DOUBLE AS avg_rating
  FROM r GROUP BY genre, year
)
SELECT genre, year, n_ratings, n_users, avg_rating, item_id AS top_item_id, title AS top_title
FROM totals JOIN tops USING (genre, year) LEFT JOIN titles_one USING (item_id) WHERE place = 1
"""


def ratings_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ratings added, removed or changed between two loads, repeated rows included."""
    changes = load_changes(old, new, ["user_id", "item_id", "rated_at"], "rating")
    return changes.withColumnsRenamed({"old_values": "old_ratings", "new_values": "new_ratings"})


RATINGS_LOAD_CHANGES_SQL = """
WITH o AS (SELECT user_id, item_id, rated_at, list_sort(list(rating), 'ASC', 'NULLS FIRST') AS old_ratings FROM ratings WHERE rated_at < 1735689600 GROUP BY ALL),
c AS (SELECT DISTINCT user_id, item_id, greatest(rating, 1) AS rating, rated_at FROM ratings WHERE rating IS NOT NULL),
n AS (SELECT user_id, item_id, rated_at, list_sort(list(rating)) AS new_ratings FROM c GROUP BY ALL),
b AS (SELECT user_id, item_id, rated_at, coalesce(old_ratings, []) AS old_ratings, coalesce(new_ratings, []) AS new_ratings
      FROM o FULL JOIN n USING (user_id, item_id, rated_at))
SELECT user_id, item_id, rated_at, CASE WHEN len(old_ratings) = 0 THEN 'added' WHEN len(new_ratings) = 0 THEN 'removed' ELSE 'changed' END AS change,
       old_ratings, new_ratings
FROM b WHERE old_ratings IS DISTINCT FROM new_ratings
"""
