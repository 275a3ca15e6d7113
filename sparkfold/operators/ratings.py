"""Rating clean-up and item-to-item cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.ordering import top_k
from sparkfold.operators.pairs import item_pairs


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, item_id).

    NULL ratings are ignored. The current row is the one with the greatest
    ``rated_at``; among rows tied on it, the highest rating. ``max`` over a
    (rated_at, rating) struct is algebraic, so duplicates collapse in the
    map-side partial aggregate before any shuffle.
    """
    latest = (ratings.filter(F.col("rating").isNotNull())
              .groupBy("user_id", "item_id")
              .agg(F.max(F.struct("rated_at", "rating")).alias("_cur")))
    return latest.select("user_id", "item_id", F.col("_cur.rating").alias("rating"),
                         F.col("_cur.rated_at").alias("rated_at"))


def title_dictionary(titles: DataFrame) -> DataFrame:
    """One title per item: the greatest non-NULL title in code-point order."""
    return (titles.filter(F.col("title").isNotNull())
            .groupBy("item_id").agg(F.max("title").alias("title")))


# Ratings of one user that are paired within one block.
BLOCK = 1000


def _in_blocks(current: DataFrame) -> DataFrame:
    """Ratings dealt to pairs of blocks ``(_low, _high)`` of their user.

    A user with n ratings has ``ceil(n / BLOCK)`` blocks of items, and each rating
    goes to every pair that its own block is part of.
    """
    many = (current.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks"))
            .filter("_blocks > 1"))
    dealt = (current.join(many, "user_id", "left")
             .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
             .withColumn("_block", F.pmod(F.xxhash64("item_id"), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return dealt.select("user_id", F.least("_block", "_other").alias("_low"),
                        F.greatest("_block", "_other").alias("_high"), "_block", "item_id", "rating")


def co_rated_pairs(current: DataFrame) -> DataFrame:
    """Every (user, item1 < item2) pair of items one user rated, with both ratings.

    ``current`` must hold one row per (user_id, item_id). The self-join is on
    the user with the ``item1 < item2`` residual inside the join, so no pair is
    formed twice or with itself. A user's items are paired block by block, so the
    pairs of a user with very many ratings are spread over many tasks.
    """
    dealt = _in_blocks(current)
    left = dealt.withColumnsRenamed({"item_id": "item1", "rating": "rating1"})
    right = dealt.toDF("_user", "_low2", "_high2", "_block2", "item2", "rating2")
    # Items of one block meet in every pair that the block is part of; only its own counts.
    once = (F.col("_block") != F.col("_block2")) | (F.col("_low") == F.col("_high"))
    joined = left.join(right, (F.col("user_id") == F.col("_user")) & (F.col("_low") == F.col("_low2"))
                       & (F.col("_high") == F.col("_high2")) & (F.col("item1") < F.col("item2")) & once)
    return joined.select("user_id", "item1", "item2", "rating1", "rating2")


def _cosine(sxy, sxx, syy):
    # sqrt(sum x^2) * sqrt(sum y^2); a zero norm gives NULL rather than an error.
    return F.try_divide(sxy.cast("double"),
                        F.sqrt(sxx.cast("double")) * F.sqrt(syy.cast("double")))


def item_similarity(current: DataFrame, min_pairs: int = 1) -> DataFrame:
    """Cosine similarity of every item pair that at least ``min_pairs`` users rated both.

    All three sums run over the common users only, with no mean-centring. They are
    integers, so they are exact in any order.
    """
    return item_pairs(current, min_users=min_pairs).select(
        "item1", "item2", _cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"), "num_pairs")


def similar_items(current: DataFrame, names: DataFrame, item: int, min_score: float = 0.97,
                  min_pairs: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` items most similar to ``item``, named, best first.

    Only pairs containing ``item`` are ever formed: the item's raters are
    joined to their other ratings, so the work is linear in those users'
    ratings instead of quadratic over all users. Scores equal those of
    :func:`item_similarity` exactly (the sums are integers and the product of
    the two norms is commutative).
    """
    target = current.filter(F.col("item_id") == F.lit(item)).select(
        "user_id", F.col("rating").alias("_x"))
    others = current.filter(F.col("item_id") != F.lit(item)).select(
        F.col("user_id").alias("_user"), F.col("item_id").alias("other"),
        F.col("rating").alias("_y"))
    joined = target.join(others, F.col("user_id") == F.col("_user"))
    x, y = F.col("_x"), F.col("_y")
    agg = joined.groupBy("other").agg(
        F.count(F.lit(1)).alias("strength"),
        F.sum(x * y).alias("_sxy"), F.sum(x * x).alias("_sxx"), F.sum(y * y).alias("_syy"))
    scored = agg.select(F.col("other").alias("item_id"),
                        _cosine(F.col("_sxy"), F.col("_sxx"), F.col("_syy")).alias("score"),
                        "strength")
    candidates = scored.filter((F.col("score") > F.lit(min_score))
                               & (F.col("strength") > F.lit(min_pairs)))
    best = top_k(candidates, [F.col("score").desc(), F.col("strength").desc(),
                              F.col("item_id").asc()], k)
    named = best.join(names.select("item_id", "title"), "item_id", "left")
    return named.select("item_id", "title", "score", "strength",
                        F.col("rank").cast("int").alias("rank"))
