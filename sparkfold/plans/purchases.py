"""Customer spending reports in exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.numbers import MONEY_TYPE, money_total, to_cents
from sparkfold.operators.ordering import global_row_number, top_k
from sparkfold.operators.pairs import item_pairs
from sparkfold.operators.tables import left_join_where
from sparkfold.sources.tables import read_table


def spend_per_customer(purchases: DataFrame) -> DataFrame:
    """Exact cents total per customer; NULL when all amounts are NULL."""
    return purchases.groupBy("cust_id").agg(money_total("amount_spent").alias("total_spent"))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Total spent per customer."""
    return spend_per_customer(read_table(spark, folder, "purchases"))


def customer_spend_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked from smallest to largest total (NULL totals last)."""
    totals = spend_per_customer(read_table(spark, folder, "purchases"))
    return global_row_number(totals, [F.col("total_spent").asc_nulls_last(), "cust_id"],
                             name="rank")


def top_spenders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest totals (ties by customer id)."""
    totals = spend_per_customer(read_table(spark, folder, "purchases")).filter(
        F.col("total_spent").isNotNull())
    best = top_k(totals, [F.col("total_spent").desc(), F.col("cust_id").asc()], k)
    return best.select("cust_id", "total_spent", F.col("rank").cast("int"))


def spend_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows and exact revenue per product."""
    return read_table(spark, folder, "purchases").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_purchases"), money_total("amount_spent").alias("revenue"))


def spend_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, purchases and spend per age of the matched person.

    Purchases are reduced to one row per customer before the join, so a
    house account with a large share of rows costs one row, and the join
    moves at most one row per customer.
    """
    per_customer = read_table(spark, folder, "purchases").groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(to_cents("amount_spent")).alias("_total"))
    people = read_table(spark, folder, "people").select(F.col("id").alias("cust_id"), "age")
    matched = per_customer.join(people, "cust_id")
    return matched.groupBy("age").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("_n").cast("bigint").alias("n_purchases"),
        F.sum("_total").cast(MONEY_TYPE).alias("total_spent"))


def purchases_with_profiles(spark: SparkSession, folder: str, min_amount: float = 100.0) -> DataFrame:
    """All purchases; those above ``min_amount`` with the buyer's name and age."""
    purchases = read_table(spark, folder, "purchases").select("cust_id", "item_id", "amount_spent")
    people = read_table(spark, folder, "people").select(F.col("id").alias("cust_id"), "name", "age")
    return left_join_where(purchases, people, ["cust_id"], to_cents("amount_spent") > F.lit(min_amount).cast(MONEY_TYPE))


def spend_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, customers and sales by item and customer age, with all subtotals.

    ``all_items`` and ``all_ages`` mark rows that cover every item or age; a NULL age is
    otherwise an unknown one. Purchases are first summed per customer and item, so the
    customers of a level are counted as rows and never gathered to tell them apart.
    """
    per_item = read_table(spark, folder, "purchases").groupBy("cust_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(to_cents("amount_spent")).alias("_spent"))
    ages = read_table(spark, folder, "people").select(F.col("id").alias("cust_id"), "age")
    per_item = per_item.join(ages, "cust_id", "left")
    per_customer = per_item.groupBy("cust_id", "age").agg(F.sum("_n").alias("_n"), F.sum("_spent").alias("_spent"))
    figures = [F.sum("_n").cast("bigint").alias("n_purchases"), F.count(F.lit(1)).alias("n_customers"),
               F.sum("_spent").cast(MONEY_TYPE).alias("total_spent")]
    all_ages = F.grouping("age").cast("boolean").alias("all_ages")
    items = per_item.groupingSets([["item_id", "age"], ["item_id"]], "item_id", "age").agg(all_ages, *figures).withColumn("all_items", F.lit(False))
    overall = per_customer.groupingSets([["age"], []], "age").agg(all_ages, *figures).withColumn("all_items", F.lit(True))
    return items.unionByName(overall, allowMissingColumns=True).select(
        "all_items", "all_ages", "item_id", "age", "n_purchases", "n_customers", "total_spent")


def bought_together(spark: SparkSession, folder: str, min_customers: int = 10) -> DataFrame:
    """Pairs of items that at least ``min_customers`` customers bought, and how that compares with chance.

    Refunds are no purchases. Items with fewer buyers are left out before pairing.
    """
    bought = (read_table(spark, folder, "purchases").filter("amount_spent IS NULL OR NOT amount_spent < 0")
              .select(F.col("cust_id").alias("user_id"), "item_id").distinct())
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_customers)
    everyone = bought.agg(F.count_distinct("user_id").alias("_all"))
    pairs = (item_pairs(bought.join(buyers, "item_id", "left_semi").withColumn("rating", F.lit(1)), weighted=False, min_users=min_customers)
             .withColumnRenamed("num_pairs", "n_both"))
    named = (pairs.join(buyers.toDF("item1", "n_item1"), "item1").join(buyers.toDF("item2", "n_item2"), "item2")
             .join(F.broadcast(everyone)))
    lift = F.col("n_both").cast("double") * F.col("_all") / (F.col("n_item1").cast("double") * F.col("n_item2"))
    return named.select("item1", "item2", "n_both", "n_item1", "n_item2", lift.alias("lift"))


_CENTS = "CAST(round(amount_spent, 2) AS DECIMAL(18,2))"

CUSTOMER_SPEND_SQL = f"""
SELECT cust_id, CAST(sum({_CENTS}) AS DECIMAL(18,2)) AS total_spent FROM purchases GROUP BY cust_id
"""

CUSTOMER_SPEND_SORTED_SQL = f"""
SELECT cust_id, total_spent, row_number() OVER (ORDER BY total_spent ASC NULLS LAST, cust_id)::BIGINT AS rank
FROM ({CUSTOMER_SPEND_SQL})
"""

TOP_SPENDERS_SQL = f"""
SELECT cust_id, total_spent, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY total_spent DESC, cust_id) AS rank
  FROM ({CUSTOMER_SPEND_SQL}) WHERE total_spent IS NOT NULL
) WHERE rank <= 10
"""

SPEND_BY_ITEM_SQL = f"""
SELECT item_id, count(*)::BIGINT AS n_purchases, CAST(sum({_CENTS}) AS DECIMAL(18,2)) AS revenue
FROM purchases GROUP BY item_id
"""

SPEND_BY_AGE_SQL = f"""
SELECT p.age, count(DISTINCT u.cust_id)::BIGINT AS n_customers, count(*)::BIGINT AS n_purchases,
       CAST(sum({_CENTS}) AS DECIMAL(18,2)) AS total_spent
FROM purchases u JOIN people p ON u.cust_id = p.id GROUP BY p.age
"""

PURCHASES_WITH_PROFILES_SQL = f"""
SELECT u.cust_id, u.item_id, u.amount_spent, p.name, p.age
FROM purchases u LEFT JOIN people p ON u.cust_id = p.id AND {_CENTS} > 100
"""

SPEND_SUBTOTALS_SQL = f"""
SELECT grouping(item_id) = 1 AS all_items, grouping(age) = 1 AS all_ages, item_id, age, count(*)::BIGINT AS n_purchases,
       count(DISTINCT cust_id)::BIGINT AS n_customers, CAST(sum({_CENTS}) AS DECIMAL(18,2)) AS total_spent
FROM purchases u LEFT JOIN people p ON u.cust_id = p.id GROUP BY CUBE (item_id, age) HAVING count(*) > 0
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT cust_id, item_id FROM purchases WHERE amount_spent IS NULL OR amount_spent >= 0),
n AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
p AS (SELECT x.item_id AS item1, y.item_id AS item2, count(*) AS n_both FROM b x JOIN b y ON x.cust_id = y.cust_id AND x.item_id < y.item_id
      GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT item1, item2, n_both, i.n AS n_item1, j.n AS n_item2,
       n_both::DOUBLE * (SELECT count(DISTINCT cust_id) FROM b) / (i.n::DOUBLE * j.n) AS lift
FROM p JOIN n i ON i.item_id = item1 JOIN n j ON j.item_id = item2
"""
