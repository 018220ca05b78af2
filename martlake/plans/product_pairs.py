"""Products that customers often order together, for bundles and shelf plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.baskets import frequent_pairs
from martlake.plans.orders import ORDERS
from martlake.sources.tables import read_source

MIN_SUPPORT = 0.001


def product_pairs(orders: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Product pairs in at least ``min_support`` of all baskets, and how one suggests the other.

    A basket is the set of product ids over all rows of an order number, so
    replayed rows and quantities do not matter.  Orders without a number or
    without a product id do not count.
    """
    lines = orders.filter(F.col("order_number").isNotNull()).select(
        "order_number", F.explode("ordered_products.id").alias("product"))
    pairs = frequent_pairs(lines, "order_number", "product", min_support)
    a_to_b = F.col("together") / F.col("baskets_a")
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                        F.col("together").alias("orders_together"), a_to_b.alias("confidence_a_to_b"),
                        (F.col("together") / F.col("baskets_b")).alias("confidence_b_to_a"),
                        (a_to_b / (F.col("baskets_b") / F.col("baskets"))).alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs of the order feed that share at least a thousandth of all baskets."""
    return product_pairs(read_source(spark, source_dir, ORDERS))


FREQUENT_PRODUCT_PAIRS_SQL = """
WITH items AS (
  SELECT DISTINCT order_number, item.id AS id
  FROM (SELECT order_number, unnest(ordered_products) AS item FROM order_feed WHERE order_number IS NOT NULL)
  WHERE item.id IS NOT NULL),
baskets AS (SELECT count(DISTINCT order_number) AS n FROM items),
single AS (SELECT id, count(*) AS n FROM items GROUP BY id),
pairs AS (
  SELECT a.id AS a, b.id AS b, count(*) AS n
  FROM items a JOIN items b ON a.order_number = b.order_number AND a.id < b.id GROUP BY a.id, b.id)
SELECT a AS product_a, b AS product_b, pairs.n AS orders_together,
       pairs.n / sa.n AS confidence_a_to_b, pairs.n / sb.n AS confidence_b_to_a,
       (pairs.n / sa.n) / (sb.n / baskets.n) AS lift
FROM pairs JOIN single sa ON sa.id = a JOIN single sb ON sb.id = b CROSS JOIN baskets
WHERE 1000 * pairs.n >= baskets.n
"""
