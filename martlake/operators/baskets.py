"""Items that occur together in many baskets.

A pair can only be frequent if both its items are, so rare items go before any
pair is formed.  At most ``mean basket size / min_support`` items remain, which
bounds what a basket can hold, whatever its size was.

Ordinary baskets then emit their pairs.  The largest ones, fewer than half as
many as a frequent pair needs, do not: a pair must also reach half that number
in ordinary baskets, so only such pairs are looked up in the large ones.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import shared_dir


def frequent_pairs(lines: DataFrame, basket: str, item: str, min_support: float) -> DataFrame:
    """Pairs of different items that share at least ``min_support`` of all baskets.

    ``lines`` has a row per basket and item; repeats count once and rows with a
    NULL are left out.  Returns ``item_a`` < ``item_b`` (code point order),
    ``together``, and per item and in all the number of baskets: ``baskets_a``,
    ``baskets_b`` and ``baskets``.
    """
    shared_dir(lines.sparkSession)  # names the folder of the checkpoints
    held = lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct().checkpoint()
    baskets = held.select("basket").distinct().count()
    least = max(1, ceil(Fraction(str(min_support)) * baskets))
    items = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least).checkpoint()
    sets = (held.join(items.select("item"), "item").groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("items")).filter(F.size("items") > 1).checkpoint())
    limit = _ordinary_size(sets, (least - 1) // 2)

    small = sets.filter(F.size("items") <= limit).select("items", F.posexplode("items").alias("at", "item_a"))
    later = F.expr("slice(items, at + 2, size(items))")
    counted = (small.select("item_a", F.explode(later).alias("item_b"))
               .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")))
    large = sets.filter(F.size("items") > limit).select("basket", F.explode("items").alias("item"))
    # Large baskets number at most (least - 1) // 2, so the rest must come from ordinary ones.
    candidates = counted.filter(F.col("together") >= least - (least - 1) // 2).checkpoint()
    found = (candidates.select("item_a", "item_b")
             .join(large.withColumnRenamed("item", "item_a"), "item_a")
             .join(large.withColumnRenamed("item", "item_b"), ["basket", "item_b"])
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")))
    total = (candidates.unionByName(found).groupBy("item_a", "item_b")
             .agg(F.sum("together").alias("together")).filter(F.col("together") >= least))
    a, b = (items.select(F.col("item").alias(f"item_{x}"), F.col("n").alias(f"baskets_{x}")) for x in "ab")
    return total.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "together", "baskets_a", "baskets_b", F.lit(baskets).cast("long").alias("baskets"))


def _ordinary_size(sets: DataFrame, most_large: int) -> int:
    """The smallest size that at most ``most_large`` baskets exceed."""
    sizes = sets.groupBy(F.size("items").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    larger = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = sizes.withColumn("larger", larger).filter(F.col("larger") <= most_large).agg(F.min("size")).first()[0]
    return found or 0
