"""Connected components of a link table, by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component`` for every node that has a link.  Each
    round points every node to the smallest label around it and then to that
    label's own label, so long chains shrink by half.  Links between nodes that
    already share a label are dropped, which leaves few rows for later rounds.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    labels = None  # node -> root, over all rounds
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Every node follows its smallest neighbour if that is smaller than itself.
        parents = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("root"))
        parents = _to_roots(stored(parents, "parents"))
        if labels is None:
            labels = parents
        else:
            moved = parents.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
            labels = stored(labels.join(moved, "root", "left")
                            .select("node", F.coalesce("new_root", "root").alias("root")), "labels")
        root_a = parents.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        root_b = parents.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = stored(links.join(root_a, "a").join(root_b, "b").filter("root_a <> root_b")
                       .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                       .distinct(), "links")
        if links.isEmpty():
            return labels.select("node", F.col("root").alias("component"))


def _to_roots(parents: DataFrame) -> DataFrame:
    """Follow (node, root) pointers, which always fall, until every root is its own."""
    while True:
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = stored(parents.join(up, "root").select("node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved")), "parents")
        parents = jumped.select("node", "root")
        if jumped.filter("moved").isEmpty():
            return parents
