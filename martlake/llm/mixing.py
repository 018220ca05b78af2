"""A training mix that takes a set share of words from every source.

Each source gets a budget of words.  Whole passes over the source use up most of
a budget above its size; the rest is a subset-sum problem over the number of
documents of each exact length: an even share of every length first, then a
bounded-knapsack table for what remains.  Which documents of a length are taken
is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.ranking import place_in_group
from martlake.llm.storage import stored
from martlake.operators.keys import number_rows
from martlake.sources.tables import read_source

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"

# The knapsack table has one bit per word of remaining budget: at least so many,
# and enough for several of the longest documents.
TABLE_BITS, TABLE_DOCUMENTS = 1 << 16, 4


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, copies: int = 1) -> np.ndarray:
    """How often to take documents of each length so their words come near ``budget``.

    Takes an even share of every length first.  What remains is filled with
    documents not taken yet and, only if those cannot fill it, with further
    copies, at most ``copies`` of each document.  Never exceeds ``budget``.
    """
    total = int((lengths * counts).sum())
    if total <= 0 or budget <= 0:
        return np.zeros(len(lengths), dtype=np.int64)
    taken = np.array([int(c) * min(budget, total) // total for c in counts], dtype=np.int64)
    table = max(TABLE_BITS, TABLE_DOCUMENTS * int(lengths[counts > 0].max()))
    for most in (counts, counts * copies):
        left = budget - int((lengths * taken).sum())
        for i in np.argsort(-lengths):  # down to a remainder that the table can hold
            if left > table and lengths[i]:
                more = max(0, min(int(most[i] - taken[i]), (left - table // 2) // int(lengths[i])))
                taken[i] += more
                left -= more * int(lengths[i])
        taken += _subset_sum(lengths, most - taken, min(left, table))
    return taken


def _subset_sum(lengths: np.ndarray, spare: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: the largest sum of lengths up to ``budget``, as a count per length."""
    chosen = np.zeros(len(lengths), dtype=np.int64)
    # reachable[k] has a bit for every sum that the first k items can reach.
    items, reachable, mask = [], [1], (1 << budget + 1) - 1
    for i in np.argsort(-lengths):
        size, rest, part = int(lengths[i]), int(spare[i]), 1
        while size and rest and part * size <= budget and not reachable[-1] >> budget & 1:
            part = min(part, rest)
            items.append((i, part))
            reachable.append((reachable[-1] | reachable[-1] << part * size) & mask)
            rest -= part
            part *= 2
    goal = reachable[-1].bit_length() - 1
    for k in range(len(items), 0, -1):
        if not reachable[k - 1] >> goal & 1:
            i, part = items[k - 1]
            chosen[i] += part
            goal -= part * int(lengths[i])
    return chosen


def source_targets(sources: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code point order, NULL last, weigh ``weights`` in turn.  A target
    above ``max_repeats`` times its source is cut to that; the excess goes to the
    others by weight until none is above.
    """
    ordered = number_rows(sources.withColumn("last", F.col("source").isNull()), ["last", "source"], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = stored(ordered.select("source", "source_size", weight.alias("weight"),
                                     (F.col("source_size") * float(max_repeats)).alias("most")), "mix-sources")
    level, full = 0.0, F.lit(False)
    while True:
        total, cut, open_weight = weighted.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        raised = max(((total or 0) - cut) / open_weight, 0.0) if open_weight else level
        if raised <= level:
            return weighted.withColumn("target", F.least("most", F.col("weight") * level))
        level = raised
        full = F.col("most") <= F.col("weight") * level


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """Decide how often the mix takes each row of ``docs``.

    Returns ``document`` (the input row), ``size`` (its words), ``source_size``,
    ``target`` and ``copies`` (0 to ``max_repeats``).  A NULL text has no words.
    Rows with a NULL source form one source.  Equal rows are interchangeable.
    """
    size = F.coalesce(F.regexp_count(F.col("document.text"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("document")).select(
        "document", F.col("document.source").alias("source"), size.alias("size"),
        F.xxhash64(F.lit(seed), "document.doc_id", "document.text").alias("draw"))
    counted = stored(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("rows")), "mix-lengths")
    totals = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = stored(source_targets(totals, WEIGHTS if weights is None else weights, max_repeats), "mix-targets")

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        whole = int(lengths["source_size"].iloc[0])
        target = float(lengths["target"].iloc[0])
        passes = min(int(target // whole), max_repeats) if whole else 0
        rest = 0 if passes == max_repeats else int(round(target - passes * whole))
        taken = fill_budget(lengths["size"].to_numpy(), lengths["rows"].to_numpy(), rest, max_repeats - passes)
        return lengths[["source", "size", "rows", "source_size", "target"]].assign(passes=passes, taken=taken)

    same_source = counted["source"].eqNullSafe(targets["source"])
    chosen = stored(counted.join(targets, same_source)
                    .select(counted["source"], "size", "rows", "source_size", "target")
                    .groupBy("source").applyInPandas(
                        choose, "source string, size long, rows long, source_size long, target double, passes long, taken long"),
                    "mix-choice")
    placed = place_in_group(rows, ["source", "size"], "draw", "place")
    match = placed["source"].eqNullSafe(chosen["source"]) & (placed["size"] == chosen["size"])
    copies = (F.col("passes") + F.floor(F.col("taken") / F.col("rows"))
              + (F.col("place") < F.col("taken") % F.col("rows")).cast("long"))
    return placed.join(chosen, match).select(
        "document", placed["size"], "source_size", "target", copies.alias("copies"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
