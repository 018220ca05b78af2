"""Removal of lines that many documents share.

Every line is reduced to the hash of its key (blanks stripped, A-Z lowered).
Batches of documents are counted into runs: tables of (line hash, documents)
sorted by hash.  A new batch leaves out hashes that the runs already hold as
common and adds a run of its own; runs of one level are merged into one of the
next level when there are ``FANOUT`` of them.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.storage import stored
from martlake.sources.tables import read_source

MIN_DOCUMENTS = 10
BATCHES = 4
FANOUT = 4

_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Levelled runs of line hashes with the number of documents that hold each."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.min_documents = min_documents
        self.fanout = fanout
        self.levels: dict[int, list[DataFrame]] = defaultdict(list)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels.values() for run in level]

    def _total(self, runs: list[DataFrame]) -> DataFrame:
        merged = reduce(DataFrame.unionByName, runs)
        if len(runs) == 1:
            return merged
        return merged.groupBy("line").agg(F.sum("documents").alias("documents"))

    def add(self, batch: DataFrame) -> None:
        """Count one batch: a column ``lines`` with the line hashes of each document."""
        lines = batch.select(F.explode(F.array_distinct("lines")).alias("line")).filter("line IS NOT NULL")
        counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
        for run in self._runs():  # known as common: nothing to add
            common = run.filter(F.col("documents") >= self.min_documents).select("line")
            counted = counted.join(common, "line", "left_anti")
        self._store(counted, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        self.levels[level].append(stored(run.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full = self.levels.pop(level)
            self._store(self._total(full), level + 1)

    def common(self) -> DataFrame:
        """Hashes of the lines that at least ``min_documents`` documents hold."""
        return self._total(self._runs()).filter(F.col("documents") >= self.min_documents).select("line")


def line_hashes(text: Column, min_chars: int = 1) -> Column:
    """One hash per line of ``text``; NULL for lines whose key is shorter than ``min_chars``."""
    keys = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1),
                       lambda line: F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key)))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Drop every line that at least ``min_documents`` rows of ``docs`` hold.

    Returns ``document`` (the input row), ``kept_text``, ``n_lines`` and
    ``n_dropped``, one row per input row.  A NULL or empty text is one empty
    line, which is kept; so are all lines of blanks.  Repeated rows count as
    documents of their own.  If every line goes, ``kept_text`` is empty.
    """
    rows = docs.select(F.struct("*").alias("document"))
    text = F.coalesce(F.col("document.text"), F.lit(""))
    row = F.xxhash64("document.doc_id", "document.text")
    hashed = stored(rows.select(row.alias("row"), line_hashes(text).alias("lines")), "line-hashes")
    runs = LineRuns(min_documents)
    for batch in range(batches):
        runs.add(hashed.filter(F.pmod("row", F.lit(batches)) == batch))
    places = hashed.select("row", F.posexplode("lines").alias("place", "line"))
    dropped = (places.join(runs.common(), "line").groupBy("row")
               .agg(F.collect_set("place").alias("dropped")))
    lines = F.split(text, "\n", -1)
    n_lines = F.size(lines)
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("dropped"))
    kept_text = F.when(F.col("dropped").isNull(), text).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return (rows.withColumn("row", row).join(dropped, "row", "left")
            .select("document", kept_text.alias("kept_text"), n_lines.cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def documents_without_common_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts and the digest of the kept text for every document."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
