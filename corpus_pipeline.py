"""Prepares a document table for training: filter, deduplicate, mix and pack.

``STAGES`` lists the steps in order.  Each is a function of (spark, docs,
source_dir); all but the last return rows with the columns of ``documents``.
``run`` applies them one after the other and stores what lies between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import line_dedup, minhash, mixing, packing, quality
from martlake.llm.storage import stored
from martlake.sources.tables import read_source


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the quality model, fitted to ``labels``, rejects."""
    return quality.good_documents(docs, quality.fit_on_table(spark, docs, source_dir))


def drop_common_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut lines that many documents share out of every text; NULL texts stay NULL."""
    text = F.when(F.col("document.text").isNotNull(), F.col("kept_text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return line_dedup.drop_common_lines(docs).select(
        *[changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = minhash.near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = groups.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of words."""
    mixed = mixing.mix_sources(docs).filter("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of fixed capacity."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("MinHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
