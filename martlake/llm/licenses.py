"""Licence phrases and notices in texts, found by voting on diagonals.

Every pair of neighbouring words of a text is hashed and joined with the same
pairs of all templates.  A match votes for its diagonal, the offset between its
place in the text and in the template.  A full diagonal of a phrase is an exact
occurrence; for notices, votes of neighbouring diagonals are merged first, so
a few words may be missing, added or changed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.storage import stored
from martlake.sources.tables import read_source

#: Phrases whose exact occurrences count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that may occur with small changes, with their labels.
NOTICES = {
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "this program is free software you can redistribute it and or modify it": "gpl-text",
}

#: A notice is confirmed when this share of its word pairs matches ...
MIN_SHARE = 0.75
#: ... on diagonals that lie at most this many words apart.
MAX_DRIFT = 2

# Everything in ASCII but digits and letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of every template: a table of fixed size."""
    rows = []
    for exact, texts in ((True, PHRASES), (False, NOTICES)):
        for text, label in texts.items():
            words = re.findall(r"[a-z0-9]+", text)
            rows += [(label, exact, len(words) - 1, place, 1 << place, a, b)
                     for place, (a, b) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(
        rows, "label string, exact boolean, pairs int, template_place int, vote long, first string, second string")
    return table.select("label", "exact", "pairs", "template_place", "vote", F.xxhash64("first", "second").alias("pair"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence phrases and notices in the text of every row of ``docs``.

    Returns ``document`` (the input row), ``n_words``, ``n_base`` (occurrences of
    phrases), ``first_word`` and ``last_word`` (smallest and largest word index
    where one starts, else NULL), ``base_labels`` and ``labels`` (sorted arrays,
    the latter with the notices' labels too) and ``score``: the largest share of
    a found template's word pairs, 0 without any.  NULL reads as an empty text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("document"))
    text = F.lower(F.coalesce("document.text", F.lit("")))
    words = F.array_remove(F.split(text, _SEPARATORS, -1), "")
    rows = rows.select("document", F.xxhash64("document.doc_id", "document.text").alias("row"), words.alias("words"))
    pairs = F.transform(F.sequence(F.lit(1), F.size("words") - 1),
                        lambda i: F.xxhash64(F.get("words", i - 1), F.get("words", i)))
    places = rows.filter(F.size("words") > 1).select("row", F.posexplode(pairs).alias("place", "pair"))
    # The template table has a few dozen rows, whatever the input.
    votes = (places.join(F.broadcast(_templates(spark)), "pair")
             .withColumn("diagonal", F.col("place") - F.col("template_place"))
             .groupBy("row", "label", "exact", "pairs", "diagonal")
             .agg(F.bit_or("vote").alias("votes")))
    votes = stored(votes, "licence-votes")

    full = F.bit_count("votes") == F.col("pairs")
    phrases = (votes.filter(F.col("exact") & full).groupBy("row")
               .agg(F.count(F.lit(1)).alias("n_base"), F.min("diagonal").alias("first_word"),
                    F.max("diagonal").alias("last_word"), F.collect_set("label").alias("base_labels")))

    along = Window.partitionBy("row", "label").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_DRIFT, F.lit(True))
    merged = (votes.filter(~F.col("exact"))
              .withColumn("apart", apart.cast("int"))
              .withColumn("run", F.sum("apart").over(along))
              .groupBy("row", "label", "pairs", "run")
              .agg(F.bit_or("votes").alias("votes"), (F.max("diagonal") - F.min("diagonal")).alias("drift")))
    share = F.bit_count("votes") / F.col("pairs")
    notices = (merged.filter((share >= MIN_SHARE) & (F.col("drift") <= F.col("pairs")))
               .groupBy("row").agg(F.collect_set("label").alias("notice_labels"), F.max(share).alias("share")))

    found = phrases.join(notices, "row", "full")
    nothing = F.array().cast("array<string>")
    base = F.coalesce("base_labels", nothing)
    counted = rows.select("document", "row", F.size("words").cast("long").alias("n_words"))
    return counted.join(found, "row", "left").select(
        "document", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.array_sort(base).alias("base_labels"),
        F.array_sort(F.array_union(base, F.coalesce("notice_labels", nothing))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select(
        "document.doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
