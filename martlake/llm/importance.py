"""Importance resampling: draw the documents that resemble a target collection.

Runs of words are hashed into buckets.  A bucket's gain compares its share in the
target texts with its share in all documents; a document's weight is the mean gain
of its features.  Gumbel noise from a seeded hash of the document's id turns "take
the highest scores" into a weighted draw without replacement.

The draw's cut-off is a number, found by halving its range: each step is one exact
count over the stored scores, so no task and no driver ever holds them all.  Only
the drawn rows are then range-partitioned for their ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.hashing import lower_ascii, text_slices
from martlake.llm.storage import stored
from martlake.operators.keys import number_rows
from martlake.sources.tables import read_source

BUCKETS = 10_000
MAX_RUN = 2
MIN_WORDS = 20
PERCENT = 25
SEED = 7

# Words are runs of digits, lower-case letters and bytes of non-ASCII characters.
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[48:58] = _WORD_BYTE[97:123] = _WORD_BYTE[128:] = True

_ALL_ONES = np.uint32(0xFFFFFFFF)
_LONG_WORD = 32


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32's step for one byte, and tables that append up to 32 zero bytes.

    CRC-32 is linear, so the second gives the effect of a register's four bytes
    separately: ``zeros[n, k, b]`` for byte ``b`` at place ``k`` and ``n`` zeros.
    """
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> np.uint32(1)) ^ np.uint32(0xEDB88320), step >> np.uint32(1))
    zeros = np.zeros((_LONG_WORD + 1, 4, 256), dtype=np.uint32)
    for k in range(4):
        zeros[0, k] = np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
    for n in range(1, _LONG_WORD + 1):
        zeros[n] = step[zeros[n - 1] & 0xFF] ^ (zeros[n - 1] >> np.uint32(8))
    return step, zeros


_STEP, _ZEROS = _crc_tables()


def _append_zeros(register: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC registers after as many zero bytes as ``lengths`` says."""
    part = np.minimum(lengths, _LONG_WORD)
    out = _ZEROS[part, 0, register & 0xFF]
    for k in (1, 2, 3):
        out = out ^ _ZEROS[part, k, (register >> np.uint32(8 * k)) & 0xFF]
    long = np.flatnonzero(lengths > _LONG_WORD)
    if len(long):
        out[long] = _append_zeros(out[long], lengths[long] - _LONG_WORD)
    return out


def _word_registers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC register of every word, started at zero."""
    out = np.zeros(len(starts), dtype=np.uint32)
    for i in np.flatnonzero(lengths > _LONG_WORD):
        out[i] = crc32(data[starts[i]:starts[i] + lengths[i]].tobytes(), 0xFFFFFFFF) ^ 0xFFFFFFFF
    open_words = np.flatnonzero(lengths <= _LONG_WORD)
    for at in range(_LONG_WORD):
        open_words = open_words[lengths[open_words] > at]
        if not len(open_words):
            break
        register = out[open_words]
        out[open_words] = _STEP[(register ^ data[starts[open_words] + at]) & 0xFF] ^ (register >> np.uint32(8))
    return out


def run_buckets(data: np.ndarray, offsets: np.ndarray, max_run: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all word runs of texts that lie one after another in ``data``.

    Yields, for run lengths 1 to ``max_run``, the bucket of every run and the
    place of its text.
    """
    data = lower_ascii(data)
    solid = _WORD_BYTE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True  # words never cross texts
    starts = np.flatnonzero(solid & (~np.concatenate([[False], solid[:-1]]) | edge[:-1]))
    ends = np.flatnonzero(solid & (~np.concatenate([solid[1:], [False]]) | edge[1:])) + 1
    lengths = ends - starts
    own = _word_registers(data, starts, lengths)
    text = np.searchsorted(offsets, starts, side="right") - 1
    run = _append_zeros(np.full(len(starts), _ALL_ONES, dtype=np.uint32), lengths) ^ own
    yield ((run ^ _ALL_ONES) % np.uint32(buckets)).astype(np.int64), text
    for more in range(1, max_run):
        # Each run grows by a space and the next word; runs that leave their text don't count.
        run = run[:-1]
        run = _STEP[(run ^ np.uint32(32)) & 0xFF] ^ (run >> np.uint32(8))
        run = _append_zeros(run, lengths[more:]) ^ own[more:]
        inside = text[more:] == text[:len(run)]
        yield ((run[inside] ^ _ALL_ONES) % np.uint32(buckets)).astype(np.int64), text[more:][inside]


def feature_counts(texts: DataFrame, max_run: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                for bucket, _ in run_buckets(data, offsets, max_run, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    # The driver receives one number per bucket, whatever the size of the corpus.
    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: floored thousandths of the log ratio of its smoothed shares, target to corpus."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([floor(1000 * log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _noise(seed: int) -> Column:
    """Gumbel noise in floored thousandths, from a hash of the seed and the document's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def _halve(low: int, high: int, enough: Callable[[int], bool]) -> int:
    """The smallest number from ``low`` to ``high`` that is ``enough``; ``high`` is, and so is all above it."""
    while low < high:
        middle = (low + high) // 2
        if enough(middle):
            high = middle
        else:
            low = middle + 1
    return high


def rank_by_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                   max_run: int = MAX_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) against the texts of ``target`` and draw ``percent`` of them.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1, 2, 3, ... by falling score, equal ones by ``doc_id``, NULL for
    rows not drawn.  Rows with fewer than ``min_words`` words are scored but take
    no part in the draw.  A NULL text has no words.  A NULL ``doc_id`` comes
    first among equal scores, and repeated rows are drawn one by one.
    """
    gains = bucket_gains(feature_counts(docs, max_run, buckets), feature_counts(target, max_run, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch["text"]):
                rows = last - first
                features, total, words = np.zeros(rows, np.int64), np.zeros(rows, np.int64), None
                for bucket, text in run_buckets(data, offsets, max_run, buckets):
                    features += np.bincount(text, minlength=rows)
                    total += np.bincount(text, weights=gains[bucket], minlength=rows).astype(np.int64)
                    words = features.copy() if words is None else words
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, rows), pa.array(words), pa.array(features),
                     pa.array(total // np.maximum(features, 1))], ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(seed)), "importance-scores")

    able = scored.filter(F.col("n_words") >= min_words)
    rows, low, high = able.agg(F.count(F.lit(1)), F.min("score"), F.max("score")).first()
    wanted = percent * rows // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    # The highest score that enough rows reach, found on the negated scale.
    cut = -_halve(-high, -low, lambda s: able.filter(F.col("score") >= -s).count() >= wanted)
    missing = wanted - able.filter(F.col("score") > cut).count()
    tied = able.filter(F.col("score") == cut)
    tie_id = F.coalesce("doc_id", F.lit(-1 << 63))
    least, most = tied.agg(F.min(tie_id), F.max(tie_id)).first()
    last_id = _halve(least, most, lambda i: tied.filter(tie_id <= i).count() >= missing)
    reached = (F.col("n_words") >= min_words) & (
        (F.col("score") > cut) | ((F.col("score") == cut) & (tie_id <= last_id)))
    ranked = number_rows(scored.filter(reached).withColumn("_fall", -F.col("score")), ["_fall", "doc_id"], "rank")
    # Repeated rows at the cut may exceed the number wanted.
    drawn = ranked.select(*scored.columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return drawn.unionByName(scored.filter(~reached).withColumn("rank", F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents scored by their likeness to the benchmark texts, a quarter of them drawn."""
    return rank_by_target(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
