"""Order MinHash fingerprints: sensitive to edits and to the order of a text.

Every k-mer of a text is numbered by its occurrence and hashed once.  The hash
deals it to one of ``BINS`` bins; each bin keeps its ``KEPT`` smallest k-mers and
hashes them as a tuple in text order.  The share of equal bins estimates how
much two texts have in common, in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.hashing import mix64, prefix_hashes, span_hashes, text_slices
from martlake.sources.tables import read_source

KMER_BYTES = 8
BINS = 64
KEPT = 2

_PLACE_BITS, _VALUE_BITS = 21, 33  # a sort key: text, value (its top is the bin), place
_ROWS = 1000
_U = np.uint64


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """Places in order of the top ``bits`` of ``keys``, equal ones in text order."""
    if len(keys) > 1 << _PLACE_BITS or bits + _PLACE_BITS > 64:
        return np.argsort(keys >> _U(64 - bits), kind="stable")
    packed = keys >> _U(64 - bits) << _U(_PLACE_BITS) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & _U((1 << _PLACE_BITS) - 1)).astype(np.int64)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """True where any of the sorted columns changes."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def fingerprints(texts: pa.Array) -> np.ndarray:
    """``BINS`` 16-bit values per text (NULL: empty); 0 marks a bin without k-mers."""
    out = np.zeros((len(texts), BINS), dtype=np.uint16)
    for first, last, data, offsets in text_slices(texts):
        owner = np.repeat(np.arange(last - first), np.diff(offsets))
        at = np.arange(len(data))
        whole = (at + KMER_BYTES <= offsets[owner + 1]) | (at == offsets[owner])  # a short text is one k-mer
        at, owner = at[whole], owner[whole]
        if not len(at):
            continue
        kmers = span_hashes(prefix_hashes(data), at, np.minimum(at + KMER_BYTES, offsets[owner + 1]))

        order = _order(kmers, 43)
        new = _starts(kmers[order] >> _U(21), owner[order])
        place = np.arange(len(order))
        occurrence = np.empty(len(order), dtype=np.uint64)
        occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
        values = mix64(kmers + occurrence * _U(0x9E3779B97F4A7C15))

        # Smallest values per text and bin: the bin is the top of the value.
        row_bits = max(1, int(last - first - 1).bit_length())
        keys = owner.astype(np.uint64) << _U(64 - row_bits) | values >> _U(row_bits)
        order = _order(keys, row_bits + _VALUE_BITS)
        group = owner[order] * BINS + (values[order] >> _U(58)).astype(np.int64)
        begin = np.flatnonzero(_starts(group))
        group = group[begin]
        one = order[begin]
        second = np.minimum(begin + 1, len(order) - 1)
        paired = np.append(begin[1:], len(order)) > begin + 1
        two = np.where(paired, order[second], one)
        early, late = np.minimum(one, two), np.maximum(one, two)
        tuples = mix64(kmers[early] * _U(0xD6E8FEB86659FD93) + np.where(paired, kmers[late], _U(0)))
        out[first:last].reshape(-1)[group] = np.maximum(tuples >> _U(48), _U(1))
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal bins among those that either text fills; 1 for two empty texts."""
    filled = (one != 0) | (other != 0)
    count = filled.sum(1)
    return np.where(count > 0, ((one == other) & filled).sum(1) / np.maximum(count, 1), 1.0)


def with_next(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, text) in stretches of falling ``doc_id``, each ending with the next row.

    Adds ``stretch`` and ``guest``; the guest at the end of a stretch is the first
    row of the following one, and of the first one for the last.  Partitions hold
    whole stretches in order.
    """
    key = F.coalesce("doc_id", F.lit(-2 ** 63))
    rows = docs.select("doc_id", "text", key.alias("key"), F.xxhash64("text").alias("tie"))
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.select(key.cast("double").alias("key")).approxQuantile(
        "key", [i / count for i in range(1, count)], 0.2 / count)) if count > 1 else [])
    stretch = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut >= F.col("key"))) if cuts else F.lit(0)
    rows = rows.withColumn("stretch", stretch)
    # One row per stretch: its first document.
    heads = [(r["stretch"], r["head"]["key"], r["head"]["tie"]) for r in
             rows.groupBy("stretch").agg(F.max(F.struct("key", "tie")).alias("head")).orderBy("stretch").collect()]
    if not heads:
        return rows.withColumn("guest", F.lit(False))
    hosts = docs.sparkSession.createDataFrame(
        [(heads[i - 1][0], key, tie) for i, (_, key, tie) in enumerate(heads)], "host int, key long, tie long")
    guests = rows.join(F.broadcast(hosts), ["key", "tie"]).withColumn("stretch", F.col("host")).drop("host")
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return both.repartition(count, "stretch").sortWithinPartitions(
        "stretch", "guest", F.col("key").desc(), F.col("tie").desc())


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for whole in batches:
        for first in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(first, _ROWS)
            rows = held + list(zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "guest"))))
            held = [] if rows[-1][2] else rows[-1:]
            own = np.array([i for i, row in enumerate(rows[:-1]) if not row[2]], dtype=np.int64)
            texts = [row[1] or "" for row in rows]
            edited = []
            for i in own:
                cut = len(texts[i]) // 2
                edited.append(texts[i][:len(texts[i]) - cut] + texts[i + 1][:cut])
            plain, changed = fingerprints(pa.array(texts, pa.string())), fingerprints(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([rows[i][0] for i in own], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array([plain[i].astype(">u2").tobytes().hex() for i in own], pa.string()),
                "edited_fingerprint": pa.array([row.astype(">u2").tobytes().hex() for row in changed], pa.string()),
                "near_edited": pa.array(likeness(plain[own], changed)),
                "near_next": pa.array(likeness(plain[own], plain[own + 1]))})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint rows of (doc_id, text), and compare each with an edited text and the next row.

    The edited text ends with the start of the next document (by falling
    ``doc_id``; after the last comes the first) instead of its own second half.
    NULL reads as an empty text.  Rows without a ``doc_id`` come last; of rows
    with the same ``doc_id``, each is the next of another.
    """
    return with_next(docs.select("doc_id", "text")).mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                   "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_documents(read_source(spark, source_dir, "documents"))
