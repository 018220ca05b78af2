"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  Bands of minima propose
candidate pairs; only two scrambled bits of each minimum are kept to estimate the
similarity of a pair, corrected for chance matches, by counting bits.  Pairs that
pass are confirmed on the full shingle sets.

Documents with equal sets form one class first.  In each band, documents meet
one leader of their bucket; only buckets that still hold several components
afterwards are compared pair by pair.  Large groups of copies thus need a few
comparisons per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.components import connected_components
from martlake.llm.hashing import lower_ascii, mix64, prefix_hashes, span_hashes, text_slices, word_spans
from martlake.llm.storage import stored
from martlake.sources.tables import read_source

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: 38 bands of 5 minima miss a pair of similarity 0.75 with a chance of 4 in 100,000.
ROWS, BANDS, MINIMA = 5, 38, 192
#: Pairs estimated below this are dropped: over five standard errors under 0.75.
MIN_ESTIMATE = 0.56
BITS_PER_ID = 64

_SEEDS = np.random.default_rng(5).integers(1, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_WORD_SEEDS = np.random.default_rng(6).integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the offsets of each text in them."""
    starts, ends, index = word_spans(data, offsets)
    words = span_hashes(prefix_hashes(lower_ascii(data)), starts, ends)
    counts = np.diff(index)
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), sizes)
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) - first[owner] + index[owner]
    hashes = np.zeros(len(at), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):  # a short text is one shingle of all its words
        inside = at + k < index[owner + 1]
        hashes += np.where(inside, words[np.minimum(at + k, len(words) - 1)] * _WORD_SEEDS[k], np.uint64(k)) if len(words) else 0
    hashes = mix64(hashes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def _signatures(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and two packed bits of the minima of each non-empty set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((MINIMA, len(offsets) - 1), dtype=np.uint32)
    for k, seed in enumerate(_SEEDS):
        np.minimum.reduceat(short * seed, offsets[:-1], out=minima[k])
    bands = np.zeros((BANDS, minima.shape[1]), dtype=np.uint64)
    for k in range(BANDS * ROWS):
        band = bands[k // ROWS]
        band += minima[k]
        band *= np.uint64(0x9E3779B97F4A7C15)
        band ^= band >> np.uint64(29)
    bands += np.arange(BANDS, dtype=np.uint64)[:, None]
    # A product's low bits follow from its factors' low bits, alike for every seed, so minima are scrambled first.
    scrambled = (minima ^ minima >> np.uint32(15)) * np.uint32(0x9E3779B1)
    bits = [np.packbits((scrambled >> np.uint32(bit) & np.uint32(1)).astype(np.uint8), axis=0) for bit in (30, 31)]
    packed = np.ascontiguousarray(np.concatenate(bits).T).view(np.int64)
    return mix64(bands).T.view(np.int64), packed


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(np.ascontiguousarray(values).ravel()))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, size, digest of the set, band keys, packed bits)."""
    for batch in batches:
        for first, last, data, offsets in text_slices(batch["text"]):
            hashes, at = _shingles(data, offsets)
            sizes = np.diff(at)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
            other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(hashes ^ np.uint64(0x5BD1E995)))])
            digests = np.stack([total[at[1:]] - total[at[:-1]], other[at[1:]] - other[at[:-1]]], axis=1).view(np.int64)
            full = np.flatnonzero(sizes)
            bands, bits = np.zeros((len(sizes), BANDS), np.int64), np.zeros((len(sizes), MINIMA // 32), np.int64)
            if len(full):
                bands[full], bits[full] = _signatures(hashes, np.append(at[:-1][full], len(hashes)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(first, last - first), pa.array(sizes), _lists(digests), _lists(bands), _lists(bits)],
                ["id", "size", "digest", "bands", "bits"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, all shingle hashes)."""
    for batch in batches:
        for first, last, data, offsets in text_slices(batch["text"]):
            hashes, at = _shingles(data, offsets)
            sets = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"].slice(first, last - first), sets], ["id", "shingles"])


def _estimate(one: str, other: str) -> Column:
    """Similarity from packed bits: the share of equal two-bit values, less chance matches."""
    half = MINIMA // 64
    differ = [F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))
                          .bitwiseOR(F.get(one, F.lit(i + half)).bitwiseXOR(F.get(other, F.lit(i + half)))))
              for i in range(half)]
    equal = F.lit(1.0) - sum(differ[1:], differ[0]) / F.lit(float(MINIMA))
    return (equal - 0.25) / 0.75


def _similar(one: str, other: str) -> Column:
    """Whether two full shingle sets overlap by ``MIN_PERCENT``."""
    shared = F.size(F.array_intersect(one, other))
    return 100 * shared >= MIN_PERCENT * (F.size(one) + F.size(other) - shared)


def _sets_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Full shingle sets of the texts with the given ids, and of a few more.

    A bitmap of hashed ids picks the texts where they are read, so none is
    shuffled.  It has :data:`BITS_PER_ID` bits per id, up to 32 MB; beyond that more
    texts pass that were not asked for.
    """
    ids = stored(ids.distinct(), "shingle-set-ids")
    bits = min(max(BITS_PER_ID * ids.count(), 1 << 16), 1 << 28) // 64 * 64
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    words = ids.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["place"].to_numpy()
            yield from _full_sets(iter([batch.filter(pa.array(bitmap[at >> 6] >> (at & 63) & 1 == 1))]))

    return stored(texts.select("id", "text", place.alias("place")).filter("id IS NOT NULL")
                  .mapInArrow(pick, "id long, shingles array<long>"), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle ``sets`` are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").filter(_similar("one", "other")).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows of (doc_id, text) whose shingle sets overlap by ``MIN_PERCENT`` or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``: the smallest
    ``doc_id`` that links lead to, itself included.  Texts of fewer than five
    words are one shingle; texts without words link with nothing.  Repeated rows
    keep one row each; rows without a ``doc_id`` link with nothing.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    signed = stored(texts.mapInArrow(_signed, "id long, size long, digest array<long>, bands array<long>, bits array<long>"), "minhash")
    usable = signed.filter("size > 0 AND id IS NOT NULL")
    # Equal sets are one class, represented by its smallest document.
    classes = stored(usable.groupBy("digest").agg(F.min("id").alias("first")), "classes")
    single = stored(usable.join(classes, (usable["digest"] == classes["digest"]) & (usable["id"] == classes["first"]))
                    .select("id", "bands", "bits").dropDuplicates(["id"]), "minhash-classes")
    members = single.select("id", "bits", F.explode("bands").alias("band"))
    buckets = (single.select(F.explode("bands").alias("band")).groupBy("band")
               .agg(F.count(F.lit(1)).alias("members")).filter("members > 1"))
    shared = stored(members.join(buckets, "band"), "minhash-buckets")
    sets = _sets_of(shared.select("id"), texts)

    # The document that meets most others is the likeliest origin of a group of copies.
    weights = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    leaders = (shared.join(weights, "id").groupBy("band")
               .agg(F.max_by(F.struct("id", "bits"), F.struct("weight", "id")).alias("leader")))
    near = (shared.join(leaders, "band").filter("id <> leader.id")
            .select(F.col("leader.id").alias("a"), F.col("id").alias("b"), "bits", F.col("leader.bits").alias("leader_bits"))
            .filter(_estimate("bits", "leader_bits") >= MIN_ESTIMATE).select("a", "b").distinct())
    links = stored(_confirmed(stored(near, "pairs"), sets), "confirmed")
    labels = connected_components(links)

    # What a bucket's leader did not join is compared with all other components in it.
    placed = shared.join(labels, shared["id"] == labels["node"], "left").select(
        "band", "id", "bits", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).filter("c1 < c2").select("band")
    rest = stored(placed.join(mixed, "band"), "minhash-mixed")
    # Half of each hash is enough to drop most pairs inside the join; a set that
    # loses a shingle to a clash of halves has one to spare.
    halves = sets.join(rest.select("id").distinct(), "id", "left_semi").select(
        "id", F.size("shingles").alias("size"), F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int")).alias("halves"))
    rest = rest.join(halves, "id")
    one, other = rest.alias("one"), rest.alias("other")
    shared = F.size(F.array_intersect("one.halves", "other.halves")) + 1
    across = one.join(other, (F.col("one.band") == F.col("other.band")) & (F.col("one.id") < F.col("other.id"))
                      & (F.col("one.component") != F.col("other.component"))
                      & (_estimate("one.bits", "other.bits") >= MIN_ESTIMATE)
                      & (100 * shared >= MIN_PERCENT * (F.col("one.size") + F.col("other.size") - shared)))
    across = across.select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct()
    more = _confirmed(stored(across, "pairs"), sets)
    labels = connected_components(links.unionByName(more))

    of_class = classes.join(labels, classes["first"] == labels["node"], "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    linked = (F.col("size") > 0) & F.col("id").isNotNull()
    return signed.join(of_class, "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(linked, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document is kept."""
    grouped = near_duplicates(read_source(spark, source_dir, "documents"))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
