"""Removal of byte strings that already occur in an earlier document.

A match of ``MATCH`` bytes holds at least one anchor: the smallest k-mer hash of
a window, which is chosen alike wherever the match occurs.  So sparse suffix
arrays, with the suffixes that start at anchors, find every match.

1. Each block of documents gets a sorted array of its anchors' suffix
   fingerprints.  Per range of fingerprints, the arrays are merge-scanned against
   a family of levels, whose equal-sized arrays merge geometrically.
2. For fingerprints that occur in several documents, the bytes around the anchor
   are compared: every ``MATCH``-byte string in them is looked up with the smallest
   document that holds it.
3. Each block removes the bytes of strings found in an earlier document.

Blocks are stored once, bucketed by block, so only fingerprints and surroundings
are shuffled, not texts.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.hashing import BYTE_VALUES, mix64, powers, prefix_hashes, text_slices
from martlake.llm.storage import stored
from martlake.session import new_run_dir
from martlake.sources.tables import read_source

MATCH = 50
KMER = 24
_WINDOW = MATCH - KMER + 1
_AROUND = MATCH - KMER + MATCH  # bytes around an anchor that a match through it can touch
_PAD = 0xFF  # never occurs in UTF-8
#: Documents per block (two to the power of) and text bytes per fingerprint range.
BLOCK_ROWS_LOG2 = 11
RANGE_BYTES = 1 << 21
_NO_ID = np.iinfo(np.int64).max
_U = np.uint64


class SuffixLevels:
    """Sorted arrays of suffix fingerprints whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []
        self.matches: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> None:
        """Scan a sorted array of distinct fingerprints against all levels, then add it."""
        self.matches += [np.intersect1d(batch, level, assume_unique=True) for level in self.levels]
        self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels[-2:] = [np.union1d(*self.levels[-2:])]

    def repeated(self) -> np.ndarray:
        """Fingerprints that came with more than one batch, sorted."""
        return np.unique(np.concatenate([np.zeros(0, np.uint64), *self.matches]))


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[:len(values) - (width - step)], values[width - step:]) if step < width else values


class _Block:
    """Anchors of a block's texts."""

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].to_numpy() if not table["doc_id"].null_count else table["doc_id"].fill_null(_NO_ID).to_numpy()
        self.ids = ids.astype(np.int64)
        data, offsets, places, prints = [], [np.zeros(1, np.int64)], [], []
        base = 0
        for _, _, part, at in text_slices(table["text"]):
            data.append(part)
            offsets.append(at[1:] + base)
            if len(part) >= MATCH:
                found, hashes = self._anchors(part, at)
                places.append(found + base)
                prints.append(hashes)
            base += len(part)
        self.data = np.concatenate([np.zeros(0, np.uint8), *data])
        self.offsets = np.concatenate(offsets)
        self.places = np.concatenate([np.zeros(0, np.int64), *places])
        self.prints = np.concatenate([np.zeros(0, np.uint64), *prints])
        self.owner = np.searchsorted(self.offsets, self.places, side="right") - 1

    @staticmethod
    def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix = prefix_hashes(data)
        hashes = mix64((prefix[KMER:] - prefix[:-KMER]) * powers(len(prefix))[1][:len(prefix) - KMER])
        inside = np.ones(len(hashes) + KMER, dtype=bool)
        for back in range(1, KMER):  # k-mers that run over a text's end are none
            inside[np.maximum(offsets[1:] - back, 0)] = False
        inside = inside[:len(hashes)]
        hashes[~inside] = np.iinfo(np.uint64).max
        lowest = np.zeros(len(hashes) + _WINDOW - 1, dtype=np.uint64)
        lowest[_WINDOW - 1:len(hashes)] = _slide(np.minimum, hashes, _WINDOW)
        found = np.flatnonzero((_slide(np.maximum, lowest, _WINDOW) == hashes) & inside)
        return found, hashes[found]

    def fingerprints(self, range_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct fingerprints, each anchor's place among them, and which several texts hold."""
        short = self.prints >> _U(24 - range_bits)
        order = np.argsort(short, kind="stable")
        ranked = short[order]
        new = np.ones(len(ranked), dtype=bool)
        new[1:] = ranked[1:] != ranked[:-1]
        begin = np.flatnonzero(new)
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        own = self.owner[order]
        several = own[begin] != own[np.append(begin[1:], len(own)) - 1] if len(begin) else np.zeros(0, bool)
        return ranked[begin], place, several

    def surroundings(self, range_bits: int, repeated: pd.DataFrame) -> tuple:
        """Distinct surroundings of the anchors that other documents share.

        Returns the anchors, the index of each one's surroundings, and for each
        surroundings the fingerprint range, smallest document id and bytes.
        """
        prints, place, several = self.fingerprints(range_bits)
        bits = [np.unpackbits(np.frombuffer(r.bits, np.uint8), count=r.n) for r in repeated.sort_values("range").itertuples()]
        shared = np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool) | several
        anchors = np.flatnonzero(shared[place])
        at, own = self.places[anchors], self.owner[anchors]
        text = np.empty((len(anchors), _AROUND), dtype=np.uint8)
        key = np.empty(len(anchors), dtype=np.uint64)
        for start in range(0, len(anchors), 20_000):  # the index arrays are many times larger than the text
            part = slice(start, start + 20_000)
            around = at[part, None] + np.arange(KMER - MATCH, MATCH)
            outside = (around < self.offsets[own[part]][:, None]) | (around >= self.offsets[own[part] + 1][:, None])
            text[part] = np.where(outside, np.uint8(_PAD), self.data[np.clip(around, 0, len(self.data) - 1)])
            key[part] = (BYTE_VALUES[text[part]] * powers(_AROUND)[0][:_AROUND]).sum(axis=1, dtype=np.uint64)
        ranges = (prints[place[anchors]] >> _U(40)).astype(np.int64)
        order = np.lexsort((self.ids[own], key, ranges))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | (ranges[order][1:] != ranges[order][:-1])
        index = np.empty(len(order), dtype=np.int64)
        index[order] = np.cumsum(new) - 1
        first = order[new]
        return anchors, index, ranges[first], self.ids[own[first]], text[first]


def _by_range(ranges: np.ndarray) -> list[tuple[int, slice]]:
    begin = np.flatnonzero(np.diff(ranges, prepend=-1))
    return [(int(ranges[a]), slice(a, b)) for a, b in zip(begin, np.append(begin[1:], len(ranges)))]


def _scan(rows: pd.DataFrame) -> pd.DataFrame:
    """One range of fingerprints: mark those of each block that other blocks hold too."""
    levels = SuffixLevels()
    arrays = []
    for prints in rows["prints"]:
        wide = np.zeros((len(prints) // 5, 8), dtype=np.uint8)
        wide[:, :5] = np.frombuffer(prints, np.uint8).reshape(-1, 5)
        arrays.append(wide.view("<u8").ravel())
        levels.add(arrays[-1])
    repeated = np.append(levels.repeated(), np.iinfo(np.uint64).max)
    bits = [np.packbits(repeated[np.searchsorted(repeated, a)] == a).tobytes() for a in arrays]
    return pd.DataFrame({"block": rows["block"], "range": rows["range"], "n": [len(a) for a in arrays], "bits": bits})


def _look_up(rows: pd.DataFrame) -> pd.DataFrame:
    """One range of surroundings: which of their strings an earlier document holds, as bits."""
    text = np.concatenate([np.frombuffer(pa.decompress(part, n * _AROUND, codec="zstd"), np.uint8)
                           for part, n in zip(rows["around"], rows["n"])]).reshape(-1, _AROUND)
    ids = np.concatenate([np.frombuffer(i, np.int64) for i in rows["ids"]])
    left = (text[:, :_WINDOW - 1] == _PAD).sum(1)
    right = (text[:, MATCH:] == _PAD).sum(1)
    forward, back = powers(_AROUND)
    rolling = np.zeros(len(text), dtype=np.uint64)
    for column in range(MATCH):
        rolling += BYTE_VALUES[text[:, column]] * forward[column]
    masks = np.zeros(len(text), dtype=np.uint32)
    # Equal strings have their anchor at the same offset, so one offset at a time will do.
    for offset in range(_WINDOW):
        valid = np.flatnonzero((offset >= left) & (offset < _WINDOW - right))
        keys = mix64(rolling[valid] * back[offset])
        order = np.argsort(keys)
        ranked, owners = keys[order], ids[valid[order]]
        if len(order):
            begin = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
            first = np.repeat(np.minimum.reduceat(owners, begin), np.diff(np.append(begin, len(order))))
            masks[valid[order[first < owners]]] |= np.uint32(1 << offset)
        if offset + 1 < _WINDOW:
            rolling += BYTE_VALUES[text[:, offset + MATCH]] * forward[offset + MATCH]
            rolling -= BYTE_VALUES[text[:, offset]] * forward[offset]
    ends = np.cumsum(rows["n"])
    return pd.DataFrame({"block": rows["block"], "range": rows["range"], "n": rows["n"],
                         "masks": [masks[end - n:end].tobytes() for end, n in zip(ends, rows["n"])]})


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove bytes of ``MATCH``-byte strings that also start in a document with a smaller id.

    Takes rows of (doc_id, text) and returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the bytes
    left, which may begin or end inside a character).  Strings are judged on the
    input, not on what is left, and never cross documents.  A NULL text is empty;
    rows without a ``doc_id`` count as last; rows with the same ``doc_id`` do not
    affect each other.  The blocks stay in the session's catalog as an external
    table named ``text_blocks_...``, since the result reads them.
    """
    spark = docs.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex}"
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_ROWS_LOG2)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text", block.alias("block")).write.bucketBy(buckets, "block")
     .option("path", new_run_dir(spark, "text-blocks")).saveAsTable(name))
    blocks = spark.table(name)
    size = blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(max((size // RANGE_BYTES).bit_length(), 4), 20)

    def prints(table: pa.Table) -> pa.Table:
        found = _Block(table).fingerprints(range_bits)[0]
        parts = _by_range((found >> _U(40)).astype(np.int64))
        low = np.ascontiguousarray(found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5])
        return pa.table({"range": pa.array([r for r, _ in parts], pa.int64()),
                         "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
                         "prints": pa.array([low[s].tobytes() for _, s in parts], pa.binary())})

    def around(table: pa.Table, repeated: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"range": pa.array([], pa.int64()), "block": pa.array([], pa.int64()), "n": pa.array([], pa.int64()),
                             "ids": pa.array([], pa.binary()), "around": pa.array([], pa.binary())})
        _, _, ranges, ids, text = _Block(table).surroundings(range_bits, repeated.to_pandas())
        parts = _by_range(ranges)
        return pa.table({"range": pa.array([r for r, _ in parts], pa.int64()),
                         "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
                         "n": pa.array([s.stop - s.start for _, s in parts], pa.int64()),
                         "ids": pa.array([ids[s].tobytes() for _, s in parts], pa.binary()),
                         "around": pa.array([pa.compress(np.ascontiguousarray(text[s]).tobytes(), codec="zstd", asbytes=True) for _, s in parts], pa.binary())})

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()),
                             "n_spans": pa.array([], pa.int64()), "kept": pa.array([], pa.binary())})
        block, found = _Block(table), found.to_pandas()
        anchors, index, _, first_ids, _ = block.surroundings(range_bits, found[found["bits"].notna()])
        masks = np.concatenate([np.zeros(0, np.uint32), *[np.frombuffer(m, np.uint32) for m in found[found["masks"].notna()].sort_values("range")["masks"]]])
        at, own = block.places[anchors], block.owner[anchors]
        # Later documents of the block repeat the first that has these surroundings.
        mask = np.where(block.ids[own] > first_ids[index], np.uint32((1 << _WINDOW) - 1), masks[index])
        starts = np.zeros(len(block.data) + 1, dtype=bool)
        for offset in range(_WINDOW):
            start = at - (_WINDOW - 1) + offset
            hit = (mask >> np.uint32(offset) & np.uint32(1)).astype(bool)
            hit &= (start >= block.offsets[own]) & (start + MATCH <= block.offsets[own + 1])
            starts[start[hit]] = True
        seen = np.concatenate([np.zeros(MATCH, np.int32), np.cumsum(starts[:-1], dtype=np.int32)])
        gone = seen[MATCH:] > seen[:-MATCH]
        before = np.concatenate([[False], gone[:-1]])[:len(gone)]
        before[block.offsets[:-1][block.offsets[:-1] < len(gone)]] = False
        removed = np.concatenate([[0], np.cumsum(gone)])[block.offsets]
        spans = np.concatenate([[0], np.cumsum(gone & ~before)])[block.offsets]
        left = block.data[~gone]
        at_left = block.offsets - removed
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(block.offsets), "n_removed": np.diff(removed),
                         "n_spans": np.diff(spans),
                         "kept": pa.array([left[a:b].tobytes() for a, b in zip(at_left, at_left[1:])], pa.binary())})

    marked = stored(blocks.groupBy("block").applyInArrow(prints, "range long, block long, prints binary")
                    .groupBy("range").applyInPandas(_scan, "block long, range long, n long, bits binary"), "repeated-suffixes")
    looked_up = stored(blocks.groupBy("block").cogroup(marked.groupBy("block"))
                       .applyInArrow(around, "range long, block long, n long, ids binary, around binary")
                       .groupBy("range").applyInPandas(_look_up, "block long, range long, n long, masks binary"), "repeated-strings")
    found = marked.unionByName(looked_up, allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and spans removed from every document, with the digest of what is left."""
    kept = drop_repeated_strings(read_source(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
