"""Document quality learnt from preference pairs (Bradley-Terry).

A document's strength is a weighted sum of what its text is made of: the shares of
hashed runs of one and two words and of hashed three-byte pieces, and a few
statistics such as capitals and repeated words.  The weights maximise the
likelihood that documents labelled good beat documents labelled bad, which is a
logistic regression without intercept on feature differences.  The strength that
separates the two classes is taken as a quantile of the labelled documents'
strengths and mapped to a score of ``THRESHOLD``.

The weights are fitted on the driver to a sample of bounded size; every document is
scored where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.hashing import prefix_hashes, span_hashes, text_slices, word_spans
from martlake.llm.importance import run_buckets
from martlake.sources.tables import read_source

#: At most about this many labelled documents are used to fit the weights (4 KB each on the driver).
FIT_ROWS = 10_000
#: Every document of the larger class meets this many of the other.
RIVALS = 8
THRESHOLD = 0.3
SEED = 11

_CLASSES = {"symbol": b"#$%&*+<=>@\\^_`{}~/[]", "bar": b"|", "mark": b"!?", "digit": b"0123456789",
            "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "stop": b".,;:"}
STATISTICS = [*_CLASSES, "repeated", "word_length", "blank"]
#: Buckets of word runs and of three-byte pieces.
RUNS, PIECES = 1024, 1024
WIDTH = RUNS + PIECES + len(STATISTICS)
#: Single runs and pieces count for less than statistics, of which there are few.
HASHED_WEIGHT = 0.1
#: Every byte starts a piece, so texts are hashed in small slices.
SLICE_BYTES = 1 << 17
STEPS, STEP_SIZE, DECAY = 300, 0.05, 1e-3


def _hashed(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word runs, then byte pieces, of texts in a row: the feature and the text of each."""
    runs = list(run_buckets(data, offsets, 2, RUNS))
    yield np.concatenate([bucket for bucket, _ in runs]), np.concatenate([text for _, text in runs])
    at = np.arange(max(len(data) - 2, 0))
    text = np.searchsorted(offsets, at, side="right") - 1
    inside = at + 3 <= offsets[text + 1]
    at = at[inside]
    yield RUNS + (span_hashes(prefix_hashes(data), at, at + 3) >> np.uint64(40)).astype(np.int64) % PIECES, text[inside]


def _features(text: pa.Array) -> np.ndarray:
    """All features of each text; they are shares, so length does not matter."""
    out = np.zeros((len(text), WIDTH), dtype=np.float32)
    for first, last, data, offsets in text_slices(text, SLICE_BYTES):
        rows = last - first
        for feature, owner in _hashed(data, offsets):
            counts = np.bincount(owner * WIDTH + feature, minlength=rows * WIDTH).reshape(rows, WIDTH)
            out[first:last] += counts / np.maximum(np.bincount(owner, minlength=rows), 1)[:, None]
    out[:, RUNS + PIECES:] = _statistics(text)
    return out


def _statistics(text: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text."""
    out = np.zeros((len(text), len(STATISTICS)))
    for first, last, data, offsets in text_slices(text, SLICE_BYTES):
        begins, ends, index = word_spans(data, offsets)
        words = np.maximum(np.diff(index), 1)
        part = out[first:last]

        def per_word(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags)])
            return (total[at[1:]] - total[at[:-1]]) / words

        for k, members in enumerate(_CLASSES.values()):
            table = np.zeros(256, dtype=bool)
            table[list(members)] = True
            part[:, k] = np.minimum(per_word(table[data], offsets), 4)
        hashes = span_hashes(prefix_hashes(data), begins, ends)
        same = np.zeros(len(hashes), dtype=bool)
        same[1:] = hashes[1:] == hashes[:-1]
        same[index[:-1][index[:-1] < len(same)]] = False
        part[:, -3] = per_word(same, index)
        part[:, -2] = np.minimum(per_word(ends - begins, index), 40) / 10
        part[:, -1] = np.diff(index) == 0
    return out


class QualityModel:
    """Feature weights, and the strength that scores ``THRESHOLD``."""

    def __init__(self, weights: np.ndarray, cut: float):
        self.weights = weights
        self.cut = cut

    def scores(self, text: pa.Array) -> np.ndarray:
        """Score of each text, from 0 to 1 (NULL: as an empty text)."""
        strength = _statistics(text) @ self.weights[RUNS + PIECES:]
        for first, last, data, offsets in text_slices(text, SLICE_BYTES):
            for feature, owner in _hashed(data, offsets):
                total = np.bincount(owner, weights=self.weights[feature], minlength=last - first)
                strength[first:last] += total / np.maximum(np.bincount(owner, minlength=last - first), 1)
        at_cut = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(np.clip(self.cut - at_cut - strength, -700, 700)))


def with_score(df: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``text`` by its ``score``."""
    others = [c for c in df.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], pa.array(model.scores(batch["text"]))], [*others, "score"])

    return df.mapInArrow(run, df.select(*others).schema.add("score", "double"))


def fit_quality(labelled: DataFrame, fit_rows: int = FIT_ROWS, seed: int = SEED) -> QualityModel:
    """Fit the model to rows of (doc_id, text, quality), quality 1 good and 0 bad.

    Rows beyond ``fit_rows`` are left out by a seeded hash.  Rows without a label
    count as absent.  Without both classes all documents score alike, above the
    threshold.
    """
    labelled = labelled.filter(F.col("quality").isin(0, 1)).select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), "text", "quality")
    share = min(1.0, fit_rows / max(labelled.count(), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                rows = [row.tobytes() for row in _features(batch["text"]).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch["draw"], batch["quality"], pa.array(rows, pa.binary())],
                                                 ["draw", "quality", "features"])

    chosen = labelled.filter(F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000))
    sample = chosen.withColumn("quality", F.col("quality").cast("int")).mapInArrow(
        run, "draw long, quality int, features binary").toArrow().combine_chunks()
    order = np.argsort(sample["draw"].to_numpy(), kind="stable")
    good = sample["quality"].to_numpy()[order] == 1
    if not good.any() or good.all():
        return QualityModel(np.zeros(WIDTH), -1.0)
    # Read in place and widened once: the sample is the driver's largest object.
    packed = np.concatenate([np.frombuffer(chunk.buffers()[2], np.float16)[:len(chunk) * WIDTH] for chunk in sample["features"].chunks])
    features = packed.reshape(-1, WIDTH)[order].astype(np.float32)
    del sample, packed
    weights, strengths = _fit_pairs(features, good, np.random.default_rng(seed))
    return QualityModel(weights, float(np.quantile(strengths, 1 - good.mean())))


def _fit_pairs(features: np.ndarray, good: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Weights under which good rows beat bad ones, by gradient ascent with momentum, and all rows' strengths.

    Scales ``features`` in place.
    """
    mean = features.mean(axis=0, dtype=np.float64)
    square = np.einsum("ij,ij->j", features, features) / len(features)
    scale = (1 / (np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-4)).astype(np.float32)
    scale[:RUNS + PIECES] *= HASHED_WEIGHT
    features *= scale
    # Every row of the larger class meets some rivals, so pairs grow with the sample, not its square.
    pairs = RIVALS * max(good.sum(), (~good).sum())
    winners, losers = (rng.permutation(np.resize(np.flatnonzero(side), pairs)) for side in (good, ~good))
    weights, speed = np.zeros(WIDTH, np.float32), np.zeros(WIDTH, np.float32)
    for _ in range(STEPS):
        strength = features @ weights
        doubt = 1 / (1 + np.exp(np.clip(strength[winners] - strength[losers], -30, 30)))
        pull = np.bincount(winners, doubt, len(good)) - np.bincount(losers, doubt, len(good))
        speed = 0.9 * speed + (pull.astype(np.float32) @ features) / pairs - DECAY * weights
        weights = weights + STEP_SIZE * speed
    return (weights * scale).astype(np.float64), features @ weights


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of fitting: a fifth, by checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(5)) == 0, F.lit(True))


def fit_on_table(spark: SparkSession, docs: DataFrame, source_dir: str) -> QualityModel:
    """Fit to the labelled documents that are not held out."""
    labels = read_source(spark, source_dir, "labels").select("doc_id", "quality")
    return fit_quality(docs.select("doc_id", "text").filter(~held_out(F.col("doc_id"))).join(labels, "doc_id"))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, 1 being good."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return with_score(docs, fit_on_table(spark, docs, source_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``THRESHOLD`` or more."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    return with_score(whole, model).filter(F.col("score") >= THRESHOLD).select("document.*")
