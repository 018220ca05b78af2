"""Near-duplicate vectors by product quantisation.

Vectors are filed in coarse inverted lists; what is left after the list's centre
is coded by subspace.  A query meets every list that can hold a vector close
enough to it, and distances to the members come from lookup tables.  Members that
may be close enough, given how far each code is from its vector, are compared by
exact cosine, so no link is missed.

Equal vectors are handled as one.  Lists are dealt to blocks of about equal size,
and every two blocks meet once.  No task holds more than two blocks, however
crowded a list is, and each returns counts and a spanning set of links instead of
all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.components import connected_components
from martlake.llm.storage import stored
from martlake.sources.tables import read_source

MIN_COSINE = 0.95
#: The index is fitted to at most about this many vectors; all vectors are filed.
FIT_ROWS = 20_000
#: A list for every so many vectors, within bounds that the sample can fit.
VECTORS_PER_LIST, MIN_LISTS, MAX_LISTS = 200, 4, 512
SUBSPACES, CODES = 8, 256
#: Most vectors in a block; smaller tables are cut finer, so that many tasks share the work.
BLOCK, SMALL_BLOCK, SHARED_BLOCKS = 8192, 256, 16
#: Queries looked up at a time.
QUERIES = 512


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def _centres(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means; empty clusters keep their centre."""
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        own = _nearest(points, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, weights=points[:, d], minlength=len(centres)) for d in range(points.shape[1])], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


class ProductQuantiser:
    """Coarse centres, and code books for the residuals' subspaces."""

    def __init__(self, sample: np.ndarray, lists: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.width = -(-sample.shape[1] // SUBSPACES)
        self.lists = _centres(sample, lists, rng)
        rest = self._split(sample - self.lists[_nearest(sample, self.lists)])
        self.books = [_centres(rest[:, m], CODES, rng) for m in range(SUBSPACES)]

    def _split(self, vectors: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(vectors), self.width * SUBSPACES))
        padded[:, :vectors.shape[1]] = vectors
        return padded.reshape(len(vectors), SUBSPACES, self.width)

    def may_hold(self, vectors: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
        """Whether each list can hold a vector within ``reach`` of each of ``vectors``, filed under ``own``.

        A list's members are no farther from its centre than from any other.  The
        difference of a point's squared distances to two centres changes by at most
        twice the gap between the centres for each unit that the point moves.
        """
        square = (self.lists ** 2).sum(1)
        far = square - 2 * vectors @ self.lists.T
        gap = np.sqrt(np.maximum(square[:, None] + square - 2 * self.lists @ self.lists.T, 0))
        return far - far[np.arange(len(own)), own][:, None] <= 2 * reach * gap[own] + 1e-6

    def code(self, vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors filed under ``centre``, and the distance of each from its code."""
        rest = self._split(vectors - centre)
        codes = np.stack([_nearest(rest[:, m], book) for m, book in enumerate(self.books)], axis=1)
        error = sum(((rest[:, m] - book[codes[:, m]]) ** 2).sum(1) for m, book in enumerate(self.books))
        return codes, np.sqrt(error)

    def distances(self, queries: np.ndarray, centre: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of every query from every coded vector, by table lookup."""
        rest = self._split(queries - centre)
        total = np.zeros((len(codes), len(queries)))
        for m, book in enumerate(self.books):
            table = (book ** 2).sum(1)[:, None] + (rest[:, m] ** 2).sum(1) - 2 * book @ rest[:, m].T
            total += table[codes[:, m]]
        return np.sqrt(np.maximum(total, 0)).T


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    return matrix / np.sqrt((matrix ** 2).sum(1))[:, None]


def _roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each node over the links (a, b)."""
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link rows of (vec_id, embedding) whose cosine is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (smallest ``vec_id`` reachable, itself included).  NULL and
    zero vectors, and those with NULL or non-finite components, link with
    nothing; neither do vectors of different lengths.  Rows without a ``vec_id``
    are returned unlinked; repeated rows count as vectors of their own.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    found = vectors.filter(F.coalesce(usable, F.lit(False)))
    classes = stored(found.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
                     "vector-classes")
    results = []
    for (size,) in classes.select(F.size("embedding")).distinct().collect():  # normally one length
        results.append(_linked_classes(classes.filter(F.size("embedding") == size), min_cosine))
    if not results:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = results[0]
    for more in results[1:]:
        linked = linked.unionByName(more)
    return (vectors.join(linked.withColumn("known", F.lit(True)), "embedding", "left")
            .select("vec_id", F.when(F.col("known") & F.col("vec_id").isNotNull(), F.col("n_links")).otherwise(0).alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id")))


def _linked_classes(classes: DataFrame, min_cosine: float) -> DataFrame:
    """Links among different vectors of one length: (embedding, n_links, component_id)."""
    total = classes.count()
    share = min(1.0, FIT_ROWS / total)
    draw = F.pmod(F.xxhash64(F.lit(9), "id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)
    sample = _unit(classes.filter(draw).orderBy("id").select("embedding").toPandas()["embedding"]) if total > 1 else None
    if sample is None or not len(sample):
        return classes.select("embedding", (F.col("copies") - 1).alias("n_links"), F.col("id").alias("component_id"))
    index = ProductQuantiser(sample, min(max(total // VECTORS_PER_LIST, MIN_LISTS), MAX_LISTS))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _nearest(_unit(batch["embedding"].to_pandas()), index.lists)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int32))],
                                                 ["id", "copies", "embedding", "list"])

    filed = stored(classes.select("id", "copies", "embedding").mapInArrow(
        file, "id long, copies long, embedding array<double>, list int"), "vector-lists")
    blocks = max(math.ceil(total / BLOCK), min(math.ceil(total / SMALL_BLOCK), SHARED_BLOCKS))
    # One row per list, of which there are at most MAX_LISTS.
    sizes = sorted(filed.groupBy("list").count().collect())
    starts = np.cumsum([0] + [size for _, size in sizes]).tolist()
    places = classes.sparkSession.createDataFrame(
        [(here, size, start) for (here, size), start in zip(sizes, starts)], "list int, size long, start long")
    place = F.col("start") + F.pmod(F.xxhash64("id"), F.col("size"))
    pairs = (filed.join(F.broadcast(places), "list")
             .withColumn("block", F.floor(place * blocks / total).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "list", "id", "copies", "embedding"))
    reach = math.sqrt(2 - 2 * min_cosine)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        block, lists, ids, copies = (rows[c].to_numpy() for c in ("block", "list", "id", "copies"))
        vectors = _unit(rows["embedding"])
        asks, files = np.flatnonzero(block == low), np.flatnonzero(block == high)
        meets = index.may_hold(vectors[asks], lists[asks], reach)
        label, links = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        for here in np.unique(lists[files]):
            members, queries = files[lists[files] == here], asks[meets[:, here]]
            codes, error = index.code(vectors[members], index.lists[here])
            for start in range(0, len(queries), QUERIES):
                part = queries[start:start + QUERIES]
                close = index.distances(vectors[part], index.lists[here], codes) <= reach + error + 1e-6
                a, b = part[close.any(1)], members[close.any(0)]
                linked = (vectors[a] @ vectors[b].T >= min_cosine) & (ids[a][:, None] != ids[b])
                links[a] += linked @ copies[b]
                if low != high:  # within a block, both vectors of a link ask
                    links[b] += copies[a] @ linked
                one, other = np.nonzero(linked)
                one, other = a[one], b[other]
                apart = label[one] != label[other]
                if apart.any():
                    label = _roots(len(rows), np.concatenate([np.arange(len(rows)), one[apart]]),
                                   np.concatenate([label, other[apart]]))
        found = links > 0
        return pd.DataFrame({"id": ids[found], "root": ids[label[found]], "links": links[found]})

    met = stored(pairs.groupBy("low", "high").applyInPandas(compare, "id long, root long, links long"), "vector-links")
    labels = connected_components(met.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    return (classes.join(counts, "id", "left").join(labels, classes["id"] == labels["node"], "left")
            .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, and whether it is kept."""
    linked = link_vectors(read_source(spark, source_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
