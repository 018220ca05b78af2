"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Components are integers, and every assignment is exact.  Vectors are kept in chunks;
within a chunk and part they lie along a Hilbert curve, so neighbours in space are
neighbours in memory, and are cut into flat blocks.  A block stores the box around
its vectors and their sum.  In each round the distances between a box and the
codebook entries leave a shortlist: an entry that is farther from the whole box than
another entry can be from any vector in it is nobody's nearest.  A shortlist of one
settles the block by its sum alone; otherwise only the listed entries are compared.

A chunk is one stored row, so a round is one pass over the table, and tasks send
one sum per codebook entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from martlake.llm.storage import large_rows, stored
from martlake.sources.tables import read_source

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Scaled components are cut to this, so that sums of squares fit 64 bits up to 4,096 of them.
LIMIT = 1 << 24

BLOCK = 128
#: Components in a chunk (8 MB), and chunks that a Python worker takes at a time.
CHUNK_COMPONENTS = 1 << 21
CHUNKS_AT_A_TIME = 4


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Row order of integer ``points`` along a Hilbert curve through their bounding box.

    At most 31 dimensions, those with the widest range, take part.
    """
    low, high = points.min(axis=0), points.max(axis=0)
    axes = np.sort(np.argsort(low - high, kind="stable")[:31])
    bits = min(10, 62 // len(axes)) if len(axes) else 0
    span = np.maximum(high - low, 1)[axes]
    x = (((points[:, axes] - low[axes]) * ((1 << bits) - 1)) // span).T.copy()
    # From the top bit down, undo the reflections and swaps of the curve's cells.
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in x:
            turned = axis & bit != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(len(points), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    place = np.zeros(len(points), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | ((axis ^ flip) >> level & 1)
    return np.argsort(place, kind="stable")


def _squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=-1)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which ``entries`` can be nearest to a vector inside it."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = _squares(np.maximum(np.maximum(below, above), 0))
    farthest = _squares(np.maximum(np.abs(below), np.abs(above)))
    return nearest <= farthest.min(axis=1)[:, None]


def nearest_in_blocks(rows: np.ndarray, low: np.ndarray, high: np.ndarray,
                      entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | int]]:
    """Yield every block of ``rows`` with its number and its rows' nearest entries.

    The last is a single number where the block's shortlist has one entry.  Ties
    go to the lower index.
    """
    size = _squares(entries)
    for block, listed in enumerate(shortlists(low, high, entries)):
        near, members = np.flatnonzero(listed), rows[block * BLOCK:(block + 1) * BLOCK]
        if len(near) == 1:
            yield block, members, int(near[0])
        else:  # |x - c|^2 less |x|^2, which is the same for all entries
            yield block, members, near[(size[near] - 2 * (members @ entries[near].T)).argmin(axis=1)]


def scaled(column: pa.Array, width: int) -> np.ndarray:
    """Integer components of a list column without NULLs, shorter lists filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(values * SCALE).clip(-LIMIT, LIMIT)
    return out


def usable(vector: Column) -> Column:
    """Whether ``vector`` is there and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


_FIELDS = ("order", "rows", "low", "high", "sum")
_PART = StructType([StructField(name, BinaryType()) for name in _FIELDS])
_ARROW_PARTS = pa.list_(pa.struct([(name, pa.binary()) for name in _FIELDS]))


def _to_chunks(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """Chunks of the rows (``vector``, ``components``): the former, and the latter in blocks by part."""

    def block_up(values: np.ndarray) -> dict[str, bytes]:
        order = hilbert_order(values)
        rows, starts = values[order], np.arange(0, len(values), BLOCK)
        low, high, total = (f.reduceat(rows, starts, axis=0) for f in (np.minimum, np.maximum, np.add))
        return {"order": order.astype("<i4").tobytes(), "rows": rows.astype("<i4").tobytes(),
                "low": low.tobytes(), "high": high.tobytes(), "sum": total.tobytes()}

    def chunk(held: list[pa.Array], numbers: list[np.ndarray]) -> pa.RecordBatch:
        rows = pa.concat_arrays(held)
        made = [block_up(values) for values in np.split(np.concatenate(numbers), parts, axis=1)]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([made], _ARROW_PARTS)], ["vectors", "parts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most, count, held, numbers = CHUNK_COMPONENTS // width, 0, [], []
        for batch in batches:
            held.append(batch["vector"])
            numbers.append(scaled(batch["components"], width))
            count += batch.num_rows
            if count >= most:
                yield chunk(held, numbers)
                count, held, numbers = 0, [], []
        if count:
            yield chunk(held, numbers)

    schema = StructType([StructField("vectors", ArrayType(vectors.schema["vector"].dataType)),
                         StructField("parts", ArrayType(_PART))])
    return vectors.mapInArrow(run, schema)


def _read_part(part: dict[str, bytes], width: int) -> list[np.ndarray]:
    read = lambda name, kind: np.frombuffer(part[name], dtype=kind).astype(np.int64).reshape(-1, width)
    return [read("rows", "<i4"), *[read(name, "<i8") for name in ("low", "high", "sum")]]


def _next_codebooks(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, component) after one round of assigning and averaging."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), dtype=np.int64)  # the last place counts the vectors
        for batch in batches:
            for chunk in batch["parts"].to_pylist():
                for p, part in enumerate(chunk):
                    rows, low, high, sums = _read_part(part, width)
                    for block, members, entry in nearest_in_blocks(rows, low, high, books[p]):
                        if isinstance(entry, int):
                            total[p, entry, :width] += sums[block]
                            total[p, entry, width] += len(members)
                        else:
                            np.add.at(total[p, :, :width], entry, members)
                            total[p, :, width] += np.bincount(entry, minlength=entries)
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], ["place", "total"])

    # The driver receives one number per codebook component, whatever the number of vectors.
    sums = chunks.select("parts").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    for row in sums.collect():
        total[row["place"]] = row["total"]
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def _code(chunks: DataFrame, books: np.ndarray, kept: StructType) -> DataFrame:
    """Code and squared error of every vector under the final codebooks."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, chunk in enumerate(batch["parts"].to_pylist()):
                vectors = batch["vectors"].slice(i, 1).flatten()
                codes = np.zeros((len(vectors), parts), dtype=np.uint8)
                errors = np.zeros(len(vectors), dtype=np.int64)
                for p, part in enumerate(chunk):
                    rows, low, high, _ = _read_part(part, width)
                    entry = np.concatenate([np.broadcast_to(e, len(members)) for _, members, e in
                                            nearest_in_blocks(rows, low, high, books[p])])
                    order = np.frombuffer(part["order"], dtype="<i4")
                    codes[order, p] = entry
                    errors[order] += _squares(rows - books[p][entry])
                text = codes.tobytes().hex()
                step = 2 * parts
                yield pa.RecordBatch.from_arrays(
                    [vectors, pa.array([text[at:at + step] for at in range(0, len(text), step)]), pa.array(errors)],
                    ["vector", "code", "error"])

    schema = StructType([StructField("vector", kept), StructField("code", StringType()), StructField("error", LongType())])
    return chunks.mapInArrow(run, schema)


def compress_vectors(vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks for ``vectors`` and code every vector with them.

    Returns a table and the codebooks (part, entry, component).  The table has
    ``vector`` (a struct of the row's other columns), ``code`` (two hex digits per
    part) and ``error`` (the squared distance to what the code stands for).

    A component x counts as floor(4096 * x).  Rows whose vector is NULL or holds a
    NULL or non-finite component are left out.  Shorter vectors are filled up with
    zeros to the longest one's length, rounded up to a multiple of ``parts``.  The
    codebooks start as the vectors with the smallest ids (NULL last, equal ids by
    their components); with fewer than ``entries`` vectors they have fewer entries.
    """
    spark = vectors.sparkSession
    rest = [c for c in vectors.columns if c != column]
    kept = vectors.filter(usable(F.col(column))).select(F.struct(*rest).alias("vector"), F.col(column).alias("components"))
    longest = kept.agg(F.max(F.size("components"))).first()[0]
    struct = kept.schema["vector"].dataType
    if longest is None:
        empty = spark.createDataFrame([], StructType([
            StructField("vector", struct), StructField("code", StringType()), StructField("error", LongType())]))
        return empty, np.zeros((parts, 0, 0), dtype=np.int64)
    width = max(1, -(-longest // parts)) * parts
    first = kept.orderBy(F.col(f"vector.{id_column}").asc_nulls_last(), "components").limit(entries).select("components")
    start = scaled(first.toArrow()["components"].combine_chunks(), width)
    books = np.stack(np.split(start, parts, axis=1))
    with large_rows(spark, max(1, min(10_000, CHUNK_COMPONENTS // width))):
        chunks = stored(_to_chunks(kept, width, parts), "vector-chunks")
    with large_rows(spark, CHUNKS_AT_A_TIME):
        for _ in range(rounds):
            books = _next_codebooks(chunks, books)
        return stored(_code(chunks, books, struct), "vector-codes"), books


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of all that share its label."""
    codes, books = compress_vectors(read_source(spark, source_dir, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = codes.select("vector.vec_id", "vector.label", "code", "error")
    totals = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
