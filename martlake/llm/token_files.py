"""Token id files: all documents' ids in order, range coded in independent blocks.

A token file set is a Parquet folder with one row per chunk of consecutive
documents: where the chunk stands (``part``, ``chunk``), the documents' ids and
token counts, and the coded blocks with a checksum each.  Parquet's writer
commits the files, so a lost task leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.id_coder import decode_ids, encode_ids
from martlake.llm.tokens import encoder, tokenizer_json
from martlake.session import new_run_dir
from martlake.sources.tables import read_source

END_ID = 1
#: A chunk is closed when it holds this many ids; a longer document has its own.
CHUNK_IDS = 4_000_000

FILE_SCHEMA = ("part int, chunk int, n_ids long, doc_ids array<long>, counts array<long>, "
               "block_ids array<int>, block_crc32 array<long>, blocks array<binary>")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of all rows of (doc_id, text), in ascending ``doc_id`` order, to ``folder``.

    ``end_id`` follows every text; a NULL or empty text has no other.  Rows
    without a ``doc_id`` come first; repeated rows are written as often as they occur.
    """
    definition = tokenizer_json(tokenizer_path)

    def chunk_row(part: int, chunk: int, ids: list, doc_ids: list, counts: list) -> pa.RecordBatch:
        whole = np.concatenate(ids)
        blocks = encode_ids(whole)
        ends = np.cumsum([n for n, _ in blocks])
        sums = [crc32(whole[end - n:end].astype("<u4")) for end, (n, _) in zip(ends, blocks)]
        row = {"part": part, "chunk": chunk, "n_ids": len(whole), "doc_ids": doc_ids, "counts": counts,
               "block_ids": [n for n, _ in blocks], "block_crc32": sums, "blocks": [b for _, b in blocks]}
        return pa.RecordBatch.from_pylist([row], schema=arrow)

    arrow = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                       ("block_ids", pa.list_(pa.int32())), ("block_crc32", pa.list_(pa.int64())),
                       ("blocks", pa.list_(pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        part, chunk, held = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, counts = [], [], []
        for whole in batches:
            for batch, flat, offsets in encode(whole):
                # The end id goes behind each document's own ids.
                ids.append(np.insert(flat, offsets[1:], np.uint32(end_id)))
                held += len(ids[-1])
                doc_ids += batch["doc_id"].to_pylist()
                counts += (np.diff(offsets) + 1).tolist()
                if held >= CHUNK_IDS:
                    yield chunk_row(part, chunk, ids, doc_ids, counts)
                    chunk, held, ids, doc_ids, counts = chunk + 1, 0, [], [], []
        if counts:
            yield chunk_row(part, chunk, ids, doc_ids, counts)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Decode a token file set: one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and, on request, ``ids``.  A block whose ids do not match their
    checksum raises an error.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    # One row per part, then one window per part: no task sees all chunks.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("part").alias("of_part"), F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.select("part", "chunk", "n_ids")
              .withColumn("chunk_start", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
              .join(parts, F.col("part") == F.col("of_part"))
              .select("part", "chunk", (F.col("part_start") + F.col("chunk_start")).alias("first")))

    def decode(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in chunks:
            for row in frame.itertuples():
                blocks = decode_ids(list(zip(map(int, row.block_ids), row.blocks)))
                if [crc32(b.astype("<u4")) for b in blocks] != list(row.block_crc32):
                    raise ValueError(f"damaged block in part {row.part}, chunk {row.chunk}")
                ids = np.concatenate(blocks).astype("<u4")
                ends = np.cumsum(row.counts)
                own = [ids[end - n:end] for end, n in zip(ends, row.counts)]
                out = pd.DataFrame({"part": row.part, "chunk": row.chunk, "doc_id": pd.array(row.doc_ids, dtype="Int64"),
                                    "place": ends - row.counts, "n_tokens": row.counts,
                                    "ids_crc32": [crc32(x) for x in own]})
                yield out.assign(ids=[x.astype(np.int32) for x in own]) if with_ids else out

    kept = "part int, chunk int, doc_id long, place long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return (files.mapInPandas(decode, kept).join(starts, ["part", "chunk"])
            .select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids))


def documents_through_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document to token files and report what they hold when read back."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(read_source(spark, source_dir, "documents"), folder)
    return read_token_files(spark, folder)
