"""Incremental file ingestion with Structured Streaming.

A file stream remembers, in its checkpoint, which files it has processed, and
the file sink commits each micro-batch through its own log, so every input
file is appended exactly once across runs and a restart resumes after the
last committed batch.  Jobs run with ``trigger(availableNow=True)``: process
what has arrived, then stop -- the scheduled-refresh style of a pipeline.

A stream's schema is fixed on its first run and saved beside the checkpoint
(written and read through Spark, so any shared file system works); later
runs reuse it even if new files would infer differently, until a column is
added on purpose.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from martlake.sources.tables import source_path


# Marks the columns that a saved schema gained after its first run.
ADDED = "added"
# Input of one micro-batch: a long history is taken in steps, each committed by itself.
BATCH_BYTES = 256 << 30


def file_stream(spark: SparkSession, folder: str, fmt: str, schema: StructType,
                glob: str | None = None, **options: str) -> DataFrame:
    """A streaming DataFrame over the files of ``folder`` (optionally filtered by ``glob``).

    A micro-batch takes files of about :data:`BATCH_BYTES` unless ``options`` set another limit.
    """
    if "maxFilesPerTrigger" not in options:
        options = {"maxBytesPerTrigger": str(BATCH_BYTES), **options}
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def table_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` read as a stream, be it one Parquet file or a folder of them."""
    path = source_path(source_dir, name)
    table = spark.read.parquet(path)
    # Spark streams folders only, so a single file is picked out of its folder.
    if [f.rpartition("/")[2] for f in table.inputFiles()] == [f"{name}.parquet"]:
        return file_stream(spark, source_dir, "parquet", table.schema, glob=f"{name}.parquet")
    return file_stream(spark, path, "parquet", table.schema)


def fixed_schema(spark: SparkSession, schema_dir: str, infer: Callable[[], StructType]) -> StructType:
    """The schema saved in ``schema_dir``; on the first run, ``infer()`` saved there."""
    # Appending no rows makes sure the folder exists, so the read below finds
    # either nothing (first run) or the saved schema.
    spark.createDataFrame([], "value string").write.mode("append").text(schema_dir)
    saved = [StructType.fromJson(json.loads(row[0])) for row in spark.read.text(schema_dir).collect()]
    if saved:
        return max(saved, key=len)  # a schema only ever gains columns
    schema = infer()
    _save_schema(spark, schema_dir, schema)
    return schema


def add_column(spark: SparkSession, schema_dir: str, name: str, kind: DataType) -> None:
    """Give the schema saved in ``schema_dir`` a further column, unless it has it already.

    The column is marked as added, since files written before do not hold it.
    """
    schema = fixed_schema(spark, schema_dir, StructType)
    if name not in schema.fieldNames():
        _save_schema(spark, schema_dir, StructType([*schema, StructField(name, kind, metadata={ADDED: True})]))


def _save_schema(spark: SparkSession, schema_dir: str, schema: StructType) -> None:
    (spark.createDataFrame([(schema.json(),)], "value string").coalesce(1)
     .write.mode("append").text(schema_dir))


def csv_header_schema(spark: SparkSession, folder: str) -> StructType:
    """All-text schema with the header's column names, in order."""
    names = spark.read.option("header", "true").option("inferSchema", "false").csv(folder).columns
    return StructType([StructField(name, StringType(), True) for name in names])


def json_inferred_schema(spark: SparkSession, folder: str) -> StructType:
    """Schema inferred from the JSON lines already in ``folder``."""
    inferred = spark.read.option("columnNameOfCorruptRecord", "_corrupt_record").json(folder).schema
    return StructType([f for f in inferred.fields if f.name != "_corrupt_record"])


def run_available(stream: DataFrame, output: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append everything that has arrived to ``output``, then stop."""
    (stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(output).awaitTermination())


def run_foreach_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every micro-batch that has arrived to ``handle(batch, batch_id)``, then stop.

    ``handle`` must be idempotent per batch id: after a failure the last batch
    is handed over again.
    """
    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
