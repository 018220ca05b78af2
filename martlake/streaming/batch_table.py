"""Append-only tables of a stream: a folder per micro-batch, merged partition by partition.

Every micro-batch adds small files to each partition (such as a day) it has rows
for.  :meth:`BatchTable.compact` writes the rows of a partition that has too many
files into new ones and points the catalog's partition there; partitions that are
fine stay where they are.  Files are never changed in place, so a merge that fails
leaves the old ones readable, and the stream goes on with its next micro-batch.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlake.sources.lakehouse import Lakehouse

MERGED_BATCH = "martlake.merged_batch"
TARGET_BYTES = 128 << 20


class BatchTable:
    """The table ``name`` of ``lake``, stored by ``partition`` (a column of ``schema``)."""

    def __init__(self, lake: Lakehouse, name: str, schema: StructType, partition: str,
                 comment: str | None = None, properties: dict[str, str] | None = None):
        self.lake, self.name, self.schema, self.partition = lake, name, schema, partition
        self.comment, self.properties = comment, properties
        self.merged = f"{name}_merged"
        self.data = lake.path(name, "data")
        self._listed: DataFrame | None = None

    def create(self) -> None:
        """Make sure that the table's folder exists before any batch."""
        self.store(self.lake.spark.createDataFrame([], self.schema), -1)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of micro-batch ``batch_id``, replacing an earlier attempt.

        Most partition values get one file; one that holds much of the batch is
        written by several tasks.
        """
        self._listed = None
        (rows.hint("rebalance", self.partition).write.mode("overwrite").partitionBy(self.partition)
         .parquet(f"{self.data}/batch_id={batch_id}"))

    def _merged_batch(self) -> int:
        return int(self.lake.properties(self.merged)[MERGED_BATCH]) if self.lake.exists(self.merged) else -1

    def _stored(self) -> DataFrame:
        # Finding the files takes a job for each micro-batch, so they are looked up again only after a write.
        if self._listed is None:
            # Only the partition columns are typed here; a folder without files would lack them.
            fields = [*self.schema, *StructType().add("batch_id", "long")]
            self._listed = self.lake.spark.read.schema(StructType(fields)).parquet(self.data)
        return self._listed

    def batches(self, after: int) -> DataFrame:
        """Rows of the micro-batches after ``after``, with their ``batch_id``; others are not read."""
        return self._stored().filter(F.col("batch_id") > after)

    def last_batch(self) -> int:
        """The newest micro-batch with rows, -1 before any."""
        newest = self._stored().agg(F.max("batch_id")).first()[0]
        return -1 if newest is None else newest

    def publish(self) -> DataFrame:
        """Publish all rows under the table's name, in the declared columns and types."""
        if self._stored().isEmpty():
            return self.lake.create_or_replace(self.name, self.schema, comment=self.comment, properties=self.properties)
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema)
        query = f"SELECT {columns} FROM parquet.`{self.data}`"
        if self.lake.exists(self.merged):
            names = ", ".join(f"`{c}`" for c in self.schema.fieldNames())
            query = (f"SELECT {names} FROM {self.lake.name(self.merged)} UNION ALL "
                     f"{query} WHERE batch_id > {self._merged_batch()}")
        return self.lake.define(self.name, query, self.comment, self.properties)

    def _files(self, rows: DataFrame) -> DataFrame:
        """Per partition value of ``rows``, as read from files: their number, bytes, rows and folders."""
        each = rows.groupBy(self.partition, F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.file_size").alias("bytes")).agg(F.count(F.lit(1)).alias("rows"))
        folder = F.regexp_extract("file", r"^(.*)/[^/]*$", 1)
        return each.select(self.partition, "bytes", "rows", folder.alias("folder"))

    def file_counts(self) -> DataFrame:
        """Per partition value: the ``rows``, ``files``, ``bytes`` and ``folders`` behind the published rows."""
        found = self._files(self.batches(self._merged_batch()))
        if self.lake.exists(self.merged):
            found = found.unionByName(self._files(self.lake.stored_rows(self.merged)))
        return found.groupBy(self.partition).agg(
            F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
            F.collect_set("folder").alias("folders"))

    def _dealt_for_merge(self, rows: DataFrame, merge: DataFrame) -> DataFrame:
        """Those of ``rows`` whose partition value is a ``_value`` of ``merge``, dealt over ``wanted`` tasks each.

        ``merge`` has one row per value and goes to every task, so the rows are moved only once.
        """
        part = F.when(F.col("wanted") > 1, F.pmod(F.xxhash64(*[F.hash(c) for c in rows.columns]), F.col("wanted")))
        return (rows.join(F.broadcast(merge), F.col(self.partition).eqNullSafe(F.col("_value")))
                .withColumn("_part", part).repartition(self.partition, "_part").select(*rows.columns))

    def compact(self, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Merge the files of every partition value into as few of ``target_bytes`` as can be.

        Returns per value its ``row_count``, ``files_before`` and ``files_after``.
        Values whose files need no merge are not rewritten.
        """
        last = max(self.last_batch(), self._merged_batch())
        wanted = F.least("files", F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1)))
        before = self.file_counts().withColumn("wanted", wanted).checkpoint()
        crowded = (F.size("folders") > 1) | (F.col("files") > F.col("wanted"))
        merge = before.filter(crowded).select(F.col(self.partition).alias("_value"), "wanted")
        folder = self.lake.path(self.name, "merged", uuid.uuid4().hex)
        self._dealt_for_merge(self.publish(), merge).write.partitionBy(self.partition).parquet(folder)
        # The driver gets one folder per partition value, which the catalog needs from it.
        moved = self._files(self.lake.spark.read.schema(self.schema).parquet(folder)).select(self.partition, "folder")
        kept = before.filter(~crowded).select(self.partition, F.col("folders")[0].alias("folder"))
        places = moved.unionByName(kept).select(F.col(self.partition).cast("string"), "folder").distinct().collect()
        self.lake.register_partitions(self.merged, self.schema, self.partition, {v: unquote(f) for v, f in places},
                                      properties={MERGED_BATCH: str(last)})
        self.publish()
        after = self.file_counts().select(F.col(self.partition).alias("_value"), F.col("rows").alias("row_count"),
                                          F.col("files").alias("files_after"))
        return (before.join(after, F.col(self.partition).eqNullSafe(F.col("_value")))
                .select(self.partition, "row_count", F.col("files").alias("files_before"), "files_after"))
