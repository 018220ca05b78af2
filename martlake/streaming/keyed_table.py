"""Tables with one row per key, refreshed by writing only the rows that changed.

The rows lie in a *base*, stored bucketed by the keys, and in a log with one
folder per micro-batch that holds the new content of the rows it changed.
Readers see the newest row of every key.  :meth:`KeyedTable.compact` folds the
log into a new base; until then a refresh costs a write of its changes alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martlake.sources.lakehouse import Lakehouse

BASE_BATCH = "martlake.base_batch"
BUCKETS = "martlake.buckets"
KEYS = "martlake.keys"
# Keys per bucket aimed for when a base is first written; a later compaction
# doubles the bucket count once buckets average twice that.
KEYS_PER_BUCKET = 1_000_000


class KeyedTable:
    """The table ``name`` of ``lake``, one row per ``keys``; rows are replaced, never removed."""

    def __init__(self, lake: Lakehouse, name: str, keys: Sequence[str], schema: StructType,
                 comment: str | None = None, properties: dict[str, str] | None = None):
        self.lake, self.name, self.keys, self.schema = lake, name, list(keys), schema
        self.comment, self.properties = comment, properties
        self.base = f"{name}_base"
        self.log = lake.path(name, "changes")
        # An empty batch -1 gives the log its columns before any change arrives.
        self.store(lake.spark.createDataFrame([], schema), -1)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Log ``rows`` as what micro-batch ``batch_id`` changed, replacing an earlier attempt."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.log}/batch_id={batch_id}")

    def last_batch(self) -> int:
        """The newest micro-batch in the log, -1 before any."""
        newest = self.lake.spark.sql(f"SELECT max(batch_id) FROM parquet.`{self.log}`").first()[0]
        return self._base_batch() if newest is None else newest

    def _base_batch(self) -> int:
        return int(self.lake.properties(self.base)[BASE_BATCH]) if self.lake.exists(self.base) else -1

    def _query(self, until: int | None = None) -> str:
        """SQL of the newest row per key, over all batches or those up to ``until``."""
        names = ", ".join(f"`{k}`" for k in self.keys)
        others = [c for c in self.schema.fieldNames() if c not in self.keys]
        logged = f"parquet.`{self.log}` WHERE batch_id > {self._base_batch()}"
        if until is not None:
            logged += f" AND batch_id <= {until}"
        content = ", ".join(f"'{c}', `{c}`" for c in others)
        columns = ", ".join([f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" if f.name in self.keys
                             else f"_row.`{f.name}` AS `{f.name}`" for f in self.schema.fields])
        newest = (f"SELECT {columns} FROM (SELECT {names}, max_by(named_struct({content}), batch_id) AS _row "
                  f"FROM {logged} GROUP BY {names})")
        if not self.lake.exists(self.base):
            return newest
        same = " AND ".join(f"b.`{k}` <=> l.`{k}`" for k in self.keys)
        kept = ", ".join(f"b.`{c}`" for c in self.schema.fieldNames())
        return (f"SELECT {kept} FROM {self.lake.name(self.base)} b "
                f"LEFT ANTI JOIN (SELECT {names} FROM {logged}) l ON {same} UNION ALL {newest}")

    def rows(self, until: int | None = None) -> DataFrame:
        """The newest row of every key, as of micro-batch ``until`` if given.

        Batches that a compaction has folded in can no longer be told apart.
        """
        return self.lake.spark.sql(self._query(until))

    def changes(self, after: int) -> DataFrame:
        """The newest content of every row changed since micro-batch ``after``."""
        logged = self.lake.spark.read.parquet(self.log).filter(f"batch_id > {after}").select(*self.keys).distinct()
        return self.rows().join(logged, self.keys, "left_semi")

    def publish(self) -> DataFrame:
        """Publish the rows under the table's name; readers always see the newest."""
        return self.lake.define(self.name, self._query(), self.comment, self.properties)

    def compact(self) -> DataFrame:
        """Fold the log into a new base and publish it; changes no row.

        A compaction that is cut short leaves the old base and the log readable.
        """
        last, old = self.last_batch(), {}
        if self.lake.exists(self.base):
            old = self.lake.properties(self.base)
        rows = self.rows(last).checkpoint()
        count = rows.count()
        buckets = int(old.get(BUCKETS, 0))
        if not buckets:
            limit = int(self.lake.spark.conf.get("spark.sql.shuffle.partitions"))
            buckets = max(1, min(limit, -(-count // KEYS_PER_BUCKET)))
        elif int(old[KEYS]) > 2 * KEYS_PER_BUCKET * buckets:
            buckets *= 2  # each bucket splits into exactly two
        self.lake.replace(self.base, rows, bucket_by=(buckets, self.keys),
                          properties={BASE_BATCH: str(last), BUCKETS: str(buckets), KEYS: str(count)})
        return self.publish()
