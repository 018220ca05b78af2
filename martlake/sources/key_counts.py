"""Key audits of a table that grows load by load.

Each load stores how many of its rows carry each key value.  The next load's audit
compares its own values with those counts, so neither it nor any later audit reads
the table again.  A load repeated under its name replaces its counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.keys import Reference
from martlake.sources.lakehouse import Lakehouse

COUNTS = "key_name string, key_value string, rows bigint"


class KeyCounts:
    """Counts of the ``keys`` of ``table``, by load; loads are named in the order they belong in."""

    def __init__(self, lake: Lakehouse, table: str, keys: Sequence[str]):
        self.lake, self.keys = lake, list(keys)
        self.folder = lake.path(table, "key_counts")

    def add(self, load: str, rows: DataFrame) -> None:
        """Count the key values of a load's rows, NULL included (one row per value and task is shuffled)."""
        pairs = F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("string").alias("key_value")) for k in self.keys])
        counts = rows.select(F.inline(pairs)).groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("rows"))
        counts.write.mode("overwrite").parquet(f"{self.folder}/load={load}")

    def _counts(self) -> DataFrame:
        return self.lake.spark.read.schema(f"{COUNTS}, load string").parquet(self.folder)

    def repeats(self, key: str, load: str) -> DataFrame:
        """Values of ``key`` in ``load`` that are NULL or, with the loads before it, occur at least twice.

        Returns ``key_value``, the load's ``new_rows`` and the ``rows_so_far``.
        """
        counts = self._counts().filter((F.col("key_name") == key) & (F.col("load") <= load))
        new = counts.filter(F.col("load") == load).select("key_value", F.col("rows").alias("new_rows"))
        known = new.select(F.col("key_value").alias("value"))
        earlier = (counts.filter(F.col("load") < load)
                   .join(known, F.col("key_value").eqNullSafe(F.col("value")), "left_semi")
                   .groupBy(F.col("key_value").alias("value")).agg(F.sum("rows").alias("before")))
        so_far = F.col("new_rows") + F.coalesce("before", F.lit(0))
        return (new.join(earlier, F.col("key_value").eqNullSafe(F.col("value")), "left")
                .select("key_value", "new_rows", so_far.alias("rows_so_far"))
                .filter(F.col("key_value").isNull() | (F.col("rows_so_far") > 1)))

    def orphans(self, references: Sequence[Reference], load: str | None = None) -> DataFrame:
        """Non-NULL values, of ``load`` or of all loads, that no row of their dimension carries.

        Returns ``key_name``, ``key_value`` and ``row_count``, as a full audit does.
        """
        counts = self._counts().filter(F.col("key_value").isNotNull())
        if load is not None:
            counts = counts.filter(F.col("load") == load)
        counts = counts.groupBy("key_name", "key_value").agg(F.sum("rows").alias("row_count"))
        out = None
        for ref in references:
            known = ref.dimension.select(F.col(ref.dim_col).cast("string").alias("key_value"))
            lost = counts.filter(F.col("key_name") == ref.fact_col).join(known, "key_value", "left_anti").select(
                F.lit(ref.key_name).alias("key_name"), "key_value", "row_count")
            out = lost if out is None else out.unionByName(lost)
        return out
