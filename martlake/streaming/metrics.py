"""Streams checked by rules, with the violations of every micro-batch.

A micro-batch stores its rows and then its counts, both below its batch id and
replacing an earlier attempt.  A batch that was cut short is processed again, so
rows and counts are complete and counted once wherever a run stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.quality import Rule, keep_passing, violation_counts
from martlake.sources.lakehouse import Lakehouse
from martlake.streaming.files import run_foreach_batch

BATCH_COUNTS_SCHEMA = "rule string, action string, violations bigint, input_rows bigint"


def run_checked(lake: Lakehouse, name: str, stream: DataFrame, rules: Sequence[Rule],
                store: Callable[[DataFrame, int], None]) -> DataFrame:
    """Hand the rows of every new micro-batch that pass ``rules`` to ``store(rows, batch_id)``.

    ``store`` must write the rows in one action and replace what an earlier
    attempt of the batch wrote.  Returns the counts per batch and rule, published
    as ``<name>_rule_batches``.
    """
    folder = lake.path(name, "rule_counts")
    counts = lake.spark.createDataFrame([], BATCH_COUNTS_SCHEMA)
    counts.write.mode("overwrite").parquet(f"{folder}/batch_id=-1")  # the folder exists before any batch

    def handle(batch: DataFrame, batch_id: int) -> None:
        store(keep_passing(batch, rules), batch_id)
        # Counted apart from the write, whose plan may skip a batch that keeps no row;
        # only the columns that the rules name are read again.
        (violation_counts(batch, rules, rows_col="input_rows").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}"))

    run_foreach_batch(stream, handle, lake.path(name, "_checkpoint"))
    return lake.register_path(f"{name}_rule_batches", folder, schema=counts.schema.add("batch_id", "long"),
                              properties={"quality": "metrics"})


def rule_totals(batch_counts: DataFrame) -> DataFrame:
    """Per rule: total ``violations`` and ``kept`` rows over all recorded batches."""
    return batch_counts.groupBy("rule", "action").agg(
        F.sum("violations").cast("bigint").alias("violations"),
        (F.sum("input_rows") - F.sum("violations")).cast("bigint").alias("kept"))
