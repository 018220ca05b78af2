"""Surrogate keys for dimensions, and audits of declared keys.

Keys are deterministic and stable: new members are numbered in natural-key
order (NULLs first) after the largest key already in use, and members that
already exist keep their keys on every rerun.  Members are range-partitioned by
their natural key, materialised, given their place within each partition, and
shifted by the row counts of the partitions before them, so no task holds them
all.

Primary and foreign keys are not enforced by Parquet tables; the audits here
return the violating key values instead, so a load can report them without
rejecting the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_key_part"
_POS = "_key_pos"


def _null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = left[cols[0]].eqNullSafe(right[cols[0]])
    for c in cols[1:]:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def number_rows(df: DataFrame, order_cols: Sequence[str], key_col: str,
                start_after: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key_col``: consecutive longs from ``start_after + 1`` in ``order_cols`` order.

    ``order_cols`` must identify rows (distinct members).  The result does not
    depend on how ``df`` is partitioned.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitions hold consecutive stretches of the global order; the
    # checkpoint fixes partition contents so positions are computed once.
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # Position inside the partition: the id's low 33 bits count rows in order.
    ranged = ranged.withColumn(_POS, F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33))
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # ``offsets`` has one row per partition, so broadcasting it is bounded.
    keyed = ranged.join(F.broadcast(offsets), _PART)
    key = F.lit(start_after) + F.coalesce(F.col("_offset"), F.lit(0)) + F.col(_POS) + F.lit(1)
    return keyed.select(key.cast("long").alias(key_col), *df.columns)


def number_within(df: DataFrame, group_col: str, order_cols: Sequence[str], key_col: str) -> DataFrame:
    """Like :func:`number_rows`, but each value of ``group_col`` is numbered from 1.

    Meant for few groups, such as the columns of a table.
    """
    numbered = number_rows(df, [group_col, *order_cols], "_place")
    first = numbered.groupBy(group_col).agg(F.min("_place").alias("_first"))
    return (numbered.join(first, group_col)
            .select((F.col("_place") - F.col("_first") + 1).alias(key_col), *df.columns))


def new_members(observed: DataFrame, existing: DataFrame, natural_cols: Sequence[str]) -> DataFrame:
    """Distinct natural-key tuples of ``observed`` absent from ``existing``.

    NULL is a member value: comparison is null-safe.
    """
    candidates = observed.select(*natural_cols).distinct()
    known = existing.select(*natural_cols)
    return candidates.join(known, _null_safe_match(candidates, known, natural_cols), "left_anti")


def extend_dimension(existing: DataFrame, observed: DataFrame, natural_cols: Sequence[str],
                     key_col: str) -> DataFrame:
    """Rows to append to a dimension: members of ``observed`` it lacks, keyed.

    Keys start after the largest key of ``existing`` (or at 1), so existing
    members keep their keys and every new key exceeds every old one.
    """
    start = existing.agg(F.max(key_col)).first()[0] or 0
    fresh = new_members(observed, existing, natural_cols)
    return number_rows(fresh, natural_cols, key_col, start_after=int(start))


def duplicate_keys(df: DataFrame, key_cols: Sequence[str], count_col: str = "row_count",
                   null_is_violation: bool = True) -> DataFrame:
    """Key values carried by two or more rows, or NULL keys, with their row counts.

    Counting is a partial aggregation, so a hot key costs one row per task
    before the shuffle.
    """
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_col))
    violation = F.col(count_col) > 1
    if null_is_violation:
        for c in key_cols:
            violation = violation | F.col(c).isNull()
    return counts.filter(violation)


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: ``fact_col`` of the fact refers to ``dim_col`` of ``dimension``."""

    key_name: str
    fact_col: str
    dimension: DataFrame
    dim_col: str


def orphan_keys(fact: DataFrame, references: Sequence[Reference],
                value_type: str = "string") -> DataFrame:
    """Non-NULL fact key values that no dimension row carries.

    One row per (``key_name``, ``key_value``) with ``row_count`` fact rows.
    The fact is read once: every row fans out to one (key name, value) pair
    per reference, pairs are counted (a partial aggregation, so hot values
    are combined inside each task), and one anti join against the union of
    the dimensions' keys keeps the orphans.  Values compare as ``value_type``.
    """
    pairs = F.array(*[F.struct(F.lit(ref.key_name).alias("key_name"),
                               F.col(ref.fact_col).cast(value_type).alias("key_value"))
                      for ref in references])
    counts = (fact.select(F.inline(pairs)).filter(F.col("key_value").isNotNull())
              .groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("row_count")))
    known = None
    for ref in references:
        keys = ref.dimension.select(F.lit(ref.key_name).alias("key_name"),
                                    F.col(ref.dim_col).cast(value_type).alias("key_value"))
        known = keys if known is None else known.unionByName(keys)
    return counts.join(known.distinct(), ["key_name", "key_value"], "left_anti")
