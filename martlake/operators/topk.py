"""Top-k rows, overall and per group, without a full sort or a hot task.

Ties are broken on the listed tie columns (ascending), so results are
deterministic.  ``rank`` is SQL ``RANK``: one plus the number of rows (or
groups) with a strictly larger value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(value_col: str, tie_cols: Sequence[str]) -> list[Column]:
    return [F.col(value_col).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_cols]]


def top_rows(df: DataFrame, value_col: str, k: int, tie_cols: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``value_col`` (or all, if fewer).

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own top ``k`` and only those reach the final merge.
    """
    return df.orderBy(*_order(value_col, tie_cols)).limit(k)


def with_rank(top: DataFrame, value_col: str, rank_col: str = "rank",
              group_cols: Sequence[str] = ()) -> DataFrame:
    """Add SQL ``RANK`` by descending ``value_col`` over an already cut top-k.

    Every row with a strictly larger value than a top-k row is itself in the
    top k, so ranking inside the cut gives the rank over all rows.
    """
    window = Window.orderBy(F.col(value_col).desc_nulls_last())
    if group_cols:
        window = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc_nulls_last())
    return top.withColumn(rank_col, F.rank().over(window).cast("int"))


def top_rows_per_group(df: DataFrame, group_cols: Sequence[str], value_col: str, k: int,
                       tie_cols: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``value_col`` in every group.

    Spark cuts every group to its top ``k`` in each task before the shuffle, so
    a group that holds a large share of all rows sends few of them.
    """
    place = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*_order(value_col, tie_cols)))
    return df.withColumn("_rn", place).filter(F.col("_rn") <= k).drop("_rn")
