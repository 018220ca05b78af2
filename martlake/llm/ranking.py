"""Places of rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def place_in_group(df: DataFrame, groups: Sequence[str], order: str, place: str) -> DataFrame:
    """Add ``place``: 0, 1, ... within each group of equal ``groups``, by ascending ``order``.

    ``order`` is a column of evenly spread longs, such as a hash.  Its top six
    bits cut every group into 64 stretches, so a group that holds a large share
    of all rows is still sorted by many tasks.  NULL group values form groups of
    their own.
    """
    stretch = F.shiftright(F.col(order), 58).cast("int")  # 64 values, in order
    cut = df.withColumn("_stretch", stretch)
    keys = [*groups, "_stretch"]
    inside = Window.partitionBy(*keys).orderBy(order)
    numbered = cut.withColumn("_inside", F.row_number().over(inside) - 1)
    before = Window.partitionBy(*groups).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
             .select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_before"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return (numbered.join(sizes, same)
            .withColumn(place, F.col("_before") + F.col("_inside"))
            .select(*df.columns, place))
