"""Row history: the periods in which each version of a keyed row was valid.

Every change time of a key starts a period that ends at the key's next change
time.  A delete ends the row, so its period holds none.  Periods are found from
the change times alone, so arrival order, batching and replays do not matter,
and a late change splits the period it falls into.

Hot keys: all ordering by time is done within a key *and a day*, and only one
row per key and day is ordered per key, so a key that holds a large share of
all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.cdc import DELETED, SEQ, ChangeSpec, to_state_rows

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
_DAY = "_day"


def _day(time: str) -> Column:
    return F.date_trunc("DAY", F.col(time))


def with_next_time(df: DataFrame, keys: Sequence[str], time: str, out: str) -> DataFrame:
    """Add ``out``: the next greater ``time`` of the same ``keys``, or NULL.

    (``keys``, ``time``) must identify rows and hold no NULL.
    """
    by_day = df.withColumn(_DAY, _day(time))
    same_day = F.lead(time).over(Window.partitionBy(*keys, _DAY).orderBy(time))
    later_day = F.lead("_first").over(Window.partitionBy(*keys).orderBy(_DAY))
    days = by_day.groupBy(*keys, _DAY).agg(F.min(time).alias("_first")).select(
        *keys, _DAY, later_day.alias("_later"))
    return (by_day.withColumn("_same_day", same_day).join(days, [*keys, _DAY])
            .select(*df.columns, F.coalesce("_same_day", "_later").alias(out)))


def changed_periods(stored: DataFrame, changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Periods that ``changes`` add to ``stored`` periods, or alter among them.

    ``stored`` holds every stored period of the changed keys (it may hold more
    keys).  Returns rows of the same columns: the keys, ``valid_from``,
    ``valid_to``, ``_deleted`` and the payload.  Among changes tied on key and
    time a delete wins, then the greatest payload.  Changes without a key or a
    sequence value have no place in time and are left out.
    """
    content = F.struct(DELETED, *spec.columns)
    old = stored.select(*spec.keys, VALID_FROM, content.alias("_content"),
                        F.struct(F.col(VALID_TO), content.alias("_content")).alias("_stored"))
    new = to_state_rows(changes, spec).dropna(subset=[*spec.keys, SEQ]).select(
        *spec.keys, F.col(SEQ).alias(VALID_FROM), content.alias("_content"),
        F.lit(None).cast(old.schema["_stored"].dataType).alias("_stored"))
    merged = old.unionByName(new).groupBy(*spec.keys, VALID_FROM).agg(
        F.max("_content").alias("_content"), F.max("_stored").alias("_stored"))
    ended = with_next_time(merged, spec.keys, VALID_FROM, VALID_TO)
    same = F.col("_stored").isNotNull() & F.col(VALID_TO).eqNullSafe(F.col(f"_stored.{VALID_TO}")) \
        & F.col("_content").eqNullSafe(F.col("_stored._content"))
    return ended.filter(~same).select(*spec.keys, VALID_FROM, VALID_TO, "_content.*")


def latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                  right_time: str, out: str) -> DataFrame:
    """As-of join: add ``out``, the latest row of ``right`` at or before each row of ``left``.

    Rows meet on equal ``keys``; ``out`` is a struct of all columns of ``right``,
    NULL where no row is early enough or where a key or time is NULL.  Every row
    of ``left`` comes back once.  (``keys``, ``right_time``) must identify the
    rows of ``right``; of equal ones, any may be taken.
    """
    placed = F.col(left_time).isNotNull()
    for key in keys:
        placed = placed & F.col(key).isNotNull()
    row, match = F.struct("*"), F.struct("*")
    events = right.dropna(subset=[*keys, right_time]).select(
        *keys, F.col(right_time).alias("_time"), F.lit(0).alias("_asks"), match.alias("_match"))
    askers = left.filter(placed).select(
        *keys, F.col(left_time).alias("_time"), F.lit(1).alias("_asks"), row.alias("_row"))
    moments = events.unionByName(askers, allowMissingColumns=True).withColumn(_DAY, _day("_time"))
    # Within a day the latest match so far; from earlier days the last one of each.
    so_far = Window.partitionBy(*keys, _DAY).orderBy("_time", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy(*keys, _DAY)
            .agg(F.max_by("_match", F.when(F.col("_asks") == 0, F.col("_time"))).alias("_last"))
            .select(*keys, _DAY, F.last("_last", ignorenulls=True).over(earlier).alias("_earlier")))
    met = (moments.withColumn("_same_day", F.last("_match", ignorenulls=True).over(so_far))
           .filter("_asks = 1").join(days, [*keys, _DAY])
           .select("_row.*", F.coalesce("_same_day", "_earlier").alias(out)))
    return met.unionByName(left.filter(~placed), allowMissingColumns=True)
