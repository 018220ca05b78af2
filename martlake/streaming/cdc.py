"""Apply a change stream batch by batch into stored tables.

Each micro-batch is reduced to one row per key (see :mod:`martlake.operators.cdc`)
or to one period per change time (see :mod:`martlake.operators.history`), compared
with the stored rows of the same keys, and only what differs is written, under
the batch's id.  An attempt cut short is overwritten by the next, so each change
is applied once wherever a run stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlake.operators.cdc import ChangeSpec, newer_rows, reduce_state, to_state_rows
from martlake.operators.history import VALID_FROM, VALID_TO, changed_periods
from martlake.operators.quality import Rule
from martlake.sources.lakehouse import Lakehouse
from martlake.streaming.keyed_table import KeyedTable
from martlake.streaming.metrics import run_checked


def change_state(lake: Lakehouse, name: str, schema: StructType, spec: ChangeSpec, **metadata) -> KeyedTable:
    """The stored state of a change feed: one row per key seen, with ``_seq``,
    ``_deleted`` and the payload of the winning change."""
    no_changes = lake.spark.createDataFrame([], schema)
    return KeyedTable(lake, name, spec.keys, to_state_rows(no_changes, spec).schema, **metadata)


def apply_change_stream(lake: Lakehouse, changes: DataFrame, spec: ChangeSpec,
                        rules: Sequence[Rule], state_table: str, **metadata) -> DataFrame:
    """Validate ``changes`` (a stream) and apply them to ``state_table``; returns its rows."""
    state = change_state(lake, state_table, changes.schema, spec, **metadata)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = reduce_state(to_state_rows(batch, spec), spec)
        state.store(newer_rows(state.rows(until=batch_id - 1), new, spec), batch_id)

    run_checked(lake, state_table, changes, rules, write_batch)
    return state.publish()


def change_history(lake: Lakehouse, name: str, schema: StructType, spec: ChangeSpec, **metadata) -> KeyedTable:
    """The stored periods of a change feed: one row per key and change time."""
    no_changes = to_state_rows(lake.spark.createDataFrame([], schema), spec)
    time = F.col("_seq")
    periods = no_changes.select(*spec.keys, time.alias(VALID_FROM), time.alias(VALID_TO), "_deleted", *spec.columns)
    return KeyedTable(lake, name, [*spec.keys, VALID_FROM], periods.schema, **metadata)


def apply_history_stream(lake: Lakehouse, changes: DataFrame, spec: ChangeSpec,
                         rules: Sequence[Rule], history_table: str, **metadata) -> DataFrame:
    """Validate ``changes`` (a stream) and keep every version in ``history_table``; returns its rows.

    A refresh writes the periods that its changes start, split or end anew.
    """
    history = change_history(lake, history_table, changes.schema, spec, **metadata)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*spec.keys).distinct()
        stored = history.rows(until=batch_id - 1).join(changed, list(spec.keys), "left_semi")
        history.store(changed_periods(stored, batch, spec), batch_id)

    run_checked(lake, history_table, changes, rules, write_batch)
    return history.publish()
