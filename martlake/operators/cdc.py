"""Change-data capture: keep one current row per key from a change feed.

Semantics:

* per key, the change with the greatest sequence value wins; arrival order
  does not matter, so late, older changes are ignored;
* the winner replaces the whole row, NULLs included (no history is kept);
* among changes tied on the greatest sequence, a delete wins, then the
  greatest payload, so the result is deterministic;
* a delete leaves a *tombstone* in the state, so an older change arriving
  later cannot revive the key.

Reducing changes is ``max`` over a struct of (sequence, is-delete, payload).
``max`` is associative, commutative and idempotent, so the state can be built
batch by batch, in any batching, and replaying a batch changes nothing.  It
is also a partial aggregation: a key with millions of changes is reduced
inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQ = "_seq"
DELETED = "_deleted"
_WINNER = "_winner"


@dataclass(frozen=True)
class ChangeSpec:
    """How to read a change feed: keys, sequence, delete test and payload columns."""

    keys: Sequence[str]
    sequence: str
    delete_when: str
    columns: Sequence[str]

    def delete_flag(self) -> Column:
        return F.coalesce(F.expr(self.delete_when), F.lit(False))


def to_state_rows(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Project raw changes to state rows: keys, ``_seq``, ``_deleted``, payload."""
    return changes.select(*spec.keys, F.col(spec.sequence).alias(SEQ),
                          spec.delete_flag().alias(DELETED), *spec.columns)


def reduce_state(state_rows: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One state row per key: the winning change, tombstones included."""
    winner = F.max(F.struct(F.col(SEQ), F.col(DELETED), *[F.col(c) for c in spec.columns]))
    reduced = state_rows.groupBy(*spec.keys).agg(winner.alias(_WINNER))
    return reduced.select(*spec.keys, F.col(f"{_WINNER}.{SEQ}").alias(SEQ),
                          F.col(f"{_WINNER}.{DELETED}").alias(DELETED),
                          *[F.col(f"{_WINNER}.{c}").alias(c) for c in spec.columns])


def apply_changes(changes: DataFrame, spec: ChangeSpec,
                  prior_state: DataFrame | None = None) -> DataFrame:
    """Merge a batch of raw changes into ``prior_state`` (state rows)."""
    rows = to_state_rows(changes, spec)
    if prior_state is not None:
        rows = prior_state.select(*rows.columns).unionByName(rows)
    return reduce_state(rows, spec)


def newer_rows(state: DataFrame, new: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Rows of ``new`` that win against the row of the same key in ``state``, if any.

    Both hold reduced state rows.  Only the state rows of keys in ``new`` take
    part in the comparison.
    """
    fields = [SEQ, DELETED, *spec.columns]
    met = state.join(new.select(*spec.keys), list(spec.keys), "left_semi").select(
        *spec.keys, F.struct(*fields).alias("_held"))
    held = F.col("_held")
    return (new.join(met, list(spec.keys), "left")
            .filter(held.isNull() | (F.struct(*fields) > held)).select(*spec.keys, *fields))


def net_changes(before: DataFrame, changed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """What a refresh did to the live rows, for the state rows ``changed`` that it wrote.

    Returns the keys, ``change_type`` (``insert``, ``update`` or ``delete``) and
    the payload afterwards, NULL for deletes.  Keys that are live neither before
    nor after the refresh have no row.
    """
    live = before.filter(~F.col(DELETED)).select(*spec.keys, F.lit(True).alias("_was_live"))
    kind = (F.when(F.col(DELETED), "delete").when(F.col("_was_live"), "update").otherwise("insert"))
    return (changed.join(live, list(spec.keys), "left")
            .filter(F.col("_was_live").isNotNull() | ~F.col(DELETED))
            .select(*spec.keys, kind.alias("change_type"),
                    *[F.when(~F.col(DELETED), F.col(c)).alias(c) for c in spec.columns]))


def current_rows(state: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Live rows of a reduced state: keys and payload, deleted keys removed."""
    return state.filter(~F.col(DELETED)).select(*spec.keys, *spec.columns)


def tombstones(state: DataFrame, spec: ChangeSpec, deleted_at: str = "deleted_at") -> DataFrame:
    """Deleted keys of a reduced state, with the sequence value of the delete."""
    return state.filter(F.col(DELETED)).select(*spec.keys, F.col(SEQ).alias(deleted_at))
