"""Data-quality rules ("expectations") with warn, drop and fail actions.

A rule is a named boolean SQL predicate.  A row passes only when the predicate
is TRUE: FALSE and NULL are violations.  Every rule is counted over the same
input rows, before any row is dropped, in a single aggregate pass (or as
observed metrics of the pass that writes the data):

* ``warn`` keeps violating rows and counts them;
* ``drop`` removes violating rows and counts them;
* ``fail`` aborts the refresh when any row violates: callers check the counts
  before publishing, so the previous table stays readable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Rule:
    """A named row predicate and what to do with rows that break it."""

    name: str
    predicate: str
    action: str = "warn"

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"rule {self.name}: action must be one of {ACTIONS}")

    def passes(self) -> Column:
        """TRUE exactly when the predicate is TRUE (NULL counts as a violation)."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def violated(self) -> Column:
        return ~self.passes()


class RuleViolation(RuntimeError):
    """Raised when a ``fail`` rule has violations."""


def _counts(rules: Sequence[Rule]) -> list[Column]:
    return [F.count_if(r.violated()).alias(r.name) for r in rules]


def violation_counts(df: DataFrame, rules: Sequence[Rule], rows_col: str | None = None) -> DataFrame:
    """One row per rule: ``rule``, ``action`` and ``violations`` over ``df``.

    ``rows_col`` names a further column for the number of rows of ``df``.  All
    rules are counted in one aggregation (partial counts per task, one tiny
    final merge), however many rules there are.
    """
    totals = df.agg(*_counts(rules), F.count(F.lit(1)).alias("_rows"))
    size = [F.col("_rows").alias(rows_col)] if rows_col else []
    rows = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                              F.col(f"`{r.name}`").cast("bigint").alias("violations"), *size)
                     for r in rules])
    if not rules:  # an empty array has no element type of its own
        fields = "rule:string,action:string,violations:bigint" + (f",{rows_col}:bigint" if rows_col else "")
        rows = rows.cast(f"array<struct<{fields}>>")
    return totals.select(F.inline(rows))


def observe_rules(df: DataFrame, rules: Sequence[Rule], observation: Observation | str) -> DataFrame:
    """Attach violation counts of ``rules`` (and the row count) as observed metrics.

    The counts are produced by whatever action later consumes ``df`` (a write,
    a micro-batch), without an extra pass over the data.
    """
    return df.observe(observation, *_counts(rules), F.count(F.lit(1)).alias("_rows"))


def keep_passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Drop rows that break a ``drop`` rule; ``warn`` and ``fail`` rules keep rows."""
    drop_rules = [r for r in rules if r.action == "drop"]
    if not drop_rules:
        return df
    condition = drop_rules[0].passes()
    for rule in drop_rules[1:]:
        condition = condition & rule.passes()
    return df.filter(condition)


def apply_rules(df: DataFrame, rules: Sequence[Rule],
                observation: Observation | str) -> DataFrame:
    """Count every rule over all input rows, then drop rows that break ``drop`` rules."""
    return keep_passing(observe_rules(df, rules, observation), rules)


def check_fail_rules(counts: Mapping[str, int], rules: Sequence[Rule], target: str) -> None:
    """Raise :class:`RuleViolation` if a ``fail`` rule has any violation."""
    broken = {r.name: int(counts.get(r.name) or 0) for r in rules if r.action == "fail"}
    broken = {k: v for k, v in broken.items() if v > 0}
    if broken:
        detail = ", ".join(f"{k}: {v} rows" for k, v in broken.items())
        raise RuleViolation(f"{target}: refresh failed on rule violations ({detail})")
