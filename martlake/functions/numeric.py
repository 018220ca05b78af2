"""Numeric narrowing on load.

Doubles become decimals rounded half up from their shortest decimal text
(Spark's double-to-decimal cast works from that text, so 1.005 becomes 1.01),
and ANSI mode turns an overflow into an error that fails the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Round half up to ``decimal(precision, scale)``; overflow fails the job."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal({precision},{scale})")


def money(c: Column | str) -> Column:
    """Money amount as ``decimal(10,2)``."""
    return to_decimal(c, 10, 2)
