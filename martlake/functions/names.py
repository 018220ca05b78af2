"""Column-name normalisation for raw sheets.

A raw header such as ``Invoice ID`` becomes ``invoice_id``: the name is split
on runs of white space, each piece is lower-cased and the pieces are joined
with ``_``.  Other characters (``%``, camel case) are kept.  A short override
table then renames specific results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

# Names renamed after normalisation: the sales sheet's tax header carries its
# rate, and the tables call the column plain "tax".
SALES_NAME_OVERRIDES = {"tax_5%": "tax"}


def snake_case(name: str) -> str:
    """Split on white space, lower-case the pieces and join them with ``_``."""
    return "_".join(piece.lower() for piece in name.split())


def normalized_names(names: Sequence[str],
                     overrides: Mapping[str, str] = SALES_NAME_OVERRIDES) -> list[str]:
    """Normalised names for ``names``, in order.

    Raises ``ValueError`` naming the raw columns when two of them normalise to
    the same name, instead of silently producing duplicate columns.
    """
    result = []
    seen: dict[str, str] = {}
    for raw in names:
        base = snake_case(raw)
        new = overrides.get(base, base)
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
        result.append(new)
    return result


def normalize_columns(df: DataFrame,
                      overrides: Mapping[str, str] = SALES_NAME_OVERRIDES) -> DataFrame:
    """Rename every column of ``df`` in one projection."""
    return df.toDF(*normalized_names(df.columns, overrides))
