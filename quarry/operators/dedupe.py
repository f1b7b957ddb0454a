"""Duplicate handling and "latest delivery wins" resolution.

All resolutions are written as one grouped aggregate of ``max(struct(...))``:
the aggregate combines map-side before the shuffle, so a key that is
delivered thousands of times sends one partial row per task rather than all
of its copies, and no sort of the whole table is needed (unlike a
``row_number`` window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   extra_count: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` is compared left to right; a null loses to any value (struct
    ordering puts nulls first).  Remaining columns come from the winning row.
    With ``extra_count`` the number of delivered rows per key is added.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in rest])
    aggs = [F.max(packed).alias("_win")]
    if extra_count:
        aggs.append(F.count(F.lit(1)).alias(extra_count))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_win.{c}").alias(c) for c in rest]
    if extra_count:
        cols.append(F.col(extra_count))
    return out.select(*cols)


def mark_duplicates(df: DataFrame, keys: Sequence[str], count_col: str = "group_size") -> DataFrame:
    """Every member of a key held by two or more rows, with the group size."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return df.join(counts.filter(F.col(count_col) >= 2), list(keys), "inner")
