"""Nearest-value join: for each row the closest value of another table.

A sorted window over all rows would run in one task.  Values are cut into ranges
instead; each range is searched by a window of its own, and the last value of the
ranges before it and the first of those after it come from a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_values(df: DataFrame, others: DataFrame, value: str, keys: list[str], ranges: int = 64) -> DataFrame:
    """Adds ``nearest``: the value of ``others`` with equal ``keys`` that lies closest, the smaller of two equally close.

    Null where ``others`` has no value for the keys; rows with a null ``value`` are dropped.
    """
    others = others.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    cuts = F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 1000) if ranges > 1 else F.array().cast("array<double>")
    bounds = others.groupBy(*keys).agg(cuts.alias("_cuts"))

    def ranged(table: DataFrame) -> DataFrame:
        return table.join(F.broadcast(bounds), keys, "left").withColumn(
            "_range", F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(value))), F.lit(0))).drop("_cuts")

    known = ranged(others).withColumn("_known", F.col(value))
    ends = known.groupBy(*keys, "_range").agg(F.min(value).alias("_first"), F.max(value).alias("_last"))
    every = bounds.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("_range")).join(
        ends, [*keys, "_range"], "left")
    in_order = Window.partitionBy(*keys).orderBy("_range")
    borders = every.select(
        *keys, "_range",
        F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("_first").over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("_after"))
    rows = ranged(df.where(F.col(value).isNotNull())).unionByName(known.withColumn("_other", F.lit(True)), allowMissingColumns=True)
    by_value = Window.partitionBy(*keys, "_range").orderBy(value)
    # The next known value is read ahead: the minimum over a frame that reaches to the end is computed anew for each row.
    found = rows.withColumn("_below", F.max("_known").over(by_value)).withColumn(
        "_above", F.expr("lead(_known) ignore nulls").over(by_value))
    found = found.where("_other is null").join(F.broadcast(borders), [*keys, "_range"], "left")
    below, above = F.coalesce("_below", "_before"), F.coalesce("_above", "_after")
    closest = F.when(above.isNull() | (F.col(value) == below) | (F.col(value) - below <= above - F.col(value)), below).otherwise(above)
    return found.select(*df.columns, closest.alias("nearest"))
