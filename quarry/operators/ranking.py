"""Ranks, prefix sums and exact quantiles that scale past one task.

A window ``ORDER BY v`` without ``PARTITION BY`` (or partitioned by a key
that holds a third of the table) runs in a single task.  The helpers here
reduce the input to one row per distinct value first, split each key's
value range into buckets at approximate quantiles, add up bucket totals
(a tiny table) and finish with windows that are partitioned by
``(key, bucket)``.  Results are exact; the approximate quantiles only decide
how work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
ROWS_PER_BUCKET = 2_000_000


def buckets_for(rows_per_key: int) -> int:
    """Bucket count that keeps each (key, bucket) window near ``ROWS_PER_BUCKET`` rows."""
    return max(1, min(DEFAULT_BUCKETS, -(-int(rows_per_key) // ROWS_PER_BUCKET)))


def _keyed(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    if keys:
        return df, list(keys), False
    return df.withColumn("_all", F.lit(0)), ["_all"], True


def running_totals(df: DataFrame, keys: Sequence[str], order_col: str,
                   weight_cols: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``<w>_below``: sum of ``w`` over rows of the same key with a smaller ``order_col``.

    ``df`` must hold one row per (keys, order_col) value; rows with a null
    ``order_col`` are dropped.
    """
    df, keys, synthetic = _keyed(df.filter(F.col(order_col).isNotNull()), keys)
    if buckets <= 1:
        with_bucket = df.withColumn("_bucket", F.lit(0))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = df.groupBy(*keys).agg(
            F.percentile_approx(F.col(order_col), F.array(*[F.lit(p) for p in probs]), 1000)
            .alias("_bounds"))
        # One row per key: named as the side to send, since sizes guessed before a run can favour ``df``.
        with_bucket = (df.join(F.broadcast(bounds), keys, "inner")
                       .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(order_col))))
                       .drop("_bounds"))
    totals = with_bucket.groupBy(*keys, "_bucket").agg(
        *[F.sum(w).alias(f"_t_{w}") for w in weight_cols])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(f"_t_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weight_cols])
    inner = (Window.partitionBy(*keys, "_bucket").orderBy(order_col)
             .rowsBetween(Window.unboundedPreceding, -1))
    out = with_bucket.join(F.broadcast(offsets), keys + ["_bucket"], "inner").select(
        *with_bucket.columns,
        *[(F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(inner), F.lit(0))).alias(f"{w}_below")
          for w in weight_cols])
    out = out.drop("_bucket")
    return out.drop("_all") if synthetic else out


def value_counts_with_rank(df: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, value): ``_n`` rows, ``_n_below`` rows below, ``avg_rank``.

    ``avg_rank`` is the 1-based average-tie rank (``below + (n + 1) / 2``).
    """
    counts = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n")))
    ranked = running_totals(counts, keys, value_col, ["_n"])
    return ranked.withColumn("avg_rank", F.col("_n_below") + (F.col("_n") + 1) / 2.0)


def average_rank(df: DataFrame, value_col: str, keys: Sequence[str] = (),
                 out: str = "rank") -> DataFrame:
    """Adds the average-tie rank of ``value_col`` within ``keys`` (null for null values)."""
    ranks = value_counts_with_rank(df, value_col, keys).select(
        *keys, value_col, F.col("avg_rank").alias(out))
    return df.join(ranks, [*keys, value_col], "left")


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    keys: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolation quantiles (numpy's default) per key, exactly.

    Returns one row per (keys, prob index) with columns ``q_index`` (0-based
    position in ``probs``), ``prob`` and ``quantile``.  Only the distinct
    values that hold a wanted order statistic leave the counting stage, so
    the result is exact without gathering a group's values in one task.
    """
    counts = value_counts_with_rank(df, value_col, keys)
    counts, gkeys, synthetic = _keyed(counts, keys)
    sizes = counts.groupBy(*gkeys).agg(F.sum("_n").alias("_size"))
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    targets = sizes.select(*gkeys, "_size", F.explode(wanted).alias("_w")).select(
        *gkeys, F.col("_w.i").alias("q_index"), F.col("_w.p").alias("prob"),
        ((F.col("_size") - 1) * F.col("_w.p")).alias("_pos"))
    targets = (targets.withColumn("_lo", F.floor("_pos").cast("long"))
               .withColumn("_hi", F.ceil("_pos").cast("long")))
    positions = targets.groupBy(*gkeys).agg(
        F.array_distinct(F.flatten(F.collect_list(F.array("_lo", "_hi")))).alias("_positions"))
    holders = (counts.join(positions, gkeys, "inner")
               .filter(F.exists("_positions", lambda j: (F.col("_n_below") <= j) & (j < F.col("_n_below") + F.col("_n"))))
               .select(*gkeys, value_col, "_n_below", "_n"))
    lo = holders.select(*gkeys, F.col(value_col).alias("_vlo"), F.col("_n_below").alias("_blo"),
                        F.col("_n").alias("_nlo"))
    hi = holders.select(*gkeys, F.col(value_col).alias("_vhi"), F.col("_n_below").alias("_bhi"),
                        F.col("_n").alias("_nhi"))
    res = (targets.join(lo, gkeys).filter((F.col("_blo") <= F.col("_lo")) & (F.col("_lo") < F.col("_blo") + F.col("_nlo")))
           .join(hi, gkeys).filter((F.col("_bhi") <= F.col("_hi")) & (F.col("_hi") < F.col("_bhi") + F.col("_nhi"))))
    frac = F.col("_pos") - F.col("_lo")
    res = res.select(*gkeys, "q_index", "prob",
                     (F.col("_vlo").cast("double") + (F.col("_vhi").cast("double") - F.col("_vlo").cast("double")) * frac)
                     .alias("quantile"))
    return res.drop("_all") if synthetic else res


def quantile_columns(df: DataFrame, value_col: str, probs: Sequence[float], names: Sequence[str],
                     keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles as one row per key with one column per probability."""
    q = exact_quantiles(df, value_col, probs, keys)
    aggs = [F.max(F.when(F.col("q_index") == i, F.col("quantile"))).alias(n) for i, n in enumerate(names)]
    if keys:
        return q.groupBy(*keys).agg(*aggs)
    return q.agg(*aggs)


def ranked_ids(counts: DataFrame, count_col: str, term_col: str, out: str = "id") -> DataFrame:
    """Adds a 1-based position by descending count, ties by term, without a global window.

    Terms are grouped by (count, first two characters).  The offset of each
    group comes from a small table of group sizes; the row number inside a
    group is a window over that group only, so the many terms that share the
    minimum count are spread over many tasks.
    """
    grouped = counts.withColumn("_prefix", F.substring(term_col, 1, 2))
    sizes = grouped.groupBy(count_col, "_prefix").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(F.desc(count_col), F.asc("_prefix")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(count_col, "_prefix",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(count_col, "_prefix").orderBy(F.asc(term_col))
    return (grouped.join(offsets, [count_col, "_prefix"])
            .withColumn(out, (F.col("_offset") + F.row_number().over(inner)).cast("int"))
            .drop("_prefix", "_offset"))
