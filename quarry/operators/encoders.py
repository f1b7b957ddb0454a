"""Categorical encoders with fit state held in DataFrames.

Each encoder is fitted on a training table and applied to any table: the
fitted state is one row per level (counts and target sums), joined back
null-safely so that a null category can be a level of its own.  The level
tables are small and AQE turns the joins into broadcasts at run time when
they fit; otherwise they are ordinary shuffle joins with skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import running_totals


def level_stats(train: DataFrame, col: str, target: str) -> DataFrame:
    """Per level of ``col`` (null included): ``_n`` rows and ``_s`` target sum."""
    return train.groupBy(F.col(col).alias("_lvl")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(target).cast("double")).alias("_s"))


def prior(train: DataFrame, target: str) -> float | None:
    """Mean target of the training rows (one scalar)."""
    return train.agg(F.avg(F.col(target).cast("double"))).first()[0]


def join_levels(df: DataFrame, col: str, stats: DataFrame, null_is_level: bool = True) -> DataFrame:
    """Left-joins level statistics; with ``null_is_level`` a null matches the null level."""
    cond = df[col].eqNullSafe(stats["_lvl"]) if null_is_level else df[col] == stats["_lvl"]
    return df.join(stats, cond, "left").drop("_lvl")


def smoothed_target(train: DataFrame, df: DataFrame, col: str, target: str, c: float = 10.0,
                    out: str | None = None) -> DataFrame:
    """(n * mean + C * prior) / (n + C); unseen and null levels get the prior."""
    p = prior(train, target)
    stats = level_stats(train.filter(F.col(col).isNotNull()), col, target)
    enc = (F.col("_s") + F.lit(c) * F.lit(p)) / (F.col("_n") + F.lit(c))
    return (join_levels(df, col, stats, null_is_level=False)
            .withColumn(out or f"{col}_te", F.coalesce(enc, F.lit(p))).drop("_n", "_s"))


def sigmoid_target(train: DataFrame, df: DataFrame, col: str, target: str, min_samples_leaf: int = 100,
                   smoothing: float = 10.0, out: str | None = None) -> DataFrame:
    """w * mean + (1 - w) * prior with w = 1 / (1 + exp(-(n - leaf) / smoothing))."""
    p = prior(train, target)
    stats = level_stats(train.filter(F.col(col).isNotNull()), col, target)
    w = 1.0 / (1.0 + F.exp(-(F.col("_n") - F.lit(min_samples_leaf)) / F.lit(smoothing)))
    enc = w * (F.col("_s") / F.col("_n")) + (1.0 - w) * F.lit(p)
    return (join_levels(df, col, stats, null_is_level=False)
            .withColumn(out or f"{col}_te", F.coalesce(enc, F.lit(p))).drop("_n", "_s"))


def frequency(train: DataFrame, other: DataFrame, df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Training count of the level; a level absent from training gets its count in ``other``."""
    fit = train.groupBy(F.col(col).alias("_lvl")).agg(F.count(F.lit(1)).alias("_n"))
    alt = other.groupBy(F.col(col).alias("_lvl")).agg(F.count(F.lit(1)).alias("_m"))
    joined = join_levels(join_levels(df, col, fit), col, alt)
    return joined.withColumn(out or f"{col}_freq", F.coalesce("_n", "_m", F.lit(0)).cast("long")).drop("_n", "_m")


def weight_of_evidence(train: DataFrame, col: str, target: str) -> DataFrame:
    """One row per training level: pos, neg and ln(((pos+1)/(P+2)) / ((neg+1)/(N+2)))."""
    totals = train.agg(F.sum(F.col(target)).alias("P"), F.sum(1 - F.col(target)).alias("N")).first()
    big_p, big_n = float(totals["P"] or 0), float(totals["N"] or 0)
    per = train.groupBy(F.col(col)).agg(F.sum(F.col(target)).cast("long").alias("pos"),
                                        F.sum(1 - F.col(target)).cast("long").alias("neg"))
    woe = F.log(((F.col("pos") + 1) / F.lit(big_p + 2)) / ((F.col("neg") + 1) / F.lit(big_n + 2)))
    return per.withColumn("woe", woe)


def leave_one_out(train: DataFrame, df: DataFrame, col: str, target: str, is_train: Column,
                  out: str | None = None) -> DataFrame:
    """(s - y) / (n - 1) on training rows (prior when n = 1); s / n elsewhere."""
    p = prior(train, target)
    stats = level_stats(train, col, target)
    joined = join_levels(df, col, stats)
    own = (F.col("_s") - F.col(target)) / (F.col("_n") - 1)
    enc = (F.when(is_train, F.when(F.col("_n") > 1, own).otherwise(F.lit(p)))
           .otherwise(F.when(F.col(col).isNotNull() & F.col("_n").isNotNull(), F.col("_s") / F.col("_n"))
                      .otherwise(F.lit(p))))
    return joined.withColumn(out or f"{col}_loo", enc).drop("_n", "_s")


def ordered_target(train: DataFrame, df: DataFrame, col: str, target: str, order: str,
                   is_train: Column, a: float = 1.0, out: str | None = None) -> DataFrame:
    """(sum of earlier y + a * prior) / (count of earlier rows + a), earlier by ``order``.

    Training rows see only rows before them in ``order`` within their level;
    other rows see all training rows of their level.  The running sums use the
    bucketed prefix sums of :mod:`quarry.operators.ranking`, so a level that
    holds a third of the table is still split across tasks.
    """
    p = prior(train, target)
    name = out or f"{col}_ots"
    keyed = train.select(F.coalesce(F.col(col), F.lit("\u0000")).alias("_lvl_key"), F.col(col).alias("_raw"),
                         F.col(order).alias("_ord"), F.col(target).cast("double").alias("_y"),
                         F.lit(1).alias("_one"))
    run = running_totals(keyed, ["_lvl_key"], "_ord", ["_y", "_one"])
    train_enc = run.select(F.col("_ord").alias(order),
                           ((F.col("_y_below") + F.lit(a * p)) / (F.col("_one_below") + F.lit(a))).alias("_enc_train"))
    stats = level_stats(train, col, target)
    joined = join_levels(df, col, stats).join(train_enc, order, "left")
    full = (F.coalesce(F.col("_s"), F.lit(0.0)) + F.lit(a * p)) / (F.coalesce(F.col("_n"), F.lit(0)) + F.lit(a))
    return joined.withColumn(name, F.when(is_train, F.col("_enc_train")).otherwise(full)).drop(
        "_n", "_s", "_enc_train")


def one_hot_long(train: DataFrame, df: DataFrame, key: str, cols: Sequence[str], null_level: str = "nan") -> DataFrame:
    """Long indicator table: one row per (key, column, level) with value 0/1.

    Levels are the distinct training values plus ``null_level``; a value not
    seen in training gets 0 for every level.
    """
    def melt(frame: DataFrame) -> DataFrame:
        return frame.select(key, F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v")) for c in cols])).alias("_m")
        ).select(key, "_m.column", "_m.v")

    levels = (melt(train).select("column", F.coalesce("v", F.lit(null_level)).alias("level")).distinct()
              .unionByName(train.sparkSession.createDataFrame([(c, null_level) for c in cols], "column string, level string"))
              .distinct())
    long = melt(df).join(levels, "column")
    return long.select(key, "column", "level",
                       (F.coalesce("v", F.lit(null_level)) == F.col("level")).cast("int").alias("value"))
