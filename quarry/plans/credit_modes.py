"""Amounts and day counts of applications, expressed by their mode.

A column such as the income has several humps and, at times, a code among its numbers.
A mixture of normal distributions finds them; each value is then given by one
of its modes and its place in it, which suits models that expect values of one scale.

Values are first summed up in bins of three significant digits, in one pass over the table.
There are only so many such bins, so the fit takes the same time for any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.mixtures import fit_modes
from quarry.sources.tables import read_table

MODE_COLUMNS = ["amt_income", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth", "days_employed"]
MODES = 10
MIN_WEIGHT = 0.005
CUT = 0.99
SCALE = 4.0


def long_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key``, ``column`` and ``x`` for every value that is a number."""
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])
    return df.select(key, F.explode(values).alias("of")).select(key, "of.*").where(F.col("x").isNotNull() & ~F.isnan("x"))


def _bin(x: Column) -> Column:
    """Sign, magnitude and first three digits of a number."""
    size = F.floor(F.log10(F.abs(x)))
    return F.when(x == 0, F.struct(F.lit(0).cast("long").alias("size"), F.lit(0.0).alias("digits"))).otherwise(
        F.struct(size.alias("size"), F.floor(x / F.pow(F.lit(10.0), size - 2)).cast("double").alias("digits")))


def column_modes(values: DataFrame, modes: int = MODES, min_weight: float = MIN_WEIGHT) -> DataFrame:
    """One row per ``column`` with its ``modes``: number, weight, mean and standard deviation."""
    bins = values.groupBy("column", _bin(F.col("x")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("variance")).toPandas()
    rows = []
    for column, part in bins.groupby("column"):
        found = fit_modes(part["n"].to_numpy(), part["mean"].to_numpy(), part["variance"].to_numpy(), modes, min_weight)
        rows.append((column, [(i, *map(float, mode)) for i, mode in enumerate(found)]))
    return values.sparkSession.createDataFrame(
        rows, "column string, modes array<struct<mode:int,weight:double,mean:double,std:double>>")


def express_by_mode(values: DataFrame, modes: DataFrame, key: str) -> DataFrame:
    """Every value with one of its modes, drawn by how probable each is, and its place in that mode.

    The draw depends on key, column and mode alone, so it is the same in every run:
    the greatest sum of log probability and Gumbel noise wins, which draws in proportion to probability.
    """
    def weighed(mode: Column) -> Column:
        place = (F.col("x") - mode["mean"]) / mode["std"]
        even = (F.pmod(F.xxhash64(key, "column", mode["mode"]), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((F.log(mode["weight"] / mode["std"]) - place * place / 2 - F.log(-F.log(even))).alias("score"),
                        mode.alias("of"))

    drawn = values.join(F.broadcast(modes), "column").withColumn("drawn", F.array_max(F.transform("modes", weighed))["of"])
    place = (F.col("x") - F.col("drawn.mean")) / (SCALE * F.col("drawn.std"))
    return drawn.select(key, "column", F.col("drawn.mode").alias("mode"), F.col("drawn.mean").alias("mode_mean"),
                        F.col("drawn.std").alias("mode_std"), F.greatest(F.lit(-CUT), F.least(F.lit(CUT), place)).alias("value"))


def credit_mode_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts and day counts of all applications by mode and place in the mode."""
    values = long_values(read_table(spark, tables_dir, "applications"), "app_id", MODE_COLUMNS)
    return express_by_mode(values, column_modes(values), "app_id")
