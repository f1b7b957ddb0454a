"""Customer features: statistics of monthly order totals, for models of customer value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.retail import money_sum
from quarry.sources.tables import read_table

#: Stands for statistics that too few totals leave open.
UNKNOWN = -999999


def _statistics(x: str, prefix: str = "") -> list[Column]:
    named = {"mean": F.avg(x), "std": F.stddev_samp(x), "min": F.min(x), "max": F.max(x), "sum": F.sum(x),
             "median": F.percentile(x, F.lit(0.5)), "q1": F.percentile(x, F.lit(0.25)), "q3": F.percentile(x, F.lit(0.75)),
             "skewness": F.skewness(x), "kurtosis": F.kurtosis(x)}
    return [value.alias(prefix + name) for name, value in named.items()]


def month_statistics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer: their non-zero monthly totals described as they are and as logarithms.

    The months run from the first order of all to the last.  With fewer than two
    different totals all statistics are ``UNKNOWN``; with a total of -1 or less those of logarithms are.
    """
    dated = orders.select("o_custkey", "o_totalprice", F.trunc("o_orderdate", "month").alias("month")).where("month is not null")
    span = dated.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        (F.months_between("last", "first") + 1).alias("months"))
    totals = dated.where(F.col("o_totalprice").isNotNull() & ~F.isnan("o_totalprice")).groupBy("o_custkey", "month").agg(
        money_sum("o_totalprice").cast("double").alias("total")).where("total <> 0")
    logs = totals.withColumn("log", F.when(F.col("total") > -1, F.log1p("total")))
    found = logs.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"), *_statistics("total"), *_statistics("log", "log_")) \
        .crossJoin(F.broadcast(span)).withColumn("share", F.col("n") / F.col("months"))
    known = F.coalesce(F.col("min") < F.col("max"), F.lit(False))
    names = ["n", "share", *[c for c in found.columns if c not in ("o_custkey", "n", "share", "months")]]
    kind = lambda name: "long" if name == "n" else "double"
    joined = customers.select("c_custkey").join(found, F.col("c_custkey") == F.col("o_custkey"), "left")
    return joined.select("c_custkey", *[
        F.when(known & (F.col("min") > -1) if name.startswith("log_") else known, F.col(name))
        .otherwise(F.lit(UNKNOWN)).cast(kind(name)).alias(name) for name in names])


def customer_month_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each customer's monthly order totals."""
    return month_statistics(read_table(spark, tables_dir, "customer"), read_table(spark, tables_dir, "orders"))
