"""Sinks: Parquet tables, quarantine tables, text folders and append-only logs."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import cut_lineage, output_dir


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> DataFrame:
    """Writes ``df`` and returns the written table read back (lineage cut)."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written to a fresh folder and read back; the folder is deleted at the end of the ``with`` block."""
    spark = df.sparkSession
    path = output_dir(spark, label)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_partitions_replacing(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Overwrites only the partitions present in ``df`` (dynamic overwrite).

    Rerunning a job for one day therefore replaces that day and leaves every
    other day of the table untouched.  Rows are rebalanced on the partition
    columns first, so each partition gets a few files rather than one per
    task; adaptive execution splits a partition that holds too many rows.
    """
    df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_days(df: DataFrame, path: str, days: list | None = None) -> DataFrame:
    """Writes a table with one folder per ``day``: the whole table, or only the given days.

    A given day without rows in ``df`` is empty afterwards; other days stay.
    """
    if days is None:
        df.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy("day").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    write_partitions_replacing(df, path, ["day"])
    for day in set(days) - {r["day"] for r in df.select("day").distinct().collect()}:
        df.drop("day").limit(0).write.mode("overwrite").parquet(os.path.join(path, f"day={day}"))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_quarantine_days(bad: DataFrame, path: str, days: list | None = None) -> DataFrame:
    """Writes rejected rows: the whole quarantine, or the given days in place of their earlier rows.

    A quarantine is small, so it is kept in few files and written anew.
    """
    earlier = read_if_present(bad.sparkSession, path, bad.schema) if days is not None else None
    if earlier is not None:
        others = earlier.where(F.col("day").isNull() | ~F.col("day").isin(days))
        bad = cut_lineage(bad.unionByName(others))
    bad.write.mode("overwrite").parquet(path)
    return bad.sparkSession.read.schema(bad.schema).parquet(path)


def write_quarantine(bad: DataFrame, path: str) -> DataFrame:
    """Rejected rows keep all their columns plus a ``reason`` column."""
    return write_parquet(bad, path)


def write_text(lines: DataFrame, column: str, path: str) -> None:
    """One text folder, one line per row of ``column``."""
    lines.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)


def append_log_line(path: str, record: dict) -> None:
    """Appends one JSON line to a results log on the driver's file system.

    Earlier lines are never rewritten: the file is opened in append mode.
    """
    os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
    with open(path, "a", encoding="utf-8") as handle:
        handle.write(json.dumps(record, sort_keys=True) + "\n")
