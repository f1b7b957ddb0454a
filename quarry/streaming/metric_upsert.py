"""Streaming upsert: keeps the current value per (series, hour) as readings arrive.

Each micro-batch is reduced to its latest delivery per key and merged into
a Parquet table partitioned by day.  Only the days a batch touches are
read back (a semi-join on the batch's days, which dynamic partition
pruning turns into a partition filter) and rewritten with dynamic partition
overwrite, so a batch costs the size of its days, not of the table.  The
merge keeps the greater (arrived_at, value) per key, which makes it
idempotent: a batch replayed after a failure merges to the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedupe import latest_per_key
from quarry.session import cut_lineage, output_dir
from quarry.sources.sinks import read_if_present, write_partitions_replacing
from quarry.sources.tables import stream_table

KEYS = ["series_id", "ts"]
ORDER = ["arrived_at", "value"]
COLUMNS = ["series_id", "ts", "metric", "value", "arrived_at"]


def merge_into(batch: DataFrame, target: str) -> None:
    """Merges one batch of readings into the day-partitioned table at ``target``."""
    spark = batch.sparkSession
    latest = latest_per_key(batch.select(*COLUMNS), KEYS, ORDER).withColumn("day", F.to_date("ts"))
    latest = cut_lineage(latest)
    current = read_if_present(spark, target, latest.schema)
    if current is not None:
        touched = current.join(latest.select("day").distinct(), "day", "left_semi")
        latest = latest_per_key(touched.select(*COLUMNS, "day").unionByName(latest), KEYS, ORDER)
        latest = cut_lineage(latest)
    write_partitions_replacing(latest.select(*COLUMNS, "day"), target, ["day"])


def start_upsert(spark: SparkSession, tables_dir: str, target: str, checkpoint: str, max_files: int | None = None):
    """Starts the upsert over every file available now; returns the query handle."""
    stream = stream_table(spark, tables_dir, "metric_points", max_files=max_files)
    return (stream.writeStream.foreachBatch(lambda batch, _batch_id: merge_into(batch, target))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def metric_stream_upsert_job(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None,
                             restarts: int = 1) -> DataFrame:
    """Runs the upsert to completion, restarts it ``restarts`` times, and returns the merged table."""
    target, checkpoint = os.path.join(out_dir, "current"), os.path.join(out_dir, "checkpoint")
    for _ in range(1 + restarts):
        start_upsert(spark, tables_dir, target, checkpoint, max_files).awaitTermination()
    return spark.read.parquet(target).select(*COLUMNS)


def metric_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value per series and hour, maintained by a streaming merge."""
    return metric_stream_upsert_job(spark, tables_dir, output_dir(spark, "metric_stream_upsert"))
