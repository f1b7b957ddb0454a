"""Streaming band anomalies: exponentially weighted mean and variance kept per series as state.

Readings arrive as files; every micro-batch is grouped by series and each
group continues its series' smoothing from the state left by earlier
batches (``applyInPandasWithState``).  A reading is flagged when it lies
outside mean +- z * deviation as known before the reading; the state then
absorbs it.  Each group is one series' share of one batch, so no task
holds more than that.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.session import output_dir
from quarry.sources.tables import stream_table

ALPHA = 0.1
Z = 3.0
WARMUP = 24

OUTPUT_SCHEMA = ("series_id long, ts timestamp_ntz, value double, expected double, lower double, upper double, "
                 "anomaly boolean")
STATE_SCHEMA = "level double, var double, n long"


def band_updates(values: list[float], level: float, var: float, n: int, alpha: float = ALPHA, z: float = Z,
                 warmup: int = WARMUP):
    """Runs the smoothing over ``values``; returns per-value (expected, lower, upper, anomaly) and the new state."""
    rows = []
    for x in values:
        if n == 0:
            level, var = x, 0.0
            rows.append((x, None, None, False))
        else:
            dev = math.sqrt(var)
            lower, upper = level - z * dev, level + z * dev
            flagged = n >= warmup and (x < lower or x > upper)
            rows.append((level, lower, upper, flagged))
            diff = x - level
            level = level + alpha * diff
            var = (1 - alpha) * (var + alpha * diff * diff)
        n += 1
    return rows, level, var, n


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    frame = pd.concat(list(batches), ignore_index=True)
    frame = frame[frame["value"].notna()].sort_values(["ts", "arrived_at"], kind="mergesort")
    level, var, n = (state.get if state.exists else (0.0, 0.0, 0))
    rows, level, var, n = band_updates(frame["value"].tolist(), level, var, int(n))
    state.update((float(level), float(var), int(n)))
    out = pd.DataFrame(rows, columns=["expected", "lower", "upper", "anomaly"])
    out.insert(0, "value", frame["value"].to_numpy())
    out.insert(0, "ts", frame["ts"].to_numpy())
    out.insert(0, "series_id", key[0])
    yield out


def start_band_stream(spark: SparkSession, tables_dir: str, sink: str, checkpoint: str,
                      max_files: int | None = None):
    """Starts the stateful anomaly stream over every file available now."""
    stream = stream_table(spark, tables_dir, "metric_points", max_files=max_files)
    flagged = stream.groupBy("series_id").applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (flagged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start(sink))


def metric_stream_band_anomalies_job(spark: SparkSession, tables_dir: str, out_dir: str,
                                     max_files: int | None = None) -> DataFrame:
    sink, checkpoint = os.path.join(out_dir, "flags"), os.path.join(out_dir, "checkpoint")
    start_band_stream(spark, tables_dir, sink, checkpoint, max_files).awaitTermination()
    return spark.read.parquet(sink)


def metric_stream_band_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its smoothed band and an anomaly flag, from a stateful stream."""
    return metric_stream_band_anomalies_job(spark, tables_dir, output_dir(spark, "metric_stream_band_anomalies"))
