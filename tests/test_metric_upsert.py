"""Streaming upsert: the merged table equals the batch resolution for any split into files."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from quarry.plans import series
from quarry.streaming import metric_upsert

COLUMNS = ["series_id", "ts", "metric", "value", "arrived_at"]


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    return df[COLUMNS].sort_values(["series_id", "ts"]).reset_index(drop=True)


def test_upsert_equals_batch_resolution(spark, sf001, tmp_path):
    expected = series.metric_points_current(spark, sf001).select(*COLUMNS).toPandas()
    got = metric_upsert.metric_stream_upsert_job(spark, sf001, str(tmp_path)).toPandas()
    pd.testing.assert_frame_equal(_sorted(got), _sorted(expected))


def test_upsert_with_late_files_and_restart(spark, sf001, tmp_path):
    # The real readings re-cut into five files by a hash, so late corrections and
    # copies of one hour land in different micro-batches, in no particular order.
    points = spark.read.parquet(os.path.join(sf001, "metric_points.parquet"))
    folder = tmp_path / "tables"
    ordered = points.withColumn("_part", F.pmod(F.xxhash64("series_id", "ts", "arrived_at"), F.lit(5)))
    for part in range(5):
        ordered.filter(ordered._part == 4 - part).drop("_part").coalesce(1).write.mode("append").parquet(
            str(folder / "metric_points.parquet"))
    got = metric_upsert.metric_stream_upsert_job(spark, str(folder), str(tmp_path / "out"), max_files=1,
                                                 restarts=2).toPandas()
    expected = series.metric_points_current(spark, sf001).select(*COLUMNS).toPandas()
    pd.testing.assert_frame_equal(_sorted(got), _sorted(expected))
