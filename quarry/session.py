"""Session construction and shared-folder helpers.

On a cluster the checkpoint folder comes from ``spark.checkpoint.dir`` (a
shared file system).  A private folder is created only when the setting is
absent, which is the case for local runs and tests.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.quarry.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; local sessions without one get a private folder.

    On a cluster a missing setting is an error: other machines could not read
    what is written to a folder of this one.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
        path = tempfile.mkdtemp(prefix="quarry-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``.

    Lives under ``spark.quarry.outputDir`` when set, else under the
    checkpoint folder, so that it is on shared storage on a cluster.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or os.path.join(checkpoint_dir(spark), "outputs")
    path = os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def cut_lineage(df, spark: SparkSession | None = None):
    """Reliable checkpoint: materialises ``df`` in the shared checkpoint folder."""
    spark = spark or df.sparkSession
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``quarry`` importable in Python workers (once per SparkContext).

    Arrow UDFs and ``applyInPandas`` functions are pickled by reference to
    their module, so workers started from another directory need the
    package on their path.
    """
    import shutil

    import quarry

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(quarry.__file__))
    staging = tempfile.mkdtemp(prefix="quarry-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "quarry"), "zip", os.path.dirname(package_dir), "quarry")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
