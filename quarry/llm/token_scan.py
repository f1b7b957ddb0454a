"""Document lengths from flat token files that have no index.

A token file is a plain array of integers in which a separator ends each
document.  Files are cut into blocks of equal size and searched in parallel.  A
document may begin blocks before it ends: where it begins is one past the last
separator before it, which a running maximum over one row per block finds.

Blocks are opened through Arrow's file systems (local, HDFS, S3 and others).
Defined results: tokens after the last separator form a document that is not
closed; two separators in a row enclose an empty document; an empty file or
folder has no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stage_table

BLOCK_TOKENS = 1 << 22


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if uri.startswith("file:"):
        uri = "file:///" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def scan_token_files(spark: SparkSession, folder: str, separator: int, token_type: str = "uint16",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the ``*.bin`` files in ``folder``.

    Columns: ``file`` (its name), ``document`` (number in the file, from 0),
    ``first_token``, ``n_tokens`` (without the separator) and ``closed``.
    """
    width = np.dtype(token_type).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = open_store(path)
                start = block * block_tokens
                with store.open_input_file(name) as file:
                    data = file.read_at(min(block_tokens, size - start) * width, start * width)
                ends = np.flatnonzero(np.frombuffer(data, token_type) == separator) + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([size]), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                    ["path", "block", "size", "ends"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder) \
        .select("path", F.floor(F.col("length") / width).cast("bigint").alias("size")).where("size > 0")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(
        (F.col("size") - 1) / block_tokens).cast("bigint"))).alias("block"), "size")
    found = stage_table(blocks.repartition("path", "block").mapInArrow(
        search, "path string, block bigint, size bigint, ends array<bigint>"), "separators")
    # The last block of a file also ends the document that no separator closes.
    counts = found.select("path", "block", "size", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = counts.select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
                            F.coalesce(F.max("last").over(before), F.lit(-1)).alias("end_before"))
    is_last = F.col("size") <= (F.col("block") + 1) * block_tokens
    whole = found.join(carried, ["path", "block"])
    last_end = F.coalesce(F.array_max("ends"), F.col("end_before"))
    ends = F.when(is_last & (last_end < F.col("size") - 1), F.concat("ends", F.array("size"))).otherwise(F.col("ends"))
    placed = whole.withColumn("ends", ends).select(
        "path", "size", "documents_before", F.posexplode(F.arrays_zip(
            F.col("ends").alias("end"), F.concat(F.array("end_before"), F.col("ends")).alias("previous"))).alias("at", "span"))
    return placed.where("span.end is not null").select(
        F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("documents_before") + F.col("at")).alias("document"),
        (F.col("span.previous") + 1).alias("first_token"),
        (F.col("span.end") - F.col("span.previous") - 1).alias("n_tokens"), (F.col("span.end") < F.col("size")).alias("closed"))
