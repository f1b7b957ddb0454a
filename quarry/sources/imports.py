"""Readers for deliveries in text form: delimited files per store and nested order documents.

Types are declared, not guessed.  A record that does not fit them is kept apart
with the name of its file, and never changed or dropped silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import cut_lineage
from quarry.sources.sinks import write_parquet, write_quarantine
from quarry.sources.tables import SCHEMAS

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
#: How the delimited files are written; an unquoted empty value is null, a quoted one is empty text.
DELIMITED = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": TIME_FORMAT}
#: The store in a folder or file name such as ``store=12/part-0.csv`` or ``store-12.csv``.
STORE_NAME = r"store[=-](-?[0-9]+)"

ORDER_DOCUMENT = ("o_orderkey bigint, o_orderdate timestamp_ntz, o_totalprice double, "
                  "lines array<struct<l_quantity double, l_discount double, l_returnflag string>>")


def _split_bad(records: DataFrame, out_dir: str) -> DataFrame:
    """Writes records that could not be read to the quarantine in ``out_dir`` and returns the others.

    The parsed records are checkpointed first, so the files are read once.
    """
    records = cut_lineage(records)
    bad = records.where("_record is not null").select("file", F.col("_record").alias("record"))
    write_quarantine(bad.withColumn("reason", F.lit("does not fit the declared types")), os.path.join(out_dir, "quarantine"))
    return records.where("_record is null").drop("_record", "file")


def import_store_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Store days from comma-separated files below ``folder``; the store stands in the file or folder name only."""
    inside = [f for f in SCHEMAS["store_days"].fields if f.name != "store_id"]
    read = spark.read.schema(T.StructType([*inside, T.StructField("_record", T.StringType())])).options(
        # What the parser puts for an unquoted empty value; it must differ from the empty text of a quoted one.
        **DELIMITED, nullValue="\0", emptyValue="", recursiveFileLookup=True, pathGlobFilter="*.csv", mode="PERMISSIVE", columnNameOfCorruptRecord="_record")
    records = read.csv(folder).select("*", F.col("_metadata.file_path").alias("file"))
    store = F.try_to_number(F.regexp_extract("file", STORE_NAME, 1), F.lit("S" + "9" * 18)).cast("bigint")
    rows = _split_bad(records.withColumn("store_id", store), out_dir)
    return write_parquet(rows.select(*SCHEMAS["store_days"].names), os.path.join(out_dir, "store_days"))


def import_order_documents(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """One row per order document (a JSON object per text line) with sums, means and joined flags of its lines."""
    read = spark.read.schema(f"{ORDER_DOCUMENT}, _record string").options(
        mode="PERMISSIVE", columnNameOfCorruptRecord="_record", timestampNTZFormat=TIME_FORMAT)
    documents = _split_bad(read.json(folder).select("*", F.col("_metadata.file_path").alias("file")), out_dir)
    some = lambda name: F.filter(F.coalesce(f"lines.{name}", F.array()), lambda x: x.isNotNull())
    total = lambda name: F.aggregate(some(name), F.lit(0.0), lambda a, x: a + x)
    flat = documents.select(
        "o_orderkey", F.col("o_orderdate").alias("order_date"), F.col("o_totalprice").alias("total_price"),
        F.coalesce(F.when(F.col("lines").isNotNull(), F.size("lines")), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.size(some("l_quantity")) > 0, total("l_quantity")).alias("quantity"),
        F.when(F.size(some("l_discount")) > 0, total("l_discount") / F.size(some("l_discount"))).alias("mean_discount"),
        F.array_join(F.array_sort(F.array_distinct(some("l_returnflag"))), " ").alias("return_flags"))
    return write_parquet(flat, os.path.join(out_dir, "orders"))
