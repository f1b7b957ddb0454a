"""Fixed schemas for the input tables and a reader that applies them.

Reading with a declared schema (instead of trusting whatever the files carry)
keeps a job's plan stable across deliveries and lets the Parquet reader skip
footer-driven schema merging on very wide folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import ship_package

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "applications": _schema(
        ("app_id", L), ("target", I), ("contract_type", S), ("gender", S), ("own_car", S),
        ("education", S), ("org_type", S), ("amt_income", D), ("amt_credit", D),
        ("amt_annuity", D), ("amt_goods_price", D), ("days_birth", I), ("days_employed", I),
        ("region_rating", I), ("weekday_start", S), ("hour_start", I), ("ext_score_1", D),
        ("ext_score_2", D), ("ext_score_3", D)),
    "bureau_credits": _schema(
        ("bureau_id", L), ("app_id", L), ("credit_active", S), ("credit_currency", S),
        ("credit_type", S), ("days_credit", I), ("days_credit_enddate", I),
        ("days_credit_update", I), ("amt_credit_sum", D), ("amt_credit_sum_debt", D),
        ("amt_credit_sum_overdue", D), ("cnt_credit_prolong", I)),
    "bureau_months": _schema(("bureau_id", L), ("months_balance", I), ("status", S)),
    "articles": _schema(("article_id", L), ("name", S), ("grp", S), ("subgrp", S),
                        ("list_price", D)),
    "stores": _schema(
        ("store_id", L), ("store_type", S), ("assortment", S), ("competition_distance", D),
        ("competition_open_month", I), ("competition_open_year", I), ("promo2", I),
        ("promo_interval", S), ("state", S)),
    "store_days": _schema(
        ("store_id", L), ("day", DT), ("day_of_week", I), ("sales", D), ("customers", L),
        ("open", B), ("promo", B), ("state_holiday", S), ("school_holiday", B),
        ("loaded_at", TS)),
    "receipt_lines": _schema(
        ("txn_id", L), ("line_no", I), ("store_id", L), ("day", DT), ("article_id", L),
        ("qty", I), ("sales", S), ("booked_at", TS)),
    "view_sessions": _schema(("session_id", L), ("line", S)),
    "metric_points": _schema(("series_id", L), ("metric", S), ("ts", TS), ("value", D),
                             ("arrived_at", TS)),
    "comments": _schema(
        ("comment_id", S), ("comment_text", S), ("toxic", I), ("severe_toxic", I),
        ("obscene", I), ("threat", I), ("insult", I), ("identity_hate", I)),
    "news_pairs": _schema(("pair_id", L), ("tid1", L), ("tid2", L), ("title1", S),
                          ("title2", S), ("label", S)),
    "checkins": _schema(("checkin_id", L), ("user_id", L), ("latitude", D), ("longitude", D),
                        ("checked_at", TS)),
}

COMMENT_LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads ``<tables_dir>/<name>.parquet`` with its declared schema."""
    ship_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_schema(name: str, columns: list[str]) -> T.StructType:
    """The declared types of some columns of a table."""
    return T.StructType([SCHEMAS[name][c] for c in columns])


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None):
    """A file stream over table ``name``: its folder of Parquet files, or its one file.

    New files dropped into a table folder are picked up by later triggers.
    """
    ship_package(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
