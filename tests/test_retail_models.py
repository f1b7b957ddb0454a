"""Store sales model: the holdout law and the shape of its output."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quarry.plans import retail_models


def test_store_sales_model_beats_store_means(spark, sf01, tmp_path):
    out = retail_models.store_sales_model_job(spark, sf01, str(tmp_path)).toPandas()
    assert len(out) > 0 and not out.duplicated(["store_id", "day"]).any()
    assert (out.predicted > 0).all()
    report = json.load(open(f"{tmp_path}/report.json"))
    assert report["rmspe"] < 0.25
    assert report["rmspe"] < report["store_mean_rmspe"]


def test_holdout_ends_with_the_last_delivered_day(spark, sf001, tmp_path):
    # The real days, with all stores closed on the last ten.
    days = spark.read.parquet(f"{sf001}/store_days.parquet")
    last = days.selectExpr("max(day)").first()[0]
    shut = days.withColumn("open", days.open & (F.date_diff(F.lit(last), "day") >= 10))
    shut.write.parquet(str(tmp_path / "store_days.parquet"))
    spark.read.parquet(f"{sf001}/stores.parquet").write.parquet(str(tmp_path / "stores.parquet"))
    got = retail_models.store_sales_model_job(spark, str(tmp_path), str(tmp_path / "out"))
    ages = got.select(F.date_diff(F.lit(last), "day").alias("age")).selectExpr("min(age) a", "max(age) b").first()
    assert ages.a >= 10 and 35 <= ages.b <= 41
