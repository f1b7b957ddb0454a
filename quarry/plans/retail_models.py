"""Store sales model: log-linear regression on store-day features, scored on the last six weeks.

The model is a Spark ML pipeline (indexers, one-hot encoders, a vector
assembler and a least-squares fit on ln(sales)).  For some hundred stores the fit is one
pass of normal-equation sums over the training rows; with more, whose sums
would be too wide, it takes gradient steps, each as long as the feature vector.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.retail import _store_day_features
from quarry.session import output_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table

HOLDOUT_DAYS = 42
CATEGORIES = ["store_key", "dow_key", "month_key", "store_dow_key", "store_type"]
NUMBERS = ["promo_i", "promo_last7", "promo_next7", "near_holiday", "competition_months", "day_of_month"]


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open store days with positive sales, their features and calendar fields."""
    feats = _store_day_features(read_table(spark, tables_dir, "store_days"), read_table(spark, tables_dir, "stores"))
    dow = F.dayofweek("day").cast("string")
    rows = feats.filter(F.col("open") & (F.col("sales") > 0)).select(
        "store_id", "day", "sales",
        F.col("store_id").cast("string").alias("store_key"), dow.alias("dow_key"),
        F.month("day").cast("string").alias("month_key"),
        F.concat_ws("_", F.col("store_id").cast("string"), dow).alias("store_dow_key"),
        F.coalesce("store_type", F.lit("none")).alias("store_type"),
        F.col("promo").cast("double").alias("promo_i"),
        F.coalesce("promo_last7", F.lit(0)).cast("double").alias("promo_last7"),
        F.coalesce("promo_next7", F.lit(0)).cast("double").alias("promo_next7"),
        (F.least(F.coalesce("days_since_holiday", F.lit(99)), F.coalesce("days_until_holiday", F.lit(99))) <= 3)
        .cast("double").alias("near_holiday"),
        F.coalesce("competition_months", F.lit(0)).cast("double").alias("competition_months"),
        F.dayofmonth("day").cast("double").alias("day_of_month"))
    return rows.withColumn("_y", F.log("sales"))


def rmspe(df: DataFrame, actual: str, predicted: str) -> float:
    return df.select(F.sqrt(F.avg(F.pow((F.col(actual) - F.col(predicted)) / F.col(actual), 2)))).first()[0]


def store_sales_model_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Fits on all but the last 42 days and writes holdout predictions and an error report."""
    rows = model_rows(spark, tables_dir).cache()
    # The span ends with the last day delivered, also if no store was open on it.
    last = read_table(spark, tables_dir, "store_days").agg(F.max("day")).first()[0]
    cut = F.date_sub(F.lit(last), HOLDOUT_DAYS - 1)
    train, holdout = rows.filter(F.col("day") < cut), rows.filter(F.col("day") >= cut)
    indexed = [f"_i_{c}" for c in CATEGORIES]
    encoded = [f"_o_{c}" for c in CATEGORIES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + NUMBERS, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_y", predictionCol="_pred", regParam=1e-4,
                         elasticNetParam=0.0, solver="auto")])
    model = pipeline.fit(train)
    scored = model.transform(holdout).select("store_id", "day", F.col("sales").alias("actual"),
                                             F.exp("_pred").alias("predicted"))
    written = write_parquet(scored, os.path.join(out_dir, "holdout_predictions"))
    means = train.groupBy("store_id").agg(F.avg("sales").alias("_mean"))
    baseline = written.join(means, "store_id", "left")
    report = {"holdout_rows": written.count(), "rmspe": rmspe(written, "actual", "predicted"),
              "store_mean_rmspe": rmspe(baseline.filter(F.col("_mean").isNotNull()), "actual", "_mean")}
    with open(os.path.join(out_dir, "report.json"), "w", encoding="utf-8") as handle:
        json.dump(report, handle, sort_keys=True)
    rows.unpersist()
    return written


def store_sales_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and predicted sales for every open store day of the last six weeks."""
    return store_sales_model_job(spark, tables_dir, output_dir(spark, "store_sales_model"))
