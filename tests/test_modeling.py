"""Cross-validation helper: out-of-fold coverage and rank-averaged test scores."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from quarry.operators.modeling import assemble, cross_validate, in_even_parts, stratified_folds


def test_cross_validate_scores_every_row(spark):
    # Made-up rows: the label follows x, folds 0..2 on labelled rows, no fold on rows to score.
    rows = [(i, float(i % 2), float((i % 2) * 2 + (i % 7) * 0.1), i % 3 if i < 60 else None) for i in range(80)]
    df = spark.createDataFrame(rows, "id long, y double, x double, fold int")
    data = assemble(df, ["x"]).select("id", "y", "fold", "_features")
    scores, aucs, models = cross_validate(data, "id", "y", lambda: LogisticRegression(
        featuresCol="_features", labelCol="y"), k=3, rank_test=True)
    out = scores.toPandas().set_index("id")
    assert len(out) == 80 and len(models) == 3 and all(a > 0.9 for a in aucs)
    assert out.loc[:59, "oof"].notna().all() and out.loc[:59, "test"].isna().all()
    assert out.loc[60:, "test"].between(0, 1).all() and out.loc[60:, "oof"].isna().all()
    odd, even = out.loc[60:][out.loc[60:].index % 2 == 1], out.loc[60:][out.loc[60:].index % 2 == 0]
    assert odd.test.min() > even.test.max()


def test_folds_are_joined_by_shuffle(spark):
    rows = spark.range(40).select("id", (F.col("id") % 2).alias("y"))
    plan = stratified_folds(rows, "id", "y")._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=merge)" in plan


def test_partitions_follow_from_the_rows(spark):
    rows = in_even_parts(spark.range(100).repartition(30), 50)
    assert rows.rdd.getNumPartitions() == 2 and rows.count() == 100
    assert in_even_parts(spark.range(0)).rdd.getNumPartitions() == 1
