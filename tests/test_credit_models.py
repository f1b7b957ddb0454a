"""Credit models: fold layout, score ranges and the held-out laws on the credit tables."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.modeling import auc, stratified_folds
from quarry.plans import credit_models
from quarry.plans.credit import applications


def test_stratified_folds_are_even(spark, sf01):
    apps = applications(spark, sf01).filter(F.col("target").isNotNull())
    folds = stratified_folds(apps, "app_id", "target", 5).toPandas()
    counts = folds.groupby(["target", "fold"]).size().unstack()
    assert (counts.max(axis=1) - counts.min(axis=1) <= 1).all()


def test_default_cv_laws(spark, sf01, tmp_path):
    out = credit_models.credit_default_cv_job(spark, sf01, str(tmp_path))
    target = applications(spark, sf01).select("app_id", "target")
    rows = out.join(target, "app_id").toPandas()
    assert rows.app_id.is_unique
    assert (rows.is_test == rows.target.isna()).all()
    assert rows.score.between(0, 1).all()
    assert set(rows.loc[~rows.is_test, "fold"].astype(int)) == set(range(5))
    assert rows.loc[rows.is_test, "fold"].isna().all()
    oof = auc(out.filter(~F.col("is_test")).join(target, "app_id"), "score", "target")
    assert oof >= 0.62
    report = json.load(open(f"{tmp_path}/fold_auc.json"))
    assert abs(report["mean"] - np.mean(report["fold_auc"])) < 1e-12


def test_adversarial_auc_is_near_chance(spark, sf01):
    out = credit_models.credit_adversarial_validation(spark, sf01)
    value = auc(out.withColumn("y", F.col("is_test").cast("int")), "p_test", "y")
    assert 0.4 <= value <= 0.6


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def test_shadows_are_permuted_without_copies_of_the_blocks(spark):
    rows = spark.range(500).select(F.col("id").alias("app_id"), (F.col("id") * 2).alias("a"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("b"))
    out = credit_models.with_shadows(rows, "app_id", ["a", "b"])
    made = out.toPandas()
    for col in ("a", "b"):
        assert sorted(made[col].fillna(-1)) == sorted(made[f"shadow_{col}"].fillna(-1))
        assert (made[col].fillna(-1) == made[f"shadow_{col}"].fillna(-1)).mean() < 0.5
    generated = [n.output().size() for n in _nodes(out._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Generate"]
    assert generated == [1]


def test_stacked_models_are_fitted_in_few_partitions(spark, monkeypatch):
    table = spark.range(200).repartition(20).select(F.col("id").alias("app_id"), F.lit(1.0).alias("_y"), F.lit(0).alias("fold"), "id")
    monkeypatch.setattr(credit_models, "model_table", lambda *_: (table, ["id"]))

    def fit(data, *_):
        raise InterruptedError(data.rdd.getNumPartitions())

    monkeypatch.setattr(credit_models, "cross_validate", fit)
    with pytest.raises(InterruptedError, match="^1$"):
        credit_models.credit_stacked_model(spark, "")
