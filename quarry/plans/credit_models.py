"""Credit default models: cross-validated boosted trees, importances, adversarial check,
parameter search, stacking and the categorical-encoder experiment.

All fits are Spark ML estimators on a feature vector assembled from the
application columns and the bureau roll-ups of ``credit_features``.
"""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import encoders
from quarry.operators.modeling import assemble, auc, cross_validate, in_even_parts, stratified_folds
from quarry.plans.credit import CATEGORICAL_COLUMNS, FEATURE_COLUMNS, applications, credit_features
from quarry.session import cut_lineage, output_dir
from quarry.sources.sinks import append_log_line, write_parquet

NUMERIC_COLUMNS = ["amt_income", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth", "days_employed",
                   "region_rating", "hour_start", "ext_score_1", "ext_score_2", "ext_score_3"]
FOLDS = 5


def gbt(max_depth: int = 2, step: float = 0.1, trees: int = 60, seed: int = 5) -> GBTClassifier:
    """Shallow boosted trees with a minimum leaf size; each tree costs about one Spark job per level."""
    return GBTClassifier(featuresCol="_features", labelCol="_y", maxDepth=max_depth, stepSize=step, maxIter=trees,
                         subsamplingRate=0.8, minInstancesPerNode=10, seed=seed)


def with_frequencies(apps: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``<col>_freq``: row count of the level over all applications (uses no target)."""
    out = apps
    for col in columns:
        counts = apps.groupBy(F.col(col).alias("_lvl")).agg(F.count(F.lit(1)).alias(f"{col}_freq"))
        out = out.join(counts, out[col].eqNullSafe(counts["_lvl"]), "left").drop("_lvl")
    return out


def model_table(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """One row per application: target, label ``_y``, fold (train rows) and the feature columns."""
    apps = applications(spark, tables_dir)
    feats = credit_features(spark, tables_dir).drop("target")
    table = with_frequencies(apps, CATEGORICAL_COLUMNS).join(feats, "app_id", "left")
    columns = NUMERIC_COLUMNS + [f"{c}_freq" for c in CATEGORICAL_COLUMNS] + FEATURE_COLUMNS
    labelled = table.filter(F.col("target").isNotNull())
    folded = stratified_folds(labelled, "app_id", "target", FOLDS).select("app_id", "fold")
    table = table.join(folded, "app_id", "left").withColumn("_y", F.col("target").cast("double"))
    return cut_lineage(table), columns


def default_scores(spark: SparkSession, tables_dir: str, make_estimator=gbt):
    table, columns = model_table(spark, tables_dir)
    data = assemble(table, columns)
    scores, fold_aucs, models = cross_validate(data, "app_id", "_y", make_estimator, FOLDS)
    return scores, fold_aucs, models, columns


def credit_default_cv_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Five-fold boosted trees: out-of-fold scores, fold-averaged test scores and their files.

    Writes ``predictions`` (test app_id and score), ``importances``
    (fold-averaged) and ``fold_auc.json`` (mean and std of fold AUC).
    """
    scores, fold_aucs, models, columns = default_scores(spark, tables_dir)
    result = scores.select("app_id", F.col("fold").isNull().alias("is_test"), "fold",
                           F.coalesce("oof", "test").alias("score"))
    written = write_parquet(result, os.path.join(out_dir, "scores"))
    write_parquet(written.filter("is_test").select("app_id", "score"), os.path.join(out_dir, "predictions"))
    importance = np.mean([m.featureImportances.toArray() for m in models], axis=0)
    spark.createDataFrame([(c, float(v)) for c, v in zip(columns, importance)], "feature string, importance double") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "importances"))
    with open(os.path.join(out_dir, "fold_auc.json"), "w", encoding="utf-8") as handle:
        json.dump({"fold_auc": fold_aucs, "mean": float(np.mean(fold_aucs)), "std": float(np.std(fold_aucs))}, handle)
    return written


def credit_default_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold and test default scores from five boosted-tree fold models."""
    return credit_default_cv_job(spark, tables_dir, output_dir(spark, "credit_default_cv"))


# --------------------------------------------------------------------------- importance with shadows

SHADOW_BLOCK_ROWS = 5000


def with_shadows(df: DataFrame, key: str, columns: list[str], seed: int = 17) -> DataFrame:
    """Adds ``shadow_<col>``: the column's values permuted among rows.

    Rows fall into random blocks of about ``SHADOW_BLOCK_ROWS``; inside a
    block each column is reordered by its own seeded hash of the key, so
    every shadow keeps the column's values but loses its link to the row.
    """
    n = df.count()
    blocks = max(1, -(-n // SHADOW_BLOCK_ROWS))
    packed = df.select(key, *columns, F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(blocks)).alias("_block"))
    grouped = packed.groupBy("_block").agg(F.array_sort(F.collect_list(F.struct(
        F.xxhash64(key, F.lit(seed + 1)).alias("_h"), key, *columns))).alias("_rows"))
    def permuted(col: str, salt: int):
        keyed = F.transform("_rows", lambda r: F.struct(F.xxhash64(r[key], F.lit(salt)).alias("_h"), r[col].alias("v")))
        return F.transform(F.array_sort(keyed), lambda s: s["v"]).alias(f"_s_{col}")

    shuffled = [permuted(c, seed + 2 + i) for i, c in enumerate(columns)]
    # Zipped first: rows taken out of one array beside the others would each carry a copy of the others.
    zipped = grouped.select("_rows", *shuffled).select(F.explode(F.arrays_zip("_rows", *[f"_s_{c}" for c in columns])).alias("_z"))
    shadows = zipped.select(F.col(f"_z._rows.{key}").alias(key), *[F.col(f"_z._s_{c}").alias(f"shadow_{c}") for c in columns])
    return df.join(shadows, key)


def credit_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean normalised gain of each feature over five folds against its best shuffled shadow."""
    table, columns = model_table(spark, tables_dir)
    train = table.filter(F.col("fold").isNotNull())
    shadowed = with_shadows(train, "app_id", columns)
    shadow_cols = [f"shadow_{c}" for c in columns]
    data = in_even_parts(cut_lineage(assemble(shadowed, columns + shadow_cols).select("app_id", "_y", "fold", "_features"))).cache()

    def fold_importance(f: int) -> np.ndarray:
        return gbt().fit(data.filter(F.col("fold") != f)).featureImportances.toArray()

    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        importances = list(pool.map(fold_importance, range(FOLDS)))
    mean = np.mean(importances, axis=0)
    real, shadow = mean[: len(columns)], mean[len(columns):]
    shadow_max = float(shadow.max()) if len(shadow) else 0.0
    rows = [(c, float(v), shadow_max, bool(v > shadow_max)) for c, v in zip(columns, real)]
    data.unpersist()
    return spark.createDataFrame(rows, "feature string, importance double, shadow_max double, keep boolean")


# --------------------------------------------------------------------------- adversarial validation

def credit_adversarial_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold probability that an application is a test row, from five random-forest folds."""
    apps = with_frequencies(applications(spark, tables_dir), CATEGORICAL_COLUMNS)
    columns = NUMERIC_COLUMNS + [f"{c}_freq" for c in CATEGORICAL_COLUMNS]
    flagged = apps.withColumn("_y", F.col("target").isNull().cast("double"))
    folded = stratified_folds(flagged, "app_id", "_y", FOLDS)
    data = assemble(folded, columns).select("app_id", "_y", "fold", "_features")

    def forest():
        return RandomForestClassifier(featuresCol="_features", labelCol="_y", numTrees=60, maxDepth=6, seed=3)

    scores, _, _ = cross_validate(data, "app_id", "_y", forest, FOLDS)
    return scores.join(flagged.select("app_id", "_y").hint("merge"), "app_id").select(
        "app_id", (F.col("_y") == 1).alias("is_test"), F.col("oof").alias("p_test"))


# --------------------------------------------------------------------------- parameter search

PARAMETER_GRID = [(depth, step, trees) for depth in (2, 4) for step in (0.1, 0.3) for trees in (10, 25)]


def credit_parameter_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold AUC of every (depth, learning rate, trees) candidate, ranked by mean AUC."""
    apps = with_frequencies(applications(spark, tables_dir), CATEGORICAL_COLUMNS).filter(F.col("target").isNotNull())
    columns = NUMERIC_COLUMNS + [f"{c}_freq" for c in CATEGORICAL_COLUMNS]
    folded = stratified_folds(apps, "app_id", "target", FOLDS).withColumn("_y", F.col("target").cast("double"))
    data = assemble(folded, columns).select("app_id", "_y", "fold", "_features").cache()
    rows = []
    for i, (depth, step, trees) in enumerate(PARAMETER_GRID, start=1):
        _, fold_aucs, _ = cross_validate(data, "app_id", "_y", lambda d=depth, s=step, t=trees: gbt(d, s, t), FOLDS)
        rows.append((i, json.dumps({"max_depth": depth, "learning_rate": step, "trees": trees}, sort_keys=True),
                     float(np.mean(fold_aucs)), float(np.std(fold_aucs))))
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(order)}
    data.unpersist()
    return spark.createDataFrame([(c, p, m, s, ranks[c]) for c, p, m, s in rows],
                                 "candidate int, params string, auc_mean double, auc_std double, rank int")


# --------------------------------------------------------------------------- stacking

def credit_stacked_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression over out-of-fold scores of boosted trees and a random forest."""
    table, columns = model_table(spark, tables_dir)
    data = in_even_parts(assemble(table, columns).select("app_id", "_y", "fold", "_features")).cache()

    def forest():
        return RandomForestClassifier(featuresCol="_features", labelCol="_y", numTrees=80, maxDepth=7, seed=9)

    levels = []
    for name, make in (("gbt", gbt), ("forest", forest)):
        scores, _, _ = cross_validate(data, "app_id", "_y", make, FOLDS)
        levels.append(scores.select("app_id", "fold", F.coalesce("oof", "test").alias(f"s_{name}")))
    second = levels[0].join(levels[1].drop("fold"), "app_id").join(data.select("app_id", "_y"), "app_id")
    second = assemble(second, ["s_gbt", "s_forest"])

    def logistic():
        return LogisticRegression(featuresCol="_features", labelCol="_y", regParam=0.0)

    final, _, _ = cross_validate(second, "app_id", "_y", logistic, FOLDS)
    data.unpersist()
    return final.select("app_id", F.col("fold").isNull().alias("is_test"), F.coalesce("oof", "test").alias("score"))


# --------------------------------------------------------------------------- encoder experiment

ENCODERS = ["frequency", "smoothed_target", "sigmoid_target", "leave_one_out", "weight_of_evidence",
            "ordered_target", "one_hot"]
TEST_SHARE = 0.6


def encode(name: str, train: DataFrame, rest: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Fits encoder ``name`` on ``train`` only and applies it to ``train`` and ``rest``."""
    both = train.withColumn("_is_train", F.lit(True)).unionByName(rest.withColumn("_is_train", F.lit(False)))
    fit = train
    cols: list[str] = []
    if name == "one_hot":
        idx = [f"_i_{c}" for c in CATEGORICAL_COLUMNS]
        cols = [f"_oh_{c}" for c in CATEGORICAL_COLUMNS]
        indexer = StringIndexer(inputCols=CATEGORICAL_COLUMNS, outputCols=idx, handleInvalid="keep").fit(fit)
        onehot = OneHotEncoder(inputCols=idx, outputCols=cols, handleInvalid="keep").fit(indexer.transform(fit))
        out = onehot.transform(indexer.transform(both))
        return out.filter("_is_train"), out.filter(~F.col("_is_train")), cols
    out = both
    for col in CATEGORICAL_COLUMNS:
        enc_col = f"_enc_{col}"
        if name == "frequency":
            out = encoders.frequency(fit, rest, out, col, out=enc_col)
        elif name == "smoothed_target":
            out = encoders.smoothed_target(fit, out, col, "target", c=10.0, out=enc_col)
        elif name == "sigmoid_target":
            out = encoders.sigmoid_target(fit, out, col, "target", 100, 10.0, out=enc_col)
        elif name == "leave_one_out":
            out = encoders.leave_one_out(fit, out, col, "target", F.col("_is_train"), out=enc_col)
        elif name == "weight_of_evidence":
            woe = encoders.weight_of_evidence(fit, col, "target").select(F.col(col).alias("_lvl"), F.col("woe").alias(enc_col))
            out = out.join(woe, out[col].eqNullSafe(woe["_lvl"]), "left").drop("_lvl").fillna(0.0, [enc_col])
        elif name == "ordered_target":
            out = encoders.ordered_target(fit, out, col, "target", "app_id", F.col("_is_train"), out=enc_col)
        cols.append(enc_col)
    return out.filter("_is_train"), out.filter(~F.col("_is_train")), cols


def encoder_experiment_job(spark: SparkSession, tables_dir: str, log_path: str, seed: int = 2024) -> DataFrame:
    """Per encoder: five-fold AUC on the 40% train split and AUC on the 60% test split.

    Encoders are fitted inside each training fold; the test split is scored
    by the mean rank of the fold models.  Each encoder appends one JSON line
    to ``log_path``.
    """
    apps = applications(spark, tables_dir).filter(F.col("target").isNotNull())
    ranked = stratified_folds(apps, "app_id", "target", 5, seed)
    split = ranked.withColumn("_test", F.col("fold") < 3).drop("fold")
    split = split.withColumn("_y", F.col("target").cast("double")).cache()
    train = stratified_folds(split.filter(~F.col("_test")), "app_id", "target", FOLDS, seed + 1)
    test = split.filter("_test").withColumn("fold", F.lit(None).cast("int"))
    data = train.unionByName(test).drop("_test").cache()
    n_train, n_test = train.count(), test.count()
    rows = []
    for name in ENCODERS:
        start = time.time()

        def prepare(fit_rows: DataFrame, rest: DataFrame, name=name):
            fit_enc, rest_enc, cols = encode(name, fit_rows, rest)
            feats = NUMERIC_COLUMNS + cols
            return assemble(fit_enc, feats), assemble(rest_enc, feats)

        scores, fold_aucs, _ = cross_validate(data, "app_id", "_y", lambda: gbt(trees=15), FOLDS, prepare=prepare,
                                              rank_test=True)
        ranks = scores.filter(F.col("fold").isNull()).join(data.select("app_id", "_y"), "app_id")
        test_auc = auc(ranks, "test", "_y")
        record = {"encoder": name, "train_rows": n_train, "test_rows": n_test,
                  "cv_auc_mean": float(np.mean(fold_aucs)), "cv_auc_std": float(np.std(fold_aucs)),
                  "test_auc": float(test_auc), "seconds": round(time.time() - start, 3)}
        append_log_line(log_path, record)
        rows.append(record)
    data.unpersist()
    split.unpersist()
    return spark.createDataFrame(
        [(r["encoder"], r["train_rows"], r["test_rows"], r["cv_auc_mean"], r["cv_auc_std"], r["test_auc"], r["seconds"])
         for r in rows],
        "encoder string, train_rows bigint, test_rows bigint, cv_auc_mean double, cv_auc_std double, "
        "test_auc double, seconds double")


def encoder_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result row per categorical encoder, also appended to a results log."""
    return encoder_experiment_job(spark, tables_dir,
                                  os.path.join(output_dir(spark, "encoder_experiment"), "results.jsonl"))
