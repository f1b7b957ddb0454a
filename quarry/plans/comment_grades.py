"""Severity of comments: a text model's score, turned into grades by tuned cut points.

A comment's severity is the number of its labels.  Comments are dealt to folds by
their text, so that a repost is never scored by a model that learned its original.
Scores are counted in narrow bins per severity; the search for
cut points sees only this table, whose size doesn't depend on the comments.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.functions.grading import tune_cut_points
from quarry.plans.comments import comments, with_clean_text
from quarry.session import cut_lineage, output_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import COMMENT_LABELS

FOLDS = 3
WORD_FEATURES = 1 << 16
#: Bins of a score per unit, a power of two so that bin borders are exact numbers, and the scores they cover.
BINS_PER_UNIT = 64
LOWEST, HIGHEST = -1, 8
RIDGE = 0.001


def severity() -> Column:
    """How many labels a comment carries; null unless all are known."""
    return reduce(lambda a, b: a + b, [F.col(label) for label in COMMENT_LABELS]).cast("int")


def cross_fitted_scores(df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``comment_id``, ``severity`` and ``score``, predicted by a model that never saw the comment's severity.

    Comments without a severity get the mean over all models.  Without any severity the scores are null.
    """
    clean = with_clean_text(df)
    words = clean.select("comment_id", severity().alias("severity"), tx.tokens(F.col("clean_text")).alias("words"),
                         F.pmod(F.xxhash64("clean_text"), F.lit(folds)).cast("int").alias("fold"))
    hashing = HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES, binary=True)
    idf = IDF(inputCol="counts", outputCol="weighted", minDocFreq=2).fit(hashing.transform(words))
    vectors = cut_lineage(PipelineModel([hashing, idf, Normalizer(inputCol="weighted", outputCol="features")])
                          .transform(words).select("comment_id", "severity", "fold", "features"))
    known = vectors.where("severity is not null")
    scored, names = vectors, []
    for fold in [r.fold for r in known.select("fold").distinct().orderBy("fold").collect()]:
        rest = known.where(F.col("fold") != fold)
        if rest.isEmpty():
            continue
        model = LinearRegression(labelCol="severity", predictionCol=f"_by_{fold}", regParam=RIDGE, solver="l-bfgs",
                                 standardization=False, maxIter=50).fit(rest)
        scored, names = model.transform(scored), [*names, fold]
    own = F.coalesce(*[F.when(F.col("fold") == n, F.col(f"_by_{n}")) for n in names], F.lit(None).cast("double"))
    mean = reduce(lambda a, b: a + b, [F.col(f"_by_{n}") for n in names]) / len(names) if names else F.lit(None).cast("double")
    return scored.select("comment_id", "severity", F.when(F.col("severity").isNull(), mean).otherwise(own).alias("score"))


def tune_grades(scores: DataFrame) -> tuple[list[float], float]:
    """Six cut points on ``score`` and the kappa between the grades they give and ``severity``."""
    bins, grades = (HIGHEST - LOWEST) * BINS_PER_UNIT, len(COMMENT_LABELS) + 1
    at = F.floor((F.col("score") - LOWEST) * BINS_PER_UNIT)
    held = scores.where("severity is not null and score is not null").groupBy(
        F.greatest(F.lit(0), F.least(F.lit(bins - 1), at)).cast("int").alias("bin"), "severity").count().collect()
    counts = np.zeros((bins, grades))
    for row in held:
        counts[row["bin"], row["severity"]] = row["count"]
    start = [int((i + 0.5 - LOWEST) * BINS_PER_UNIT) for i in range(len(COMMENT_LABELS))]
    cuts, kappa = tune_cut_points(counts, start) if held else (start, None)
    # The first and last bin also hold all scores beyond them.
    edge = lambda cut: float("-inf") if cut == 0 else float("inf") if cut == bins else cut / BINS_PER_UNIT + LOWEST
    return [edge(cut) for cut in cuts], kappa


def comment_severity_grades_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes ``grades`` and ``cut_points`` (with their kappa) to ``out_dir``; returns the grades."""
    scores = write_parquet(cross_fitted_scores(comments(spark, tables_dir)), os.path.join(out_dir, "scores"))
    cuts, kappa = tune_grades(scores)
    write_parquet(spark.createDataFrame([(cuts, kappa)], "cut_points array<double>, kappa double"),
                  os.path.join(out_dir, "cut_points"))
    passed = reduce(lambda a, b: a + b, [(F.col("score") >= cut).cast("int") for cut in cuts])
    return write_parquet(scores.withColumn("grade", passed), os.path.join(out_dir, "grades"))


def comment_severity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment's severity as labelled, as scored from its text, and as a grade."""
    return comment_severity_grades_job(spark, tables_dir, output_dir(spark, "comment_severity_grades"))
