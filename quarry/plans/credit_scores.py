"""Jobs on external credit scores and on encodings and scales for credit models."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.distributions import normal_two_sided_p
from quarry.operators.nearest import nearest_values
from quarry.operators.ranking import running_totals, value_counts_with_rank
from quarry.plans.credit import CATEGORICAL_COLUMNS, EMPLOYED_SENTINEL, PROFILE_COLUMNS, applications, labelled, melt

SCORES = ["ext_score_1", "ext_score_2", "ext_score_3"]


def threshold_curve(scored: DataFrame, keys: list[str]) -> DataFrame:
    """ROC and precision-recall points of every distinct ``score`` per ``keys``; low scores predict ``target`` 1.

    Rows are counted per distinct score first, and running totals are taken over those.
    """
    counts = scored.groupBy(*keys, "score").agg(F.count_if(F.col("target") == 1).alias("pos"),
                                                F.count_if(F.col("target") != 1).alias("neg"))
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    tp, fp = F.col("pos_below") + F.col("pos"), F.col("neg_below") + F.col("neg")
    points = running_totals(counts, keys, "score", ["pos", "neg"]).join(F.broadcast(totals), keys).select(
        *keys, F.col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        F.when(F.col("p") > 0, tp / F.col("p")).alias("recall"), F.when(F.col("n") > 0, fp / F.col("n")).alias("fpr"),
        (tp / (tp + fp)).alias("precision"))
    distance = F.col("fpr") * F.col("fpr") + (1 - F.col("recall")) * (1 - F.col("recall"))
    corner = points.where(distance.isNotNull()).groupBy(*keys).agg(F.min_by("threshold", F.struct(distance, "threshold")).alias("corner"))
    return points.join(F.broadcast(corner), keys, "left").withColumn(
        "nearest_corner", F.coalesce(F.col("threshold") == F.col("corner"), F.lit(False))).drop("corner")


def credit_score_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC and precision-recall points of each external score, with the point nearest the ideal corner."""
    scores = melt(labelled(applications(spark, tables_dir)), ["target"], SCORES, value="score")
    return threshold_curve(scores.where("score is not null"), ["column"])


def scale_features(long: DataFrame, fitted: DataFrame) -> DataFrame:
    """Adds ``z`` and ``unit`` to (``column``, ``value``) rows by the figures of the ``fitted`` rows.

    A column whose fitted values are all equal is shifted but not stretched.
    """
    figures = fitted.groupBy("column").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.min("value").alias("low"), F.max("value").alias("high"))
    stretch = lambda width: F.when(F.col("low") == F.col("high"), F.lit(1.0)).otherwise(width)
    return long.join(F.broadcast(figures), "column", "left").select(
        *long.columns, ((F.col("value") - F.col("mean")) / stretch(F.col("std"))).alias("z"),
        ((F.col("value") - F.col("low")) / stretch(F.col("high") - F.col("low"))).alias("unit"))


def credit_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric application columns as z-scores and on a 0..1 scale, fitted on labelled rows."""
    apps = applications(spark, tables_dir).withColumn(
        "days_employed", F.when(F.col("days_employed") != EMPLOYED_SENTINEL, F.col("days_employed")))
    long = melt(apps, ["app_id", "target"], PROFILE_COLUMNS)
    return scale_features(long, labelled(long)).select("app_id", "column", "z", "unit")


def credit_score_accuracy_tests(spark: SparkSession, tables_dir: str, cut: float = 0.5, z95: float = 1.959964) -> DataFrame:
    """Whether one external score predicts default correctly more often than another on the same applications.

    All pairs are counted in one pass over the applications.
    """
    rows = labelled(applications(spark, tables_dir))
    right = {s: (F.col(s) < cut) == (F.col("target") == 1) for s in SCORES}
    pairs = list(combinations(SCORES, 2))
    counts = rows.agg(*[F.count_if(c).alias(f"{name}{i}") for i, (a, b) in enumerate(pairs) for name, c in (
        ("n", right[a].isNotNull() & right[b].isNotNull()), ("a", right[a] & ~right[b]), ("b", ~right[a] & right[b]))])
    table = counts.select(F.inline(F.array(*[F.struct(
        F.lit(a).alias("score_a"), F.lit(b).alias("score_b"), F.col(f"n{i}").alias("n"), F.col(f"a{i}").alias("only_a"),
        F.col(f"b{i}").alias("only_b")) for i, (a, b) in enumerate(pairs)])))
    n, e, s = F.col("n"), (F.col("only_a") - F.col("only_b")).cast("double"), (F.col("only_a") + F.col("only_b")).cast("double")
    diff, half, root = e / n, z95 * F.sqrt(s / (n * n) - e * e / (n * n * n)), F.sqrt(s - e * e / n)
    some = lambda c: F.when(n > 0, c)
    return table.select("*", some(diff).alias("diff"), some(diff - half).alias("lower"), some(diff + half).alias("upper"),
                        F.when((n > 0) & (root > 0), e / root).alias("z")).withColumn("p", normal_two_sided_p(F.col("z")))


def cross_fitted_target(df: DataFrame, columns: list[str], target: str, fold: Column, folds: int = 5, weight: float = 10.0) -> DataFrame:
    """Adds ``fold`` and ``<column>_te``: smoothed target means that leave out the row's own fold.

    Rows without a target have no fold and are encoded from all others.  Per level
    there is one row with a sum for each fold, so a frequent level costs no more than a rare one.
    """
    rows = df.withColumn("fold", F.when(F.col(target).isNotNull(), fold.cast("int")))
    fitted = rows.where(F.col(target).isNotNull())

    def left_out(name: str, c: Column) -> Column:
        """Sums of ``c`` without each fold in turn, and last over all rows."""
        return F.array(*[F.sum(F.when(F.col("fold") != k, c).otherwise(0)) for k in range(folds)], F.sum(c)).alias(name)

    sums = [left_out("_n", F.lit(1)), left_out("_s", F.col(target))]
    at = F.coalesce("fold", F.lit(folds))
    prior = fitted.agg(*sums).first()
    priors = [s / n if n else None for n, s in zip(prior["_n"], prior["_s"])] if prior["_n"][-1] else [None] * (folds + 1)
    mean = F.get(F.array(*[F.lit(p).cast("double") for p in priors]), at)
    for c in columns:
        levels = fitted.groupBy(F.col(c).alias("_level")).agg(*sums)
        n, s = (F.coalesce(F.get(x, at), F.lit(0)) for x in ("_n", "_s"))
        rows = rows.join(levels, F.col(c).eqNullSafe(F.col("_level")), "left").withColumn(
            f"{c}_te", (s + weight * mean) / (n + weight)).drop("_level", "_n", "_s")
    return rows


def credit_cross_fitted_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target encodings of the categorical application columns in which no labelled row sees its own target."""
    encoded = cross_fitted_target(applications(spark, tables_dir), CATEGORICAL_COLUMNS, "target", F.pmod("app_id", F.lit(5)))
    return encoded.select("app_id", "fold", *[f"{c}_te" for c in CATEGORICAL_COLUMNS])


def credit_score_rank_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External scores on the rank scale of the labelled applications; test rows through the nearest labelled score."""
    apps = applications(spark, tables_dir)
    long = melt(apps, ["app_id", "target"], SCORES, value="score").where("score is not null and not isnan(score)")
    ranks = value_counts_with_rank(labelled(long), "score", ["column"])
    ends = ranks.groupBy("column").agg(F.min("avg_rank").alias("low"), F.max("avg_rank").alias("high"))
    share = F.when(F.col("high") > F.col("low"), (F.col("avg_rank") - F.col("low")) / (F.col("high") - F.col("low"))).otherwise(0.0)
    scale = ranks.join(F.broadcast(ends), "column").select("column", F.col("score").alias("nearest"), F.bround(share, 2).alias("rank"))
    placed = nearest_values(long, labelled(long), "score", ["column"]).join(scale, ["column", "nearest"])
    wide = placed.groupBy("app_id").agg(*[F.max(F.when(F.col("column") == s, F.col("rank"))).alias(f"rank_{i}")
                                          for i, s in enumerate(SCORES, 1)])
    return apps.select("app_id").join(wide, "app_id", "left")
