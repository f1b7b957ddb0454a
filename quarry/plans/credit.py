"""Consumer-credit jobs: feature roll-ups, encoders, drift, statistics and score checks.

Inputs are the ``applications`` table (one row per application; ``target``
null on unlabelled rows), ``bureau_credits`` (earlier credits per
application) and ``bureau_months`` (monthly status per earlier credit).
"""

from __future__ import annotations

import itertools
import json
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quarry.functions.distributions import chi2_tail, normal_two_sided_p, t_two_sided
from quarry.operators import encoders
from quarry.operators.ranking import (DEFAULT_BUCKETS, buckets_for, quantile_columns, running_totals,
                                     value_counts_with_rank)
from quarry.session import output_dir
from quarry.sources.sinks import write_parquet, write_text
from quarry.sources.tables import read_table

EMPLOYED_SENTINEL = 365243
PROFILE_COLUMNS = ["amt_income", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth",
                   "days_employed", "ext_score_1", "ext_score_2", "ext_score_3"]
CATEGORICAL_COLUMNS = ["contract_type", "gender", "own_car", "education", "org_type", "weekday_start"]
FEATURE_COLUMNS = ["n_credits", "n_active", "sum_credit", "max_overdue", "mean_days_credit", "late_share",
                   "credit_income_ratio", "employed_ratio"]


def applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applications")


def labelled(apps: DataFrame) -> DataFrame:
    return apps.filter(F.col("target").isNotNull())


def melt(df: DataFrame, keys: list[str], columns: list[str], value_type: str = "double",
         name: str = "column", value: str = "value") -> DataFrame:
    """Wide to long: one row per (row, column) in a single pass over ``df``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast(value_type).alias("v")) for c in columns])
    return df.select(*keys, F.inline(pairs)).withColumnRenamed("c", name).withColumnRenamed("v", value)


# --------------------------------------------------------------------------- features

def build_credit_features(apps: DataFrame, credits: DataFrame, months: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One feature row per application and the orphan credits (unknown application).

    Monthly rows are reduced per credit before the join and credits per
    application before the final join, so every shuffle carries partial
    aggregates rather than raw history.
    """
    apps = apps.distinct()
    months_per_credit = (months.distinct().groupBy("bureau_id").agg(
        F.sum(F.when(F.col("status").isin("1", "2", "3", "4", "5"), 1).otherwise(0)).alias("_late"),
        F.sum(F.when(F.col("status") != "X", 1).otherwise(0)).alias("_known")))
    known_apps = apps.select("app_id").distinct()
    orphans = credits.join(known_apps, "app_id", "left_anti")
    per_app = (credits.join(known_apps, "app_id", "left_semi")
               .join(months_per_credit, "bureau_id", "left")
               .groupBy("app_id").agg(
                   F.count(F.lit(1)).alias("n_credits"),
                   F.sum(F.when(F.col("credit_active") == "Active", 1).otherwise(0)).cast("long").alias("n_active"),
                   F.sum("amt_credit_sum").alias("sum_credit"),
                   F.max("amt_credit_sum_overdue").alias("max_overdue"),
                   F.avg("days_credit").alias("mean_days_credit"),
                   F.sum("_late").alias("_late"), F.sum("_known").alias("_known")))
    employed = F.when(F.col("days_employed") != EMPLOYED_SENTINEL, F.col("days_employed"))
    feats = apps.join(per_app, "app_id", "left").select(
        "app_id", "target",
        F.coalesce("n_credits", F.lit(0)).cast("long").alias("n_credits"),
        F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"),
        "sum_credit", "max_overdue", "mean_days_credit",
        F.when(F.col("_known") > 0, F.col("_late") / F.col("_known")).alias("late_share"),
        F.when(F.col("amt_income") != 0, F.col("amt_credit") / F.col("amt_income")).alias("credit_income_ratio"),
        F.when(F.col("days_birth") != 0, employed / F.col("days_birth")).alias("employed_ratio"))
    return feats, orphans


def credit_features_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes the feature table (overwriting any earlier run) and an orphan-credit report."""
    feats, orphans = build_credit_features(
        applications(spark, tables_dir), read_table(spark, tables_dir, "bureau_credits"),
        read_table(spark, tables_dir, "bureau_months"))
    written = write_parquet(feats, os.path.join(out_dir, "credit_features"), mode="overwrite")
    os.makedirs(out_dir, exist_ok=True)
    with open(os.path.join(out_dir, "report.json"), "w", encoding="utf-8") as handle:
        json.dump({"orphan_credit_rows": orphans.count()}, handle)
    return written


def credit_features_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature row per application (whole job, written to a fresh output folder)."""
    return credit_features_job(spark, tables_dir, output_dir(spark, "credit_features"))


def credit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table computed in the plan, for jobs that consume it directly."""
    return build_credit_features(applications(spark, tables_dir), read_table(spark, tables_dir, "bureau_credits"),
                                 read_table(spark, tables_dir, "bureau_months"))[0]


def credit_status_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest monthly status per bureau credit (larger status wins within a month)."""
    months = read_table(spark, tables_dir, "bureau_months").filter(F.col("status").isNotNull())
    per_month = months.groupBy("bureau_id", "months_balance").agg(F.max("status").alias("status"))
    out = per_month.groupBy("bureau_id").agg(
        F.min(F.struct("months_balance", "status")).alias("f"),
        F.max(F.struct("months_balance", "status")).alias("l"),
        F.count(F.lit(1)).alias("n_months"))
    return out.select("bureau_id", F.col("f.months_balance").alias("first_month"), F.col("f.status").alias("first_status"),
                      F.col("l.months_balance").alias("last_month"), F.col("l.status").alias("last_status"), "n_months")


# --------------------------------------------------------------------------- encoders

def credit_target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = applications(spark, tables_dir)
    enc = encoders.smoothed_target(labelled(apps), apps, "org_type", "target", c=10.0, out="org_type_te")
    return enc.select("app_id", "org_type", "org_type_te")


def credit_sigmoid_target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = applications(spark, tables_dir)
    enc = encoders.sigmoid_target(labelled(apps), apps, "org_type", "target", 100, 10.0, out="org_type_te")
    return enc.select("app_id", "org_type_te")


def credit_frequency_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = applications(spark, tables_dir)
    train, test = labelled(apps), apps.filter(F.col("target").isNull())
    out = encoders.frequency(train, test, apps, "org_type")
    out = encoders.frequency(train, test, out, "education")
    return out.select("app_id", "org_type_freq", "education_freq")


def credit_woe_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoders.weight_of_evidence(labelled(applications(spark, tables_dir)), "org_type", "target").select(
        "org_type", "pos", "neg", "woe")


def credit_leave_one_out_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = applications(spark, tables_dir)
    out = encoders.leave_one_out(labelled(apps), apps, "org_type", "target", F.col("target").isNotNull(),
                                 out="org_type_loo")
    return out.select("app_id", "org_type_loo")


def credit_ordered_target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = applications(spark, tables_dir)
    out = encoders.ordered_target(labelled(apps), apps, "org_type", "target", "app_id",
                                  F.col("target").isNotNull(), out="org_type_ots")
    return out.select("app_id", "org_type_ots")


def credit_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = applications(spark, tables_dir)
    return encoders.one_hot_long(labelled(apps), apps, "app_id", ["contract_type", "gender"])


def credit_category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train-versus-test levels of each categorical column, and the share of test rows on new levels."""
    apps = applications(spark, tables_dir).withColumn("_test", F.col("target").isNull())
    long = melt(apps, ["_test"], CATEGORICAL_COLUMNS, "string")
    per_level = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.sum(F.when(~F.col("_test"), 1).otherwise(0)).alias("_train"),
        F.sum(F.when(F.col("_test"), 1).otherwise(0)).alias("_tst"))
    per_col = per_level.groupBy("column").agg(
        F.sum(F.when(F.col("_train") > 0, 1).otherwise(0)).cast("long").alias("train_levels"),
        F.sum(F.when(F.col("_tst") > 0, 1).otherwise(0)).cast("long").alias("test_levels"),
        F.sum(F.when((F.col("_tst") > 0) & (F.col("_train") == 0), 1).otherwise(0)).cast("long").alias("new_levels"),
        F.sum(F.when(F.col("_train") == 0, F.col("_tst")).otherwise(0)).alias("_new_rows"))
    n_test = apps.filter(F.col("_test")).count()
    names = spark.createDataFrame([(c,) for c in CATEGORICAL_COLUMNS], "column string")
    out = names.join(per_col, "column", "left")
    return out.select("column", F.coalesce("train_levels", F.lit(0)).alias("train_levels"),
                      F.coalesce("test_levels", F.lit(0)).alias("test_levels"),
                      F.coalesce("new_levels", F.lit(0)).alias("new_levels"),
                      (F.coalesce("_new_rows", F.lit(0)) / F.lit(n_test) if n_test else F.lit(0.0))
                      .cast("double").alias("new_share"))


def credit_stabilize_levels(spark: SparkSession, tables_dir: str, min_train: int = 1000,
                            low: float = 0.2, high: float = 0.8) -> DataFrame:
    """Integer codes for levels that are frequent and evenly split between train and test; else 0."""
    apps = applications(spark, tables_dir)
    long = melt(apps.withColumn("_train", F.col("target").isNotNull().cast("int")), ["app_id", "_train"],
                ["org_type", "education"], "string")
    counts = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.sum("_train").alias("_tr"), F.count(F.lit(1)).alias("_all"))
    kept = counts.filter((F.col("_tr") > min_train) & (F.col("_tr") / F.col("_all") > low)
                         & (F.col("_tr") / F.col("_all") < high))
    coded = kept.withColumn("code", F.dense_rank().over(Window.partitionBy("column").orderBy("value")))
    out = long.join(coded.select("column", "value", "code"), ["column", "value"], "left")
    return out.select("app_id", "column", F.coalesce("code", F.lit(0)).cast("int").alias("code"))


# --------------------------------------------------------------------------- scores, blends, folds

def credit_rank_blend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the normalised average-tie ranks of the three risk scores (1 - ext_score_j)."""
    apps = applications(spark, tables_dir).select(
        "app_id", *[(1 - F.col(f"ext_score_{j}")).alias(f"s{j}") for j in (1, 2, 3)])
    out = apps
    for j in (1, 2, 3):
        ranks = value_counts_with_rank(apps, f"s{j}")
        total = ranks.agg(F.sum("_n")).first()[0] or 0
        out = out.join(ranks.select(f"s{j}", (F.col("avg_rank") / F.lit(max(total, 1))).alias(f"r{j}")), f"s{j}", "left")
    present = [F.col(f"r{j}") for j in (1, 2, 3)]
    n = sum(F.when(r.isNotNull(), 1).otherwise(0) for r in present)
    total = sum(F.coalesce(r, F.lit(0.0)) for r in present)
    return out.select("app_id", F.when(n > 0, total / n).alias("blend"), n.cast("int").alias("n_scores"))


def credit_blend_weights(spark: SparkSession, tables_dir: str, step: float = 0.05) -> DataFrame:
    """Simplex grid search of non-negative weights minimising the mean log loss, in one aggregate."""
    rows = labelled(applications(spark, tables_dir)).filter(
        F.col("ext_score_1").isNotNull() & F.col("ext_score_2").isNotNull() & F.col("ext_score_3").isNotNull())
    steps = int(round(1 / step))
    grid = [(i / steps, j / steps, (steps - i - j) / steps) for i in range(steps + 1) for j in range(steps + 1 - i)]
    grid_rows = F.array(*[F.struct(F.lit(w1).alias("w1"), F.lit(w2).alias("w2"), F.lit(w3).alias("w3"))
                          for w1, w2, w3 in grid])
    y = F.col("target").cast("double")
    p = (F.col("w1") * (1 - F.col("ext_score_1")) + F.col("w2") * (1 - F.col("ext_score_2"))
         + F.col("w3") * (1 - F.col("ext_score_3")))
    p = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    expanded = rows.select("target", "ext_score_1", "ext_score_2", "ext_score_3", F.inline(grid_rows))
    losses = expanded.groupBy("w1", "w2", "w3").agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))
    return losses.orderBy("log_loss", "w1", "w2", "w3").limit(1)


def credit_assign_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Stratified folds: rows of each class are ordered by a seeded hash and dealt round-robin."""
    rows = labelled(applications(spark, tables_dir)).select(
        "app_id", "target", F.xxhash64(F.col("app_id"), F.lit(seed)).alias("_h"))
    counted = rows.groupBy("target", "_h").agg(F.count(F.lit(1)).alias("_n"), F.collect_list("app_id").alias("_ids"))
    run = running_totals(counted, ["target"], "_h", ["_n"])
    dealt = run.select("target", F.posexplode(F.array_sort("_ids")).alias("_i", "app_id"), "_n_below")
    return dealt.select("app_id", "target", ((F.col("_n_below") + F.col("_i")) % k).cast("int").alias("fold"))


def credit_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weights n / (2 * n_class) on each labelled row."""
    rows = labelled(applications(spark, tables_dir))
    n = rows.count()
    per_class = rows.groupBy("target").agg(F.count(F.lit(1)).alias("_nc"))
    return rows.join(per_class, "target").select(
        "app_id", "target", (F.lit(float(n)) / (2.0 * F.col("_nc"))).alias("weight"))


def score_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC, log loss and the best-F1 confusion counts of s = 1 - ext_score_2."""
    rows = labelled(applications(spark, tables_dir)).filter(F.col("ext_score_2").isNotNull()).select(
        (1 - F.col("ext_score_2")).alias("s"), F.col("target").alias("y"))
    per_score = rows.groupBy("s").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    run = running_totals(per_score, [], "s", ["pos", "neg"])
    clipped = F.least(F.greatest("s", F.lit(1e-15)), F.lit(1 - 1e-15))
    totals = rows.agg(F.count(F.lit(1)).alias("n_all"), F.sum("y").alias("n_pos"),
                      F.sum(1 - F.col("y")).alias("n_neg"),
                      F.avg(-(F.col("y") * F.log(clipped) + (1 - F.col("y")) * F.log(1 - clipped)))
                      .alias("log_loss")).first()
    t = run.select("*", *[F.lit(totals[c]).alias(c) for c in ("n_all", "n_pos", "n_neg", "log_loss")])
    tp = F.col("n_pos") - F.col("pos_below")
    fp = F.col("n_neg") - F.col("neg_below")
    f1 = 2 * tp / (2 * tp + fp + (F.col("n_pos") - tp))
    scored = t.select("s", "n_all", "n_pos", "n_neg", "log_loss", tp.alias("tp"), fp.alias("fp"),
                      (F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_auc_part"),
                      F.coalesce(f1, F.lit(0.0)).alias("_f1"))
    summary = scored.groupBy("n_all", "n_pos", "n_neg", "log_loss").agg(
        (F.sum("_auc_part") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
        F.max(F.struct("_f1", "s", "tp", "fp")).alias("best"))
    tp, fp = F.col("best.tp").cast("long"), F.col("best.fp").cast("long")
    fn, tn = (F.col("n_pos") - F.col("best.tp")).cast("long"), (F.col("n_neg") - F.col("best.fp")).cast("long")
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    denom = F.sqrt((tp + fp).cast("double") * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(denom > 0, (tp.cast("double") * tn - fp.cast("double") * fn) / denom)
    return summary.select(
        F.col("n_all").cast("long").alias("n"), "auc", "log_loss", F.col("best.s").alias("best_threshold"),
        tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"), precision.alias("precision"),
        recall.alias("recall"), F.col("best._f1").alias("f1"), mcc.alias("mcc"))


# --------------------------------------------------------------------------- column checks

def credit_narrow_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest integer or float type whose range strictly holds each numeric column."""
    apps = applications(spark, tables_dir)
    numeric = [(f.name, f.dataType) for f in apps.schema.fields if isinstance(f.dataType, T.NumericType)]
    agg = apps.agg(*[F.min(c).cast("double").alias(f"mn_{c}") for c, _ in numeric],
                   *[F.max(c).cast("double").alias(f"mx_{c}") for c, _ in numeric])
    int_ranges = [("tinyint", 2 ** 7), ("smallint", 2 ** 15), ("int", 2 ** 31), ("bigint", 2 ** 63)]
    float_max = float(np.finfo(np.float32).max)
    rows = []
    for c, dt in numeric:
        mn, mx = F.col(f"mn_{c}"), F.col(f"mx_{c}")
        if isinstance(dt, T.IntegralType):
            choice = F.lit(dt.simpleString())
            for name, bound in reversed(int_ranges):
                choice = F.when((mn > -bound) & (mx < bound - 1), F.lit(name)).otherwise(choice)
        else:
            choice = F.when((mn > -float_max) & (mx < float_max), F.lit("float")).otherwise(F.lit("double"))
        choice = F.when(mn.isNull(), F.lit(dt.simpleString())).otherwise(choice)
        rows.append(F.struct(F.lit(c).alias("column"), mn.alias("min"), mx.alias("max"), choice.alias("type")))
    return agg.select(F.inline(F.array(*rows)))


def credit_quantile_trim(spark: SparkSession, tables_dir: str, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Applications whose income and credit lie inside the labelled rows' 1%..99% quantiles."""
    apps = applications(spark, tables_dir)
    train = labelled(apps)
    qi = quantile_columns(train, "amt_income", [low, high], ["lo", "hi"]).first()
    qc = quantile_columns(train, "amt_credit", [low, high], ["lo", "hi"]).first()
    return apps.filter(F.col("amt_income").between(F.lit(qi["lo"]), F.lit(qi["hi"]))
                       & F.col("amt_credit").between(F.lit(qc["lo"]), F.lit(qc["hi"]))).select(
        "app_id", "amt_income", "amt_credit")


def credit_sigma_outliers(spark: SparkSession, tables_dir: str, z: float = 1.96) -> DataFrame:
    """Applications whose credit is more than ``z`` sample deviations from their organisation type's mean."""
    apps = applications(spark, tables_dir)
    stats = apps.filter(F.col("amt_credit").isNotNull()).groupBy(F.col("org_type").alias("_lvl")).agg(
        F.avg("amt_credit").alias("mean"), F.stddev_samp("amt_credit").alias("std"), F.count(F.lit(1)).alias("_n"))
    joined = apps.join(stats, apps["org_type"].eqNullSafe(stats["_lvl"]), "inner")
    return joined.filter((F.col("_n") >= 2) & (F.abs(F.col("amt_credit") - F.col("mean")) > z * F.col("std"))).select(
        "app_id", "org_type", "amt_credit", "mean", "std")


def credit_prune_columns(spark: SparkSession, tables_dir: str, top_cut: float = 0.98) -> DataFrame:
    """Constant, duplicated and near-constant application columns, found in two passes."""
    apps = applications(spark, tables_dir)
    cols = [f for f in apps.schema.fields if f.name not in ("app_id", "target")]
    names = [f.name for f in cols]
    n = apps.count()
    long = melt(apps, [], names, "string")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
    per_col = per_value.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"), F.max("_c").alias("_top"))
    pairs = [(a.name, b.name) for a, b in itertools.combinations(cols, 2) if a.dataType == b.dataType]
    if pairs:
        diff = apps.agg(*[F.sum(F.when(~F.col(a).eqNullSafe(F.col(b)), 1).otherwise(0)).alias(f"{a}|{b}")
                          for a, b in pairs]).first().asDict()
    else:
        diff = {}
    duplicate_of = {}
    for a, b in pairs:
        if diff[f"{a}|{b}"] == 0 and b not in duplicate_of:
            duplicate_of[b] = a
    dups = spark.createDataFrame([(c, duplicate_of.get(c)) for c in names], "column string, duplicate_of string")
    out = per_col.join(dups, "column", "right")
    top_share = (F.col("_top") / F.lit(n)) if n else F.lit(None).cast("double")
    return out.select(
        "column", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), top_share.alias("top_share"),
        (F.col("n_distinct") == 1).alias("constant"), "duplicate_of",
        ((F.col("n_distinct") == 1) | (top_share > top_cut) | F.col("duplicate_of").isNotNull()).alias("drop"))


# --------------------------------------------------------------------------- statistics

def _target_group(col: str = "target") -> Column:
    return F.when(F.col(col).isNull(), F.lit("null")).otherwise(F.col(col).cast("string"))


def credit_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, nulls, mean, sample std, min, exact quartiles and max per column and target group."""
    apps = applications(spark, tables_dir).withColumn("grp", _target_group())
    long = melt(apps, ["grp"], PROFILE_COLUMNS)
    base = long.groupBy("column", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("value").isNull().cast("long")).alias("nulls"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = quantile_columns(long, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], ["column", "grp"])
    return base.join(quarts, ["column", "grp"], "left").select(
        "column", "grp", "n", "nulls", "mean", "std", "min", "q25", "q50", "q75", "max")


def pairwise_ranks(rows: DataFrame, values: str, width: int) -> DataFrame:
    """``ranks`` of every distinct ``value`` at place ``col`` of the array ``values``.

    Entry b is the average-tie rank among the rows that hold something at place
    b as well.  One sorted pass per place serves all pairs it belongs to.
    """
    held = [f"n{b}" for b in range(width)]
    counts = rows.select(F.posexplode(values).alias("col", "value"), values).filter(F.col("value").isNotNull()).groupBy(
        "col", "value").agg(*[F.count(F.col(values)[b]).alias(n) for b, n in enumerate(held)])
    return running_totals(counts, ["col"], "value", held).select(
        "col", "value", F.array(*[F.col(f"{n}_below") + (F.col(n) + 1) / 2.0 for n in held]).alias("ranks"))


def credit_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of every column pair on pairwise-complete rows."""
    apps = applications(spark, tables_dir)
    cols = sorted(PROFILE_COLUMNS + ["target"])
    pairs = list(itertools.combinations(cols, 2))
    rows = apps.select(F.monotonically_increasing_id().alias("row"),
                       F.array(*[F.col(c).cast("double") for c in cols]).alias("x"))
    ranks = pairwise_ranks(rows, "x", len(cols))
    single = rows.select("row", F.posexplode("x").alias("col", "value")).filter(F.col("value").isNotNull())
    # Both sides grow with the table, so neither is sent whole to every machine.
    ranked = single.join(ranks.hint("merge"), ["col", "value"]).groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("col", F.struct("value", "ranks")))).alias("at"))
    index = {c: i for i, c in enumerate(cols)}
    both = ranked.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col("at")[index[a]]["value"].alias("x"), F.col("at")[index[b]]["value"].alias("y"),
                 F.col("at")[index[a]]["ranks"][index[b]].alias("rx"), F.col("at")[index[b]]["ranks"][index[a]].alias("ry"))
        for a, b in pairs]))).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop("x") > 0) & (F.var_pop("y") > 0)
    stats = both.groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).alias("n"), F.when(ok, F.corr("x", "y")).alias("pearson"),
        F.when(ok, F.corr("rx", "ry")).alias("spearman"))
    names = spark.createDataFrame(pairs, "col_a string, col_b string")
    return names.join(stats, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "pearson", "spearman")


def _two_group_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = melt(labelled(applications(spark, tables_dir)), ["target"], PROFILE_COLUMNS).filter(
        F.col("value").isNotNull())
    g = long.groupBy("column").agg(
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("long").alias("n1"),
        F.sum(F.when(F.col("target") == 0, 1).otherwise(0)).cast("long").alias("n0"),
        F.avg(F.when(F.col("target") == 1, F.col("value"))).alias("m1"),
        F.avg(F.when(F.col("target") == 0, F.col("value"))).alias("m0"),
        F.var_samp(F.when(F.col("target") == 1, F.col("value"))).alias("v1"),
        F.var_samp(F.when(F.col("target") == 0, F.col("value"))).alias("v0"))
    names = spark.createDataFrame([(c,) for c in PROFILE_COLUMNS], "column string")
    return names.join(g, "column", "left")


def benjamini_hochberg(df: DataFrame, p_col: str, out: str) -> DataFrame:
    """Step-up adjusted p-values over the rows of a (small, one row per test) table."""
    m = df.filter(F.col(p_col).isNotNull()).count()
    ordered = Window.orderBy(F.col(p_col).asc_nulls_last())
    ranked = df.withColumn("_i", F.row_number().over(ordered)).withColumn(
        "_raw", F.col(p_col) * F.lit(m) / F.col("_i"))
    tail = Window.orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.withColumn(out, F.when(F.col(p_col).isNotNull(), F.least(F.lit(1.0), F.min("_raw").over(tail)))).drop(
        "_i", "_raw")


def credit_welch_tests(spark: SparkSession, tables_dir: str, cut: float = 1.5, alpha: float = 0.05) -> DataFrame:
    """Welch t test and fold change per feature between defaulters and others, BH-adjusted."""
    g = _two_group_moments(spark, tables_dir)
    se2 = F.col("v1") / F.col("n1") + F.col("v0") / F.col("n0")
    t = (F.col("m1") - F.col("m0")) / F.sqrt(se2)
    df = se2 * se2 / ((F.col("v1") / F.col("n1")) ** 2 / (F.col("n1") - 1)
                      + (F.col("v0") / F.col("n0")) ** 2 / (F.col("n0") - 1))
    hi, lo = F.greatest(F.abs("m1"), F.abs("m0")), F.least(F.abs("m1"), F.abs("m0"))
    fold = F.when(F.col("m1") == F.col("m0"), F.lit(0.0)).otherwise(hi / lo)
    tests = g.select("column", F.coalesce("n1", F.lit(0)).alias("n1"), F.coalesce("n0", F.lit(0)).alias("n0"),
                     F.when(se2 > 0, t).alias("t"), F.when(se2 > 0, df).alias("df"), fold.alias("fold_change"))
    tests = tests.withColumn("p", t_two_sided(F.col("t"), F.col("df")))
    adjusted = benjamini_hochberg(tests, "p", "p_bh")
    return adjusted.select("column", "n1", "n0", "t", "df", "p", "p_bh", "fold_change",
                           F.coalesce((F.col("fold_change") > cut) & (F.col("p_bh") < alpha), F.lit(False)).alias("flag"))


def default_rate_intervals(spark: SparkSession, tables_dir: str, z: float = 1.959964) -> DataFrame:
    """Wilson interval of the default rate per education level and a pooled z test against the rest."""
    rows = labelled(applications(spark, tables_dir)).withColumn(
        "education", F.coalesce("education", F.lit("null")))
    per = rows.groupBy("education").agg(F.sum("target").cast("long").alias("k"), F.count(F.lit(1)).alias("n"))
    tot = rows.agg(F.sum("target").alias("K"), F.count(F.lit(1)).alias("N")).first()
    big_k, big_n = float(tot["K"] or 0), float(tot["N"] or 0)
    p = F.col("k") / F.col("n")
    z2 = z * z
    centre = (p + z2 / (2 * F.col("n"))) / (1 + z2 / F.col("n"))
    half = z * F.sqrt(p * (1 - p) / F.col("n") + z2 / (4 * F.col("n") * F.col("n"))) / (1 + z2 / F.col("n"))
    n2 = F.lit(big_n) - F.col("n")
    p2 = (F.lit(big_k) - F.col("k")) / n2
    pooled = F.lit(big_k / big_n if big_n else 0.0)
    zstat = F.when((n2 > 0) & (pooled > 0) & (pooled < 1),
                   (p - p2) / F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / n2)))
    out = per.select("education", "k", "n", p.alias("rate"), (centre - half).alias("lower"),
                     (centre + half).alias("upper"), zstat.alias("z"))
    return out.withColumn("p_value", normal_two_sided_p(F.col("z")))


def credit_mann_whitney(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney U per feature with tie-corrected variance and continuity correction."""
    long = melt(labelled(applications(spark, tables_dir)), ["target"], PROFILE_COLUMNS).filter(
        F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).alias("_x"), F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, ["column"], "value", ["_n"]).withColumn(
        "_rank", F.col("_n_below") + (F.col("_n") + 1) / 2.0)
    g = ranked.groupBy("column").agg(
        F.sum("_x").cast("long").alias("n1"), (F.sum("_n") - F.sum("_x")).cast("long").alias("n0"),
        F.sum(F.col("_x") * F.col("_rank")).alias("_r1"),
        F.sum(F.col("_n").cast("double") ** 3 - F.col("_n")).alias("_ties"))
    n = F.col("n1") + F.col("n0")
    u1 = F.col("_r1") - F.col("n1").cast("double") * (F.col("n1") + 1) / 2.0
    mu = F.col("n1").cast("double") * F.col("n0") / 2.0
    sigma = F.sqrt(F.col("n1").cast("double") * F.col("n0") / 12.0 * ((n + 1) - F.col("_ties") / (n.cast("double") * (n - 1))))
    zstat = F.when(sigma > 0, (F.abs(u1 - mu) - 0.5) / sigma)
    ok = (F.col("n1") > 0) & (F.col("n0") > 0)
    out = g.select("column", "n1", "n0", F.when(ok, u1).alias("u1"),
                   F.when(ok, F.least(u1, F.col("n1").cast("double") * F.col("n0") - u1)).alias("u"),
                   F.when(ok, F.coalesce(zstat, F.lit(0.0))).alias("_z"))
    out = out.withColumn("p", F.when(F.col("_z") <= 0, F.lit(1.0)).otherwise(normal_two_sided_p(F.col("_z"))))
    names = spark.createDataFrame([(c,) for c in PROFILE_COLUMNS], "column string")
    return names.join(out.drop("_z"), "column", "left").select(
        "column", F.coalesce("n1", F.lit(0)).alias("n1"), F.coalesce("n0", F.lit(0)).alias("n0"), "u1", "u", "p")


def contingency_chi_square(cells: DataFrame, keys: list[str], row: str, col: str, count: str) -> DataFrame:
    """Chi-square (Yates on 2x2), Cramer's V and its bias-corrected form per ``keys``.

    ``cells`` holds observed counts per (keys, row level, column level); the
    full grid, empty cells included, is built from the level lists.
    """
    rows = cells.groupBy(*keys, row).agg(F.sum(count).alias("_r"))
    cols = cells.groupBy(*keys, col).agg(F.sum(count).alias("_c"))
    dims = cells.groupBy(*keys).agg(F.sum(count).alias("_n"), F.count_distinct(row).alias("_nr"),
                                    F.count_distinct(col).alias("_nc"))
    grid = rows.join(cols, keys).join(cells, [*keys, row, col], "left").join(dims, keys)
    expected = F.col("_r") * F.col("_c") / F.col("_n")
    observed = F.coalesce(F.col(count), F.lit(0)).cast("double")
    yates = (F.col("_nr") == 2) & (F.col("_nc") == 2)
    diff = F.abs(observed - expected)
    corrected = F.when(yates, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    stats = grid.groupBy(*keys, "_n", "_nr", "_nc").agg(
        F.sum(corrected * corrected / expected).alias("chi2"), F.sum(diff * diff / expected).alias("_chi2_raw"))
    n, r, c = F.col("_n"), F.col("_nr"), F.col("_nc")
    v = F.sqrt(F.col("_chi2_raw") / (n * (F.least(r, c) - 1)))
    phi2 = F.greatest(F.col("_chi2_raw") / n - (c - 1) * (r - 1) / (n - 1), F.lit(0.0))
    rcorr, ccorr = r - (r - 1) ** 2 / (n - 1), c - (c - 1) ** 2 / (n - 1)
    vcorr = F.sqrt(phi2 / F.least(ccorr - 1, rcorr - 1))
    return stats.select(*keys, "chi2", ((r - 1) * (c - 1)).cast("int").alias("dof"),
                        F.when(F.least(r, c) > 1, v).alias("cramers_v"),
                        F.when(F.least(ccorr - 1, rcorr - 1) > 0, vcorr).alias("cramers_v_corrected"))


def credit_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square association and Cramer's V of each categorical column with the target."""
    long = melt(labelled(applications(spark, tables_dir)), ["target"], CATEGORICAL_COLUMNS, "string")
    cells = long.withColumn("value", F.coalesce("value", F.lit("\u0000null"))).groupBy(
        "column", "value", "target").agg(F.count(F.lit(1)).alias("_o"))
    out = contingency_chi_square(cells, ["column"], "value", "target", "_o")
    out = out.withColumn("p", chi2_tail(F.col("chi2"), F.col("dof")))
    return out.select("column", "chi2", "dof", "p", "cramers_v", "cramers_v_corrected")


def _poisson_weight(u: Column, terms: int = 12) -> Column:
    """Poisson(1) draw from a uniform ``u`` by inverting the cumulative distribution."""
    import math

    cdf, acc, thresholds = 0.0, math.exp(-1.0), []
    for k in range(terms):
        cdf += acc
        thresholds.append(cdf)
        acc /= k + 1
    return sum(F.when(u >= F.lit(t), 1).otherwise(0) for t in thresholds)


def _uniform(*cols: Column) -> Column:
    """Reproducible uniform in [0, 1) from a hash of the given columns."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x1FFFFFFFFFFFFF)).cast("double") / float(2 ** 53)


def weighted_medians(df: DataFrame, keys: list[str], value: str, weight: str,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact linear-interpolation median per key of values repeated ``weight`` times."""
    counts = df.groupBy(*keys, value).agg(F.sum(weight).alias("_n")).filter(F.col("_n") > 0)
    run = running_totals(counts, keys, value, ["_n"], buckets)
    size = run.groupBy(*keys).agg(F.sum("_n").alias("_size"))
    pos = run.join(size, keys).withColumn("_pos", (F.col("_size") - 1) / 2.0)
    lo, hi = F.floor("_pos"), F.ceil("_pos")

    def holds(j: Column) -> Column:
        return (F.col("_n_below") <= j) & (j < F.col("_n_below") + F.col("_n"))

    picked = pos.filter(holds(lo) | holds(hi)).groupBy(*keys).agg(
        F.max(F.when(holds(lo), F.col(value))).alias("_vlo"), F.max(F.when(holds(hi), F.col(value))).alias("_vhi"),
        F.first("_pos").alias("_pos"))
    return picked.select(*keys, (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.floor("_pos")))
                         .alias("median"))


def credit_bootstrap_interval(spark: SparkSession, tables_dir: str, replicates: int = 2000,
                              seed: int = 7) -> DataFrame:
    """Percentile bootstrap interval of median(credit | default) - median(credit | other).

    Resampling uses Poisson(1) weights drawn from a hash of (row, replicate),
    so replicates are reproducible and rows are expanded without a shuffle;
    weights are summed per (replicate, group, value) map-side before the
    exact weighted medians are taken.
    """
    rows = labelled(applications(spark, tables_dir)).filter(F.col("amt_credit").isNotNull()).select(
        "app_id", "target", "amt_credit")
    full = weighted_medians(rows.withColumn("_w", F.lit(1)), ["target"], "amt_credit", "_w")
    est = full.agg(F.max(F.when(F.col("target") == 1, F.col("median"))).alias("m1"),
                   F.max(F.when(F.col("target") == 0, F.col("median"))).alias("m0")).first()
    expanded = rows.withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)))).withColumn(
        "_w", _poisson_weight(_uniform(F.col("app_id"), F.col("rep"), F.lit(seed))))
    per_key = rows.count()
    meds = weighted_medians(expanded.filter(F.col("_w") > 0), ["rep", "target"], "amt_credit", "_w",
                            buckets_for(per_key))
    diffs = meds.groupBy("rep").agg(
        (F.max(F.when(F.col("target") == 1, F.col("median"))) - F.max(F.when(F.col("target") == 0, F.col("median"))))
        .alias("d")).filter(F.col("d").isNotNull())
    bounds = quantile_columns(diffs, "d", [0.025, 0.975], ["lower", "upper"]).withColumn(
        "replicates", F.lit(replicates).cast("long"))
    estimate = (est["m1"] - est["m0"]) if est["m1"] is not None and est["m0"] is not None else None
    return bounds.select(F.lit(estimate).cast("double").alias("estimate"), "lower", "upper", "replicates")


RELABEL_BLOCK_ROWS, RELABEL_BLOCKS = 20_000, 512


def relabelled_sums(rows: DataFrame, key: str, value: str, n1: int, permutations: int, seed: int) -> DataFrame:
    """``s1``: the sum of ``value`` over ``n1`` random rows, for each ``rep`` of the ``permutations``.

    Rows are dealt into blocks by hash.  How many of the ``n1`` fall into each block
    is drawn first (hypergeometric), then each block draws its own, so every choice
    of ``n1`` rows is equally likely and the rows are shuffled once, not once per draw.
    """
    blocks = max(1, min(RELABEL_BLOCKS, -(-rows.count() // RELABEL_BLOCK_ROWS)))
    placed = rows.select(F.pmod(F.xxhash64(key, value, F.lit(seed)), F.lit(blocks)).alias("block"),
                         F.col(key).alias("key"), F.col(value).cast("double").alias("x"))
    sizes = dict(placed.groupBy("block").count().collect())
    order = sorted(sizes)
    drawn = np.random.default_rng(seed).multivariate_hypergeometric([sizes[b] for b in order], n1, size=permutations)
    shares = dict(zip(order, drawn.T.astype(np.int64)))

    def draw(block: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(["key", "x"])["x"].to_numpy()
        rng, total = np.random.default_rng([seed, block[0]]), x.sum()

        def chosen(k: int) -> float:
            if 2 * k <= len(x):
                return x[rng.choice(len(x), k, replace=False, shuffle=False)].sum()
            return total - x[rng.choice(len(x), len(x) - k, replace=False, shuffle=False)].sum()

        return pd.DataFrame({"rep": np.arange(permutations), "s1": [chosen(int(k)) for k in shares[block[0]]]})

    return placed.groupBy("block").applyInPandas(draw, "rep long, s1 double").groupBy("rep").agg(F.sum("s1").alias("s1"))


def credit_permutation_test(spark: SparkSession, tables_dir: str, permutations: int = 2000,
                            seed: int = 11) -> DataFrame:
    """Two-sided permutation p-value of the mean ext_score_2 gap, group sizes kept."""
    rows = labelled(applications(spark, tables_dir)).filter(F.col("ext_score_2").isNotNull()).select(
        "app_id", "target", F.col("ext_score_2").alias("x"))
    s = rows.agg(F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).alias("n1"), F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(F.col("target") == 1, F.col("x"))).alias("s1"), F.sum("x").alias("sx")).first()
    n1, n, s1, sx = int(s["n1"] or 0), int(s["n"] or 0), float(s["s1"] or 0.0), float(s["sx"] or 0.0)
    n0 = n - n1
    if n1 == 0 or n0 == 0:
        return spark.createDataFrame([(None, None, permutations)], "gap double, p_value double, permutations long")
    gap = s1 / n1 - (sx - s1) / n0
    gaps = relabelled_sums(rows, "app_id", "x", n1, permutations, seed).select(
        (F.col("s1") / n1 - (F.lit(sx) - F.col("s1")) / n0).alias("g"))
    out = gaps.agg(F.avg(F.when(F.abs("g") >= abs(gap) - 1e-12, 1.0).otherwise(0.0)).alias("p_value"))
    return out.select(F.lit(gap).alias("gap"), "p_value", F.lit(permutations).cast("long").alias("permutations"))


def credit_ols_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS of ln(credit) on ln(income), ln(annuity) and age with HC1 errors and a Breusch-Pagan test.

    Spark computes the Gram matrix X'X, X'y and the residual moments in two
    aggregates; only the k x k solve happens on the driver.
    """
    apps = applications(spark, tables_dir).filter(
        F.col("amt_credit").isNotNull() & F.col("amt_income").isNotNull() & F.col("amt_annuity").isNotNull()
        & F.col("days_birth").isNotNull() & (F.col("amt_credit") > 0) & (F.col("amt_income") > 0)
        & (F.col("amt_annuity") > 0))
    terms = ["intercept", "ln_income", "ln_annuity", "age_years"]
    xs = [F.lit(1.0), F.log("amt_income"), F.log("amt_annuity"), F.col("days_birth") / -365.0]
    data = apps.select(F.log("amt_credit").alias("y"), *[x.alias(t) for x, t in zip(xs, terms)])
    k = len(terms)
    gram = data.agg(F.count(F.lit(1)).alias("n"),
                    *[F.sum(F.col(a) * F.col(b)).alias(f"g_{i}_{j}") for i, a in enumerate(terms)
                      for j, b in enumerate(terms) if j >= i],
                    *[F.sum(F.col(a) * F.col("y")).alias(f"xy_{i}") for i, a in enumerate(terms)]).first()
    n = gram["n"]
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = gram[f"g_{i}_{j}"]
    beta = np.linalg.solve(xtx, np.array([gram[f"xy_{i}"] for i in range(k)]))
    resid = F.col("y") - sum(F.lit(float(b)) * F.col(t) for b, t in zip(beta, terms))
    data = data.withColumn("e2", resid * resid)
    meat = data.agg(*[F.sum(F.col("e2") * F.col(a) * F.col(b)).alias(f"m_{i}_{j}") for i, a in enumerate(terms)
                      for j, b in enumerate(terms) if j >= i],
                    *[F.sum(F.col("e2") * F.col(a)).alias(f"xe_{i}") for i, a in enumerate(terms)],
                    F.sum("e2").alias("se2"), F.sum(F.col("e2") * F.col("e2")).alias("se4")).first()
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            m[i, j] = m[j, i] = meat[f"m_{i}_{j}"]
    inv = np.linalg.inv(xtx)
    cov = inv @ m @ inv * n / (n - k)
    se = np.sqrt(np.diag(cov))
    gamma = np.linalg.solve(xtx, np.array([meat[f"xe_{i}"] for i in range(k)]))
    xe = np.array([meat[f"xe_{i}"] for i in range(k)])
    ssr = meat["se4"] - gamma @ xe
    sst = meat["se4"] - meat["se2"] ** 2 / n
    lm = n * (1 - ssr / sst) if sst > 0 else None
    rows = [(t, float(b), float(s), float(b / s)) for t, b, s in zip(terms, beta, se)]
    out = spark.createDataFrame(rows, "term string, coef double, se_hc1 double, t double")
    out = out.withColumn("p", t_two_sided(F.col("t"), F.lit(float(n - k))))
    out = out.withColumn("bp_stat", F.lit(lm).cast("double")).withColumn(
        "bp_p", chi2_tail(F.col("bp_stat"), F.lit(float(k - 1))))
    return out


# --------------------------------------------------------------------------- export

def libsvm_lines(feats: DataFrame, features: list[str]) -> DataFrame:
    """(app_id, line): label, then zero-based 'i:v' for non-zero values; null written as -1."""
    label = F.coalesce(F.col("target"), F.lit(0)).cast("string")
    parts = []
    for i, c in enumerate(features):
        value = F.col(c)
        text = F.when(value.isNull(), F.lit(f"{i}:-1")).when(value != 0, F.concat(F.lit(f"{i}:"), _shortest(value)))
        parts.append(text)
    return feats.select("app_id", F.concat_ws(" ", label, *parts).alias("line"))


def _shortest(value: Column) -> Column:
    """Shortest round-trip decimal text of a number (integers without a fraction)."""
    as_double = value.cast("double")
    integral = (as_double == F.floor(as_double)) & (F.abs(as_double) < 1e15)
    return F.when(integral, as_double.cast("long").cast("string")).otherwise(_repr_udf(as_double))


@pandas_udf(T.StringType())
def _repr_udf(v: pd.Series) -> pd.Series:
    """Python's repr of a float is its shortest round-trip decimal text."""
    return v.map(lambda x: None if pd.isna(x) else repr(float(x)))


def credit_export_libsvm_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    feats = credit_features(spark, tables_dir)
    lines = libsvm_lines(feats, FEATURE_COLUMNS).orderBy("app_id")
    write_text(lines, "line", os.path.join(out_dir, "credit_features.libsvm"))
    return lines


def credit_export_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse 'label index:value' lines of the feature table, written as one text folder."""
    return credit_export_libsvm_job(spark, tables_dir, output_dir(spark, "credit_export_libsvm"))
