"""News title-pair jobs: similarity features, label inference over the pair graph, a classifier.

Input is ``news_pairs``: two title ids with their texts and a stance label
(agreed, disagreed, unrelated; null on unlabelled pairs).
"""

from __future__ import annotations

import json
import os

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import output_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table

# Stance labels in class-index order; a larger priority wins a conflict.
LABELS = ["agreed", "disagreed", "unrelated"]
PRIORITY = {"disagreed": 3, "agreed": 2, "unrelated": 1}
RARITY_OFFSET = 5000.0
HOLDOUT_SHARE = 5


def news_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_pairs")


def words(title: Column) -> Column:
    """Lower-cased white-space separated words."""
    return F.regexp_extract_all(F.lower(title), F.lit(r"\S+"), F.lit(0))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def pair_similarity(pairs: DataFrame) -> DataFrame:
    """share, weighted_share, jaccard and levenshtein per pair_id.

    Word rarity is 1 / (count + 5000) with counts over every title1 and
    title2 value.  Each pair's distinct words are exploded, joined to the
    word counts and summed back per pair; a pair contributes only its own
    words, so no group grows beyond one pair.
    """
    sets = pairs.select("pair_id", "title1", "title2",
                        F.array_distinct(words(F.col("title1"))).alias("d1"),
                        F.array_distinct(words(F.col("title2"))).alias("d2"))
    counts = (pairs.select(F.explode(F.concat(words(F.col("title1")), words(F.col("title2")))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    per_word = sets.select("pair_id", F.explode(F.array_union("d1", "d2")).alias("word"),
                           F.array_contains("d1", F.col("word")).alias("in1"),
                           F.array_contains("d2", F.col("word")).alias("in2"))
    weighted = per_word.join(counts, "word").withColumn("wt", 1.0 / (F.col("n") + RARITY_OFFSET)).groupBy(
        "pair_id").agg(
        F.sum(F.when(F.col("in1") & F.col("in2"), 2 * F.col("wt")).otherwise(0.0)).alias("_shared_w"),
        F.sum(F.when(F.col("in1"), F.col("wt")).otherwise(0.0) + F.when(F.col("in2"), F.col("wt")).otherwise(0.0))
        .alias("_total_w"))
    shared = F.size(F.array_intersect("d1", "d2"))
    union = F.size(F.array_union("d1", "d2"))
    out = sets.join(weighted, "pair_id", "left").select(
        "pair_id",
        _ratio(2.0 * shared, F.size("d1") + F.size("d2")).alias("share"),
        _ratio(F.coalesce("_shared_w", F.lit(0.0)), F.coalesce("_total_w", F.lit(0.0))).alias("weighted_share"),
        _ratio(shared.cast("double"), union).alias("jaccard"),
        F.levenshtein(F.lower(F.trim("title1")), F.lower(F.trim("title2"))).cast("int").alias("levenshtein"))
    return out


def news_pair_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word overlap, rarity-weighted overlap, Jaccard and edit distance per title pair."""
    return pair_similarity(news_pairs(spark, tables_dir))


# --------------------------------------------------------------------------- label inference

def _priority(label: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, rank in PRIORITY.items():
        expr = F.when(label == name, F.lit(rank)).otherwise(expr)
    return expr


def _label_of(priority: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, rank in PRIORITY.items():
        expr = F.when(priority == rank, F.lit(name)).otherwise(expr)
    return expr


def given_edges(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ordered pairs from both directions with the winning label, and the conflicting ones."""
    known = pairs.filter(F.col("label").isin(*LABELS)).select("tid1", "tid2", "label")
    both = known.unionByName(known.select(F.col("tid2").alias("tid1"), F.col("tid1").alias("tid2"), "label"))
    edges = both.groupBy("tid1", "tid2").agg(F.max(_priority(F.col("label"))).alias("_p"),
                                             F.count_distinct("label").alias("_labels"))
    resolved = edges.select("tid1", "tid2", _label_of(F.col("_p")).alias("label"))
    conflicts = edges.filter(F.col("_labels") > 1).select("tid1", "tid2")
    return resolved, conflicts


def infer_one_hop(edges: DataFrame) -> DataFrame:
    """a-c from a-b and b-c when neither is unrelated and not both disagreed.

    The join on the middle title emits exactly the inferred ordered pairs
    (the result itself); adaptive execution splits a hub title's partition.
    """
    stance = edges.filter(F.col("label").isin("agreed", "disagreed"))
    left = stance.select(F.col("tid1").alias("a"), F.col("tid2").alias("b"), F.col("label").alias("l1"))
    right = stance.select(F.col("tid1").alias("b"), F.col("tid2").alias("c"), F.col("label").alias("l2"))
    hops = left.join(right, "b").filter((F.col("a") != F.col("c")) &
                                        ~((F.col("l1") == "disagreed") & (F.col("l2") == "disagreed")))
    derived = hops.select("a", "c", F.when((F.col("l1") == "disagreed") | (F.col("l2") == "disagreed"), 3)
                          .otherwise(2).alias("_p"))
    inferred = derived.groupBy("a", "c").agg(F.max("_p").alias("_p"))
    new = inferred.join(edges.select(F.col("tid1").alias("a"), F.col("tid2").alias("c")), ["a", "c"], "left_anti")
    return new.select(F.col("a").alias("tid1"), F.col("c").alias("tid2"), _label_of(F.col("_p")).alias("label"))


def news_pair_label_inference_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes the given plus inferred ordered pairs and a conflict count report."""
    edges, conflicts = given_edges(news_pairs(spark, tables_dir))
    edges = edges.cache()
    extended = (edges.withColumn("source", F.lit("given"))
                .unionByName(infer_one_hop(edges).withColumn("source", F.lit("inferred"))))
    written = write_parquet(extended, os.path.join(out_dir, "extended_pairs"))
    os.makedirs(out_dir, exist_ok=True)
    with open(os.path.join(out_dir, "report.json"), "w", encoding="utf-8") as handle:
        json.dump({"conflicting_ordered_pairs": conflicts.count()}, handle)
    edges.unpersist()
    return written


def news_pair_label_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended training pairs: given labels in both orders plus one-hop inferences."""
    return news_pair_label_inference_job(spark, tables_dir, output_dir(spark, "news_pair_label_inference"))


# --------------------------------------------------------------------------- classifier

FEATURES = ["share", "weighted_share", "jaccard", "levenshtein", "len1", "len2", "len_diff", "words1", "words2"]


def pair_features(pairs: DataFrame) -> DataFrame:
    sims = pair_similarity(pairs)
    extra = pairs.select("pair_id", "label",
                         F.char_length(F.trim("title1")).cast("double").alias("len1"),
                         F.char_length(F.trim("title2")).cast("double").alias("len2"),
                         F.size(words(F.col("title1"))).cast("double").alias("words1"),
                         F.size(words(F.col("title2"))).cast("double").alias("words2"))
    feats = sims.join(extra, "pair_id").withColumn("len_diff", F.abs(F.col("len1") - F.col("len2")))
    return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(feats)


def _class_index(label: Column) -> Column:
    expr = F.lit(None).cast("double")
    for i, name in enumerate(LABELS):
        expr = F.when(label == name, F.lit(float(i))).otherwise(expr)
    return expr


def news_pair_classifier_job(spark: SparkSession, tables_dir: str, out_dir: str, seed: int = 11) -> DataFrame:
    """Random forest on pair features; held-out report and predictions for unlabelled pairs."""
    feats = pair_features(news_pairs(spark, tables_dir)).withColumn("_y", _class_index(F.col("label"))).cache()
    labelled = feats.filter(F.col("_y").isNotNull())
    holdout = F.pmod(F.xxhash64("pair_id"), F.lit(HOLDOUT_SHARE)) == 0
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_y", numTrees=100, maxDepth=8, seed=seed,
                                    probabilityCol="_prob", predictionCol="_pred", rawPredictionCol="_raw")
    check = forest.fit(labelled.filter(~holdout)).transform(labelled.filter(holdout))
    stats = check.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("_pred") == F.col("_y")).cast("int")).alias("hits"),
                      F.sum((F.col("_y") == 2).cast("int")).alias("unrelated"),
                      F.sum(((F.col("_y") == 2) & (F.col("_pred") == 2)).cast("int")).alias("unrelated_hits")).first()
    majority = labelled.filter(~holdout).groupBy("_y").count().orderBy(F.desc("count"), "_y").first()
    majority_hits = check.filter(F.col("_y") == majority["_y"]).count() if majority else 0
    n = stats["n"] or 0
    report = {"holdout_rows": n, "accuracy": stats["hits"] / n if n else None,
              "majority_accuracy": majority_hits / n if n else None,
              "unrelated_recall": stats["unrelated_hits"] / stats["unrelated"] if stats["unrelated"] else None}
    os.makedirs(out_dir, exist_ok=True)
    with open(os.path.join(out_dir, "holdout.json"), "w", encoding="utf-8") as handle:
        json.dump(report, handle, sort_keys=True)
    model = forest.fit(labelled)
    scored = model.transform(feats.filter(F.col("label").isNull()))
    probs = vector_to_array("_prob")
    out = scored.select("pair_id", F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("_pred").cast("int") + 1)
                        .alias("label"), *[probs[i].alias(f"p_{name}") for i, name in enumerate(LABELS)])
    written = write_parquet(out, os.path.join(out_dir, "predictions"))
    feats.unpersist()
    return written


def news_pair_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted stance and class probabilities for every unlabelled pair."""
    return news_pair_classifier_job(spark, tables_dir, output_dir(spark, "news_pair_classifier"))
