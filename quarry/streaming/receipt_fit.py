"""Linear model of receipt values, updated with every batch of a stream.

A receipt's features are its store, weekday and articles, hashed into a fixed
number of weights.  Each batch first measures the model as it stands, then corrects it: a
weight moves by the mean error of the receipts that hold its feature, each shared
out over the receipt's features.  Such steps shrink the error without a learning rate.

The weights are written once per batch, together with the figures of that batch,
as one row.  That row is the only state: a batch that has one is skipped,
and a restart goes on from the newest, so no receipt is ever learned twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.retail import clean_receipt_lines, receipt_values
from quarry.session import cut_lineage
from quarry.sources.sinks import read_if_present

STATE = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("rows_seen", T.LongType()),
                      T.StructField("mse_before", T.DoubleType()), T.StructField("weights", T.ArrayType(T.DoubleType()))])


@dataclass(frozen=True)
class FitRules:
    """``width``: number of weights; ``steps``: corrections per batch; ``caution``: receipts' worth of doubt about a weight."""

    width: int = 1 << 14
    steps: int = 5
    caution: float = 5.0


def receipt_features(lines: DataFrame, width: int) -> DataFrame:
    """``features`` (places of the weights) and ``target`` (log of one plus the value) of each receipt."""
    clean = clean_receipt_lines(lines)[0]
    place = lambda kind, value: F.pmod(F.xxhash64(F.lit(kind), value), F.lit(width)).cast("int")
    articles = clean.groupBy("txn_id", "store_id", "day").agg(F.collect_set(place("article", F.col("article_id"))).alias("held"))
    # Every receipt holds the feature "any", whose weight is the general level.
    own = F.array(place("any", F.lit(0)), place("store", F.col("store_id")), place("weekday", F.weekday("day")))
    return receipt_values(clean).join(articles, ["txn_id", "store_id", "day"]).select(
        F.concat(own, "held").alias("features"), F.log1p(F.greatest("value", F.lit(0.0))).alias("target"))


def _errors(receipts: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, float]:
    """Per weight the summed errors and receipts, and the number of receipts and their squared error."""
    width = len(weights)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        error, held, n, squares = np.zeros(width), np.zeros(width), 0, 0.0
        for batch in batches:
            if batch.empty:
                continue
            sizes = batch["features"].str.len().to_numpy()
            at = np.concatenate(batch["features"].to_numpy())
            row = np.repeat(np.arange(len(batch)), sizes)
            off = batch["target"].to_numpy() - np.bincount(row, weights[at], len(batch))
            error += np.bincount(at, (off / sizes)[row], width)
            held += np.bincount(at, minlength=width)
            n, squares = n + len(batch), squares + float(off @ off)
        used = np.flatnonzero(held)
        # The place -1 carries the totals.
        yield pd.DataFrame({"place": np.append(used, -1), "error": np.append(error[used], squares),
                            "held": np.append(held[used], n)})

    sums = receipts.mapInPandas(measure, "place int, error double, held double").groupBy("place").agg(
        F.sum("error").alias("error"), F.sum("held").alias("held")).toPandas().set_index("place")
    total = sums.loc[-1] if -1 in sums.index else {"error": 0.0, "held": 0}
    sums = sums.drop(index=-1, errors="ignore").reindex(range(width), fill_value=0.0)
    return sums["error"].to_numpy(), sums["held"].to_numpy(), int(total["held"]), float(total["error"])


def learn_batch(lines: DataFrame, batch_id: int, folder: str, rules: FitRules = FitRules()) -> None:
    """Measures the newest weights on one batch of receipt lines, corrects them and writes them for ``batch_id``."""
    spark = lines.sparkSession
    states = read_if_present(spark, folder, STATE)
    last = states.orderBy(F.desc("batch_id")).first() if states is not None else None
    if last and last.batch_id >= batch_id:
        return
    weights = np.array(last.weights) if last else np.zeros(rules.width)
    receipts = cut_lineage(receipt_features(lines, len(weights)))
    seen, mse = last.rows_seen if last else 0, None
    for step in range(rules.steps):
        error, held, n, squares = _errors(receipts, weights)
        if step == 0:
            seen, mse = seen + n, squares / n if n else None
        weights = weights + error / (held + rules.caution)
    row = spark.createDataFrame([(batch_id, seen, mse, weights.tolist())], STATE)
    row.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


def fit_receipt_stream(lines: DataFrame, out_dir: str, rules: FitRules = FitRules()) -> DataFrame:
    """Learns from every batch of the stream ``lines`` that is there now; one row per batch learned so far.

    All lines of a receipt are expected in one batch.  ``rows_seen`` counts receipts.
    """
    folder = os.path.join(out_dir, "weights")
    lines.writeStream.foreachBatch(lambda batch, batch_id: learn_batch(batch, batch_id, folder, rules)) \
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    return lines.sparkSession.read.schema(STATE).parquet(folder).select("batch_id", "rows_seen", "mse_before")
