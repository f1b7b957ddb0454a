"""Cross-validated model fitting on DataFrames: folds, out-of-fold scores and fold-averaged test scores.

Folds are a column, so each fold's training set is a filter of one cached
table.  The fold fits are independent Spark ML jobs; they are submitted
from a few threads so that the scheduler can interleave their stages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import average_rank, running_totals

MISSING = -999.0
FOLD_THREADS = 5
ROWS_PER_PARTITION = 50_000


def in_even_parts(df: DataFrame, rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` in partitions of about ``rows`` rows.

    An iterative fit starts one task per partition in each of its many steps and
    each task reports to the driver, so partitions should follow from the rows.
    """
    return df.repartition(max(1, -(-df.count() // rows)))


def assemble(df: DataFrame, columns: Sequence[str], out: str = "_features") -> DataFrame:
    """Numeric feature vector; nulls become a sentinel below every real value."""
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"_f_{c}") for c in columns])
    return VectorAssembler(inputCols=[f"_f_{c}" for c in columns], outputCol=out).transform(filled).drop(
        *[f"_f_{c}" for c in columns])


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold``: rows of each class ordered by a seeded hash of ``key`` and dealt round-robin.

    The order is a bucketed running count (no global window), so fold
    sizes differ by at most one per class.
    """
    hashed = df.select(key, label, F.xxhash64(F.col(key), F.lit(seed)).alias("_h"))
    counted = hashed.groupBy(label, "_h").agg(F.count(F.lit(1)).alias("_n"), F.collect_list(key).alias("_ids"))
    run = running_totals(counted, [label], "_h", ["_n"])
    dealt = run.select(label, F.posexplode(F.array_sort("_ids")).alias("_i", key), "_n_below")
    folds = dealt.select(key, ((F.col("_n_below") + F.col("_i")) % k).cast("int").alias("fold"))
    return df.join(folds.hint("merge"), key, "left")


def auc(scored: DataFrame, score: str, label: str) -> float:
    """Exact ROC AUC of ``score`` against a 0/1 ``label``."""
    rows = scored.select(F.col(score).cast("double").alias("rawPrediction"), F.col(label).cast("double").alias("label"))
    return BinaryClassificationEvaluator(numBins=0).evaluate(rows)


def positive_probability(prob_col: str = "probability") -> Column:
    return vector_to_array(F.col(prob_col))[1]


def cross_validate(data: DataFrame, key: str, label: str, make_estimator: Callable[[], object],
                   k: int = 5, features: str = "_features",
                   prepare: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]] | None = None,
                   rank_test: bool = False):
    """Out-of-fold scores for rows with a ``fold`` and fold-averaged scores for rows without.

    ``data`` carries ``key``, ``label``, ``fold`` (null on rows to score
    only) and the feature vector, unless ``prepare(train, rest)`` builds the
    vectors per fold (for encoders that must be fitted inside the fold).
    Returns (scores, fold_aucs, models): scores has ``key``, ``fold``,
    ``oof`` (out-of-fold score) and ``test`` (mean over fold models; with
    ``rank_test`` the mean of each model's average-tie rank among the rows
    it scores, divided by their number).
    """
    data = data.cache()

    def one_fold(f: int):
        train = data.filter(F.col("fold").isNotNull() & (F.col("fold") != f))
        rest = data.filter(F.col("fold").isNull() | (F.col("fold") == f))
        if prepare is not None:
            train, rest = prepare(train, rest)
        model = make_estimator().fit(train)
        scored = model.transform(rest).select(key, "fold", label, positive_probability().alias("_p"),
                                              F.lit(f).alias("_model"))
        scored = scored.cache()
        valid = scored.filter(F.col("fold") == f)
        return model, scored, auc(valid, "_p", label)

    with ThreadPoolExecutor(max_workers=min(FOLD_THREADS, k)) as pool:
        results = list(pool.map(one_fold, range(k)))
    parts = [r[1] for r in results]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    if rank_test:
        test_rows = stacked.filter(F.col("fold").isNull())
        sizes = test_rows.groupBy("_model").agg(F.count(F.lit(1)).alias("_m"))
        ranked = average_rank(test_rows, "_p", ["_model"], out="_r").join(sizes, "_model")
        stacked = stacked.filter(F.col("fold").isNotNull()).unionByName(
            ranked.select(key, "fold", label, (F.col("_r") / F.col("_m")).alias("_p"), "_model"))
    scores = stacked.groupBy(key).agg(
        F.max("fold").alias("fold"),
        F.max(F.when(F.col("fold").isNotNull(), F.col("_p"))).alias("oof"),
        F.avg(F.when(F.col("fold").isNull(), F.col("_p"))).alias("test"))
    return scores, [r[2] for r in results], [r[0] for r in results]
