"""Monitored hourly series: current values, gap filling, smoothing, decomposition,
autocorrelation, anomaly bands, forecasting and profile analysis.

All jobs take the long table ``(series_id, metric, ts, value, arrived_at)`` and
scale across series: windows are partitioned by series (whose length is
bounded by the time span), and per-series recurrences run in
``applyInPandas`` on one series at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import recurrences as rec
from quarry.functions.distributions import normal_ppf
from quarry.operators.dedupe import latest_per_key
from quarry.operators.modeling import in_even_parts
from quarry.operators.ranking import exact_quantiles
from quarry.sources.tables import read_table

HOUR_POS = "timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)"


def current_points(points: DataFrame) -> DataFrame:
    """Latest delivery per (series, hour); on equal arrival the larger value wins."""
    cur = latest_per_key(points, ["series_id", "ts"], ["arrived_at", "value"], extra_count="deliveries")
    late = F.col("arrived_at") > F.col("ts") + F.expr("INTERVAL 2 HOURS")
    return cur.select("series_id", "ts", "metric", "value", "arrived_at", "deliveries", late.alias("late"))


def metric_points_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_points(read_table(spark, tables_dir, "metric_points"))


def hourly_filled(current: DataFrame) -> DataFrame:
    """Complete hourly grid per series; gaps filled linearly in time between known values.

    ``nth`` is an hour's place in its series, from 0, and ``hours`` the number of them.  Each
    point makes the hours up to the next one, so a series is moved and sorted once.
    """
    in_order = "OVER (PARTITION BY series_id ORDER BY ts)"
    w = Window.partitionBy("series_id").orderBy("ts")
    back = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    points = current.select("series_id", "ts", "value", F.first("metric").over(back).alias("metric"),
                            F.first("ts").over(back).alias("_a"), F.last("ts").over(whole).alias("_b"))
    # The grid starts at the first point; points between its hours are not on it.
    points = points.filter("timestampdiff(MICROSECOND, _a, ts) % 3600000000 = 0").withColumn("pos", F.expr(HOUR_POS)) \
        .withColumn("_kpos", F.when(F.col("value").isNotNull(), F.col("pos")))
    spans = points.select(
        "series_id", "metric", "_a", "_b", "value", F.col("pos").alias("_pos"),
        F.sequence("ts", F.coalesce(F.lead("ts").over(w) - F.expr("INTERVAL 1 HOUR"), "_b"), F.expr("INTERVAL 1 HOUR")).alias("_ts"),
        F.last("value", ignorenulls=True).over(back).alias("_pv"), F.last("_kpos", ignorenulls=True).over(back).alias("_pp"),
        F.expr(f"lead(value) IGNORE NULLS {in_order}").alias("_nv"), F.expr(f"lead(_kpos) IGNORE NULLS {in_order}").alias("_np"))
    g = spans.select("*", F.posexplode("_ts").alias("_k", "ts")).withColumn("pos", F.col("_pos") + F.col("_k"))
    known = (F.col("_k") == 0) & F.col("value").isNotNull()
    interp = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("pos") - F.col("_pp")) / (F.col("_np") - F.col("_pp"))
    can = ~known & F.col("_pp").isNotNull() & F.col("_np").isNotNull()
    return g.select("series_id", "metric", "ts", "pos", F.when(known, F.col("value")).when(can, interp).alias("value"),
                    can.alias("filled"), F.expr("timestampdiff(HOUR, _a, ts)").alias("nth"),
                    F.expr("timestampdiff(HOUR, _a, _b) + 1").alias("hours"))


def filled_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_filled(current_points(read_table(spark, tables_dir, "metric_points")))


def metric_hourly_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filled_series(spark, tables_dir).select("series_id", "ts", "value", "filled")


def metric_daily_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count, mean and sum of current values on a complete day spine per series."""
    cur = current_points(read_table(spark, tables_dir, "metric_points"))
    daily = cur.groupBy("series_id", F.to_date("ts").alias("day")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.sum("value").alias("_sum"))
    spine = daily.groupBy("series_id").agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        "series_id", F.explode(F.sequence("a", "b")).alias("day"))
    return spine.join(daily, ["series_id", "day"], "left").select(
        "series_id", "day", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean",
        F.coalesce("_sum", F.lit(0.0)).alias("sum"))


# --------------------------------------------------------------------------- smoothing

def _smooth_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    x = pdf["value"].to_numpy(dtype=float)
    return pd.DataFrame({"series_id": pdf["series_id"].to_numpy(), "ts": pdf["ts"].to_numpy(), "value": x,
                         "ses": rec.simple_smoothing(x, SMOOTH_ALPHA),
                         "holt": rec.double_smoothing(x, SMOOTH_ALPHA, SMOOTH_BETA)})


SMOOTH_ALPHA, SMOOTH_BETA = 0.3, 0.1


def metric_exponential_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple (alpha 0.3) and double (alpha 0.3, beta 0.1) smoothing of each filled series."""
    rows = filled_series(spark, tables_dir).filter(F.col("value").isNotNull()).select("series_id", "ts", "value")
    schema = "series_id long, ts timestamp_ntz, value double, ses double, holt double"
    return rows.groupBy("series_id").applyInPandas(_smooth_group, schema)


def metric_weighted_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-weight (0.1, 0.2, 0.3, 0.4) and 2x4 / 3x3 double moving averages."""
    s = filled_series(spark, tables_dir)
    w = Window.partitionBy("series_id").orderBy("pos")
    x = [F.lag("value", k).over(w) if k else F.col("value") for k in range(5)]
    return s.select(
        "series_id", "ts",
        (0.1 * x[3] + 0.2 * x[2] + 0.3 * x[1] + 0.4 * x[0]).alias("wma"),
        ((x[0] + 2 * x[1] + 2 * x[2] + 2 * x[3] + x[4]) / 8.0).alias("ma2x4"),
        ((x[0] + 2 * x[1] + 3 * x[2] + 2 * x[3] + x[4]) / 9.0).alias("ma3x3"))


def metric_decompose(spark: SparkSession, tables_dir: str, period: int = 24) -> DataFrame:
    """Additive decomposition: centred 2x24 trend, mean daily season (summing to 0), remainder."""
    s = filled_series(spark, tables_dir)
    has_null = s.groupBy("series_id").agg(F.max(F.col("value").isNull().cast("int")).alias("_bad"))
    s = s.join(has_null.filter(F.col("_bad") == 0).select("series_id"), "series_id", "left_semi")
    half = period // 2
    w = Window.partitionBy("series_id").orderBy("pos")
    inner = w.rowsBetween(-(half - 1), half - 1)
    full = w.rowsBetween(-half, half)
    trend = ((F.sum("value").over(inner) / period)
             + (F.lag("value", half).over(w) + F.lead("value", half).over(w)) / (2 * period))
    t = s.select("series_id", "ts", "value", (F.col("pos") % period).alias("phase"),
                 F.when(F.count(F.lit(1)).over(full) == 2 * half + 1, trend).alias("trend"))
    phase_mean = t.groupBy("series_id", "phase").agg(F.avg(F.col("value") - F.col("trend")).alias("_pm"))
    centred = phase_mean.withColumn("season", F.col("_pm") - F.avg("_pm").over(Window.partitionBy("series_id")))
    out = t.join(centred.select("series_id", "phase", "season"), ["series_id", "phase"], "left")
    return out.select("series_id", "ts", "value", "trend", "season",
                      (F.col("value") - F.col("trend") - F.col("season")).alias("remainder"))


def _acf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("lag")
    acf = pdf["acf"].to_numpy(dtype=float)
    n = int(pdf["n"].iloc[0])
    q, p, pacf = rec.autocorrelation_table(acf, n)
    return pd.DataFrame({"series_id": pdf["series_id"].to_numpy(), "lag": pdf["lag"].to_numpy(),
                         "acf": acf, "pacf": pacf, "q": q, "p": p})


def metric_autocorrelation(spark: SparkSession, tables_dir: str, max_lag: int = 48) -> DataFrame:
    """ACF to lag 48 from lag-product sums in Spark; Ljung-Box Q and PACF per series from them."""
    s = filled_series(spark, tables_dir)
    bad = s.groupBy("series_id").agg(F.max(F.col("value").isNull().cast("int")).alias("_bad"))
    s = s.join(bad.filter(F.col("_bad") == 0).select("series_id"), "series_id", "left_semi")
    stats = s.groupBy("series_id").agg(F.avg("value").alias("_m"), F.count(F.lit(1)).alias("n"))
    d = s.join(stats, "series_id").withColumn("_d", F.col("value") - F.col("_m"))
    w = Window.partitionBy("series_id").orderBy("pos")
    prods = d.select("series_id", "n", (F.col("_d") * F.col("_d")).alias("_den"),
                     *[(F.col("_d") * F.lag("_d", k).over(w)).alias(f"_l{k}") for k in range(1, max_lag + 1)])
    sums = prods.groupBy("series_id", "n").agg(F.sum("_den").alias("_den"),
                                                *[F.sum(f"_l{k}").alias(f"_l{k}") for k in range(1, max_lag + 1)])
    long = sums.select("series_id", "n", F.inline(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.when(F.col("_den") > 0, F.col(f"_l{k}") / F.col("_den")).alias("acf"))
        for k in range(1, max_lag + 1)])))
    schema = "series_id long, lag int, acf double, pacf double, q double, p double"
    return long.filter(F.col("lag") < F.col("n")).groupBy("series_id").applyInPandas(_acf_group, schema)


def metric_band_anomalies(spark: SparkSession, tables_dir: str, days: int = 7, z: float = 1.96,
                          min_values: int = 4) -> DataFrame:
    """Points outside mean +- 1.96 sd of the same hour over the previous seven days."""
    s = filled_series(spark, tables_dir).filter(F.col("value").isNotNull())
    w = (Window.partitionBy("series_id", F.col("pos") % 24).orderBy("pos")
         .rangeBetween(-24 * days, -24))
    b = s.select("series_id", "ts", "value", F.avg("value").over(w).alias("_c"),
                 F.stddev_samp("value").over(w).alias("_sd"), F.count("value").over(w).alias("_k"))
    b = b.filter(F.col("_k") >= min_values).select(
        "series_id", "ts", "value", (F.col("_c") - z * F.col("_sd")).alias("lower"),
        (F.col("_c") + z * F.col("_sd")).alias("upper"))
    anomaly = F.when(F.col("value") > F.col("upper"), 1).when(F.col("value") < F.col("lower"), -1).otherwise(0)
    importance = (F.when(F.col("value") == 0, F.lit(None).cast("double"))
                  .when(anomaly == 1, (F.col("value") - F.col("upper")) / F.col("value"))
                  .otherwise((F.col("lower") - F.col("value")) / F.col("value")))
    flagged = b.withColumn("anomaly", anomaly.cast("int")).filter(F.col("anomaly") != 0)
    return flagged.withColumn("importance", importance).select(
        "series_id", "ts", "value", "lower", "upper", "anomaly", "importance")


def metric_expanding_splits(spark: SparkSession, tables_dir: str, folds: int = 3) -> DataFrame:
    """Expanding-window folds: train on positions < f*b, test on [f*b, (f+1)*b), b = n // 4."""
    s = filled_series(spark, tables_dir)
    b = F.floor(F.col("hours") / (folds + 1))
    out = s.select("series_id", "ts", F.col("nth").alias("i"), b.alias("b"),
                   F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold"))
    role = (F.when(F.col("i") < F.col("fold") * F.col("b"), "train")
            .when(F.col("i") < (F.col("fold") + 1) * F.col("b"), "test"))
    return out.select("series_id", F.col("fold").cast("int").alias("fold"), "ts", role.alias("role")).filter(
        F.col("role").isNotNull())


def metric_lag_features(spark: SparkSession, tables_dir: str, first_lag: int = 24, last_lag: int = 48,
                        train_share: float = 0.7) -> DataFrame:
    """Lags 24..48 per point with hour-of-day and weekday means from the first 70% of each series."""
    s = filled_series(spark, tables_dir)
    w = Window.partitionBy("series_id").orderBy("pos")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_train = F.col("nth") < F.col("hours") * train_share

    def means(part: Column, parts: int) -> Column:
        """The prefix's mean value by ``part``, a number below ``parts``; taken on the way, so that no row moves again."""
        return F.array(*[F.avg(F.when(is_train & (part == k), F.col("value"))).over(whole) for k in range(parts)])[part]

    base = s.select("series_id", "ts", "value", "nth",
                    F.array(*[F.lag("value", k).over(w) for k in range(first_lag, last_lag + 1)]).alias("lags"),
                    means(F.hour("ts"), 24).alias("hour_mean"), means(F.weekday("ts"), 7).alias("weekday_mean"),
                    is_train.alias("is_train"))
    return base.filter(F.col("nth") >= last_lag).drop("nth")


def metric_normal_qq(spark: SparkSession, tables_dir: str, points: int = 100) -> DataFrame:
    """Normal QQ table: standard normal quantiles against exact sample quantiles per metric."""
    cur = current_points(read_table(spark, tables_dir, "metric_points")).filter(F.col("value").isNotNull())
    probs = [(i - 0.5) / points for i in range(1, points + 1)]
    q = exact_quantiles(cur, "value", probs, ["metric"])
    theo = spark.createDataFrame([(i, float(normal_ppf(p))) for i, p in enumerate(probs)],
                                 "q_index int, theoretical double")
    return q.join(F.broadcast(theo), "q_index").select(
        "metric", (F.col("q_index") + 1).cast("int").alias("i"), "theoretical", F.col("quantile").alias("sample"))


# --------------------------------------------------------------------------- profiles

def hour_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: 24 hour-of-day means divided by the series mean (array), and the metric."""
    cur = current_points(read_table(spark, tables_dir, "metric_points")).filter(F.col("value").isNotNull())
    per_hour = cur.groupBy("series_id", F.hour("ts").alias("h")).agg(F.avg("value").alias("m"))
    overall = cur.groupBy("series_id").agg(F.avg("value").alias("_mean"), F.first("metric").alias("metric"))
    wide = per_hour.groupBy("series_id").agg(F.map_from_entries(F.collect_list(F.struct("h", "m"))).alias("_hm"))
    return wide.join(overall, "series_id").select(
        "series_id", "metric",
        F.array(*[F.coalesce(F.col("_hm")[h], F.lit(0.0)) / F.col("_mean") for h in range(24)]).alias("profile"))


def metric_profile_pca(spark: SparkSession, tables_dir: str, share: float = 0.9) -> DataFrame:
    """Principal components of the centred hour profiles, keeping >= 90% of the variance.

    Spark aggregates the 24 x 24 scatter matrix; the eigen-decomposition of
    that fixed-size matrix runs on the driver and the projection in Spark.
    """
    prof = hour_profiles(spark, tables_dir)
    dims = 24
    x = [F.col("profile")[i] for i in range(dims)]
    agg = prof.agg(F.count(F.lit(1)).alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(dims)],
                   *[F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(dims) for j in range(i, dims)]).first()
    n = agg["n"]
    mean = np.array([agg[f"s{i}"] for i in range(dims)]) / n
    scatter = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            scatter[i, j] = scatter[j, i] = agg[f"p{i}_{j}"] - n * mean[i] * mean[j]
    cov = scatter / max(n - 1, 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0, None), vecs[:, order]
    total = vals.sum()
    ratios = vals / total if total > 0 else np.zeros(dims)
    keep = int(np.searchsorted(np.cumsum(ratios), share - 1e-12) + 1)
    keep = min(max(keep, 1), dims)
    coords = [sum(F.lit(float(vecs[i, c])) * (x[i] - F.lit(float(mean[i]))) for i in range(dims)) for c in range(keep)]
    explained = F.array(*[F.lit(float(r)) for r in ratios[:keep]])
    return prof.select("series_id", F.array(*coords).alias("coords"), explained.alias("explained"))


def metric_profile_clusters(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = tuple(range(2, 9)),
                            seeds: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """k-means of hour profiles for k = 2..8 with inertia and squared-Euclidean silhouette.

    For each k the best of a few seeded k-means|| runs is kept, which keeps
    inertia from rising with k on data with clear groups.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.functions import array_to_vector

    prof = hour_profiles(spark, tables_dir).select("series_id", array_to_vector("profile").alias("features"))
    prof = in_even_parts(prof.cache()).cache()
    outputs = []
    for k in ks:
        best = None
        for seed in seeds:
            model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(prof)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, model)
        cost, model = best
        pred = model.transform(prof)
        sil = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(pred)
        outputs.append(pred.select(F.lit(k).alias("k"), "series_id", F.col("prediction").cast("int").alias("cluster"),
                                   F.lit(float(cost)).alias("inertia"), F.lit(float(sil)).alias("silhouette")))
    out = outputs[0]
    for more in outputs[1:]:
        out = out.unionByName(more)
    return out


# --------------------------------------------------------------------------- forecasting

FORECAST_HOLDOUT = 168


def _known_span(pdf: pd.DataFrame) -> pd.DataFrame:
    """A series in time order from its first to its last known value; gaps in between are filled already."""
    known = pdf[pdf["value"].notna()]
    return pdf[pdf["pos"].between(known["pos"].min(), known["pos"].max())].sort_values("pos")


def _trend_season_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("pos")
    t = pdf["pos"].to_numpy(dtype=float)
    t = t - t[0]
    y = pdf["value"].to_numpy(dtype=float)
    n = len(y)
    if n <= FORECAST_HOLDOUT + 48 or np.isnan(y[:-FORECAST_HOLDOUT]).all():
        last = pdf.tail(FORECAST_HOLDOUT)
        return pd.DataFrame({"series_id": last["series_id"], "ts": last["ts"], "actual": last["value"],
                             "yhat": np.nan, "yhat_lower": np.nan, "yhat_upper": np.nan})
    fit = np.arange(n) < n - FORECAST_HOLDOUT
    ok = fit & ~np.isnan(y)
    knots = np.linspace(0, t[fit][-1], 12)[1:-1]
    design = rec.trend_season_design(t, knots)
    beta = rec.ridge_fit(design[ok], y[ok], penalty=1.0)
    pred = design @ beta
    resid = y[ok] - pred[ok]
    lo_q, hi_q = np.quantile(resid, [0.1, 0.9])
    hold = ~fit
    return pd.DataFrame({"series_id": pdf["series_id"].to_numpy()[hold], "ts": pdf["ts"].to_numpy()[hold],
                         "actual": y[hold], "yhat": pred[hold], "yhat_lower": pred[hold] + min(lo_q, 0.0),
                         "yhat_upper": pred[hold] + max(hi_q, 0.0)})


def metric_trend_season_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piecewise-linear trend with daily and weekly Fourier terms per series, forecasting the last week.

    The curve is a ridge regression on hinge and Fourier columns (a stand-in
    for a Bayesian trend model); the 80% band comes from the 10% and 90%
    quantiles of the training residuals.  A series with too few points before
    its last week gets rows without a forecast.
    """
    s = filled_series(spark, tables_dir).select("series_id", "ts", "pos", "value")
    schema = ("series_id long, ts timestamp_ntz, actual double, yhat double, yhat_lower double, "
              "yhat_upper double")
    return s.groupBy("series_id").applyInPandas(_trend_season_group, schema)


HW_SEASON = 24
HW_PARAMS = (0.3, 0.05, 0.3)
HW_BAND = 1.96
HW_GRID = [(a, b, g) for a in (0.1, 0.3, 0.6) for b in (0.0, 0.05, 0.2) for g in (0.05, 0.3, 0.6)]


def _holt_winters_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _known_span(pdf)
    y = pdf["value"].to_numpy(dtype=float)
    forecast, spread = (x[0] for x in rec.seasonal_forecasts(y, HW_SEASON, np.array([HW_PARAMS])))
    lower, upper = forecast - HW_BAND * spread, forecast + HW_BAND * spread
    return pd.DataFrame({"series_id": pdf["series_id"], "ts": pdf["ts"], "value": y, "forecast": forecast,
                         "lower": lower, "upper": upper, "anomaly": (y > upper).astype("int32") - (y < lower)})


def metric_holt_winters_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive Holt-Winters (daily season) per series with a 95% band; flags points outside it.

    Each forecast uses earlier points only.  The first two days of a series
    start the model: they have no forecast and no flag, and neither have the
    points of a shorter series.
    """
    s = filled_series(spark, tables_dir).select("series_id", "ts", "pos", "value")
    schema = ("series_id long, ts timestamp_ntz, value double, forecast double, lower double, upper double, "
              "anomaly int")
    return s.groupBy("series_id").applyInPandas(_holt_winters_group, schema)


def _tune_group(pdf: pd.DataFrame) -> pd.DataFrame:
    y = _known_span(pdf)["value"].to_numpy(dtype=float)
    grid = np.array(HW_GRID)
    block = len(y) // 4
    errors = []
    for end in (block, 2 * block, 3 * block):
        if end >= 2 * HW_SEASON:
            forecast, _ = rec.seasonal_forecasts(y[:end], HW_SEASON, grid, horizon=block)
            errors.append(((forecast[:, end:] - y[end:end + block]) ** 2).mean(axis=1))
    mean = np.mean(errors, axis=0) if errors else np.full(len(grid), np.nan)
    best = grid[np.argmin(mean)] if errors else [np.nan] * 3
    return pd.DataFrame([[pdf["series_id"].iloc[0], *best, mean.min(), len(errors)]],
                        columns=["series_id", "alpha", "beta", "gamma", "mse", "folds"])


def metric_tune_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holt-Winters alpha, beta and gamma per series minimising MSE over three expanding folds.

    The whole parameter grid is run as one vectorised recurrence per fold.  Folds
    whose training part is shorter than two days are left out; ``folds`` tells
    how many remain, and without any the parameters are null.
    """
    s = filled_series(spark, tables_dir).select("series_id", "pos", "value")
    schema = "series_id long, alpha double, beta double, gamma double, mse double, folds int"
    return s.groupBy("series_id").applyInPandas(_tune_group, schema)


ADF_MAX_LAG = 24


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("pos")
    y = pdf["value"].to_numpy(dtype=float)
    y = y[~np.isnan(y)]
    stat, lag, nobs = rec.adf_test(y, ADF_MAX_LAG) if len(y) > 3 * ADF_MAX_LAG else (math.nan, 0, 0)
    crit = rec.ADF_CRITICAL_CONSTANT
    return pd.DataFrame({"series_id": [pdf["series_id"].iloc[0]], "adf_stat": [stat], "used_lag": [lag],
                         "n_obs": [nobs], "crit_1pct": [crit["1%"]], "crit_5pct": [crit["5%"]],
                         "crit_10pct": [crit["10%"]],
                         "stationary_5pct": [None if math.isnan(stat) else bool(stat < crit["5%"])]})


def metric_stationarity_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic per series, lag chosen by AIC, with asymptotic critical values.

    Constant and very short series cannot be tested; their statistic and verdict are null.
    """
    s = filled_series(spark, tables_dir).select("series_id", "pos", "value")
    schema = ("series_id long, adf_stat double, used_lag int, n_obs int, crit_1pct double, crit_5pct double, "
              "crit_10pct double, stationary_5pct boolean")
    return s.groupBy("series_id").applyInPandas(_adf_group, schema)


ARIMA_HORIZON = 24
ARIMA_MAX_P = 6


def _seasonal_ar_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Seasonal-difference AR(p) by least squares, p by AIC, iterated 24-step forecast."""
    whole, pdf = pdf, _known_span(pdf)
    y = pdf["value"].to_numpy(dtype=float)
    if len(y) < 24 * 7:
        last = pd.Timestamp(whole["ts"].max())
        return pd.DataFrame({"series_id": whole["series_id"].iloc[0], "step": np.arange(1, ARIMA_HORIZON + 1, dtype="int32"),
                             "ts": [last + pd.Timedelta(hours=h) for h in range(1, ARIMA_HORIZON + 1)],
                             "forecast": np.nan, "p": 0, "aic": np.nan})
    d = y[24:] - y[:-24]
    best = None
    target = d[ARIMA_MAX_P:]  # the same points for every order, so that their AIC can be compared
    for p in range(1, ARIMA_MAX_P + 1):
        design = np.column_stack([np.ones(len(target))] + [d[ARIMA_MAX_P - j:-j] for j in range(1, p + 1)])
        beta, *_ = np.linalg.lstsq(design, target, rcond=None)
        resid = target - design @ beta
        aic = len(target) * math.log(max(resid @ resid / len(target), 1e-300)) + 2 * (p + 1)
        if best is None or aic < best[0]:
            best = (aic, p, beta)
    aic, p, beta = best
    hist_d, hist_y = list(d), list(y)
    out_f = []
    for _ in range(ARIMA_HORIZON):
        nd = beta[0] + sum(beta[j] * hist_d[-j] for j in range(1, p + 1))
        hist_d.append(nd)
        ny = hist_y[-24] + nd
        hist_y.append(ny)
        out_f.append(ny)
    last_ts = pd.Timestamp(pdf["ts"].iloc[-1])
    return pd.DataFrame({"series_id": [pdf["series_id"].iloc[0]] * ARIMA_HORIZON,
                         "step": np.arange(1, ARIMA_HORIZON + 1, dtype="int32"),
                         "ts": [last_ts + pd.Timedelta(hours=h) for h in range(1, ARIMA_HORIZON + 1)],
                         "forecast": out_f, "p": [p] * ARIMA_HORIZON, "aic": [aic] * ARIMA_HORIZON})


def metric_arima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour forecast per series from an AR model of the daily-differenced series, order by AIC.

    A least-squares seasonal ARIMA(p, 0, 0)(0, 1, 0)[24] stands in for the
    exact-likelihood SARIMA fit; p runs over 1..6.  Series of less than a week
    get rows without a forecast.
    """
    s = filled_series(spark, tables_dir).select("series_id", "ts", "pos", "value")
    schema = "series_id long, step int, ts timestamp_ntz, forecast double, p int, aic double"
    return s.groupBy("series_id").applyInPandas(_seasonal_ar_group, schema)
