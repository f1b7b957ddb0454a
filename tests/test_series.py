"""Series jobs: reference SQL, numpy recurrences and the laws of the model-based jobs."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.plans import series, series_sql
from tests.conftest import assert_matches_sql, duckdb_frame

CASES = [
    ("metric_points_current", series.metric_points_current, series_sql.METRIC_POINTS_CURRENT_SQL),
    ("metric_hourly_filled", series.metric_hourly_filled, series_sql.METRIC_HOURLY_FILLED_SQL),
    ("metric_daily_resample", series.metric_daily_resample, series_sql.METRIC_DAILY_RESAMPLE_SQL),
    ("metric_weighted_averages", series.metric_weighted_averages, series_sql.METRIC_WEIGHTED_AVERAGES_SQL),
    ("metric_decompose", series.metric_decompose, series_sql.METRIC_DECOMPOSE_SQL),
    ("metric_band_anomalies", series.metric_band_anomalies, series_sql.METRIC_BAND_ANOMALIES_SQL),
    ("metric_expanding_splits", series.metric_expanding_splits, series_sql.METRIC_EXPANDING_SPLITS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def T(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def test_interpolation_literal_case(spark, tmp_path):
    # Made-up readings: one series with a two-hour gap between 0.25 and 4.
    rows = [(1, "users", T("2023-01-01 00:00"), 0.25, T("2023-01-01 01:00")),
            (1, "users", T("2023-01-01 01:00"), None, T("2023-01-01 02:00")),
            (1, "users", T("2023-01-01 03:00"), 4.0, T("2023-01-01 04:00")),
            (1, "users", T("2023-01-01 04:00"), 12.2, T("2023-01-01 05:00"))]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "series_id long, metric string, ts timestamp_ntz, value double, "
                                "arrived_at timestamp_ntz").write.parquet(f"{folder}/metric_points.parquet")
    got = [(r.value, r.filled) for r in series.metric_hourly_filled(spark, folder).orderBy("ts").collect()]
    assert got == [(0.25, False), (1.5, True), (2.75, True), (4.0, False), (12.2, False)]


def test_smoothing_matches_numpy(spark, sf001):
    got = series.metric_exponential_smoothing(spark, sf001).toPandas()
    filled = duckdb_frame(f"WITH {series_sql.FILLED_CTE} SELECT * FROM filled WHERE value IS NOT NULL", sf001)
    for sid, grp in filled.groupby("series_id"):
        x = grp.sort_values("ts")["value"].to_numpy()
        mine = got[got.series_id == sid].sort_values("ts")
        ses = [x[0]]
        for v in x[1:]:
            ses.append(0.3 * v + 0.7 * ses[-1])
        assert np.allclose(mine["ses"].to_numpy(), ses)
        level, trend, holt = x[0], x[1] - x[0], [x[0]]
        for v in x[1:]:
            prev = level
            level = 0.3 * v + 0.7 * (level + trend)
            trend = 0.1 * (level - prev) + 0.9 * trend
            holt.append(level + trend)
        assert np.allclose(mine["holt"].to_numpy(), holt)


def test_autocorrelation_matches_numpy(spark, sf001):
    got = series.metric_autocorrelation(spark, sf001).toPandas()
    filled = duckdb_frame(f"WITH {series_sql.FILLED_CTE} SELECT * FROM filled", sf001)
    checked = 0
    for sid, grp in filled.groupby("series_id"):
        x = grp.sort_values("ts")["value"].to_numpy()
        if np.isnan(x).any():
            assert (got.series_id == sid).sum() == 0
            continue
        d = x - x.mean()
        acf = np.array([np.sum(d[k:] * d[:-k]) / np.sum(d * d) for k in range(1, 49)])
        mine = got[got.series_id == sid].sort_values("lag")
        assert np.allclose(mine["acf"].to_numpy(), acf)
        n = len(x)
        q = n * (n + 2) * np.cumsum(acf ** 2 / (n - np.arange(1, 49)))
        assert np.allclose(mine["q"].to_numpy(), q)
        assert mine["pacf"].iloc[0] == pytest.approx(acf[0])
        checked += 1
    assert checked > 0


def test_trend_season_forecast_laws(spark, sf01):
    out = series.metric_trend_season_forecast(spark, sf01).toPandas()
    assert (out.yhat_lower <= out.yhat + 1e-9).all() and (out.yhat <= out.yhat_upper + 1e-9).all()
    valid = out.dropna(subset=["actual"])
    inside = ((valid.actual >= valid.yhat_lower) & (valid.actual <= valid.yhat_upper)).mean()
    assert inside >= 0.7
    means = valid.groupby("series_id").actual.transform("mean")
    big = valid[means > 50]
    ape = (big.actual - big.yhat).abs() / big.actual.abs()
    assert ape.median() < 0.15


def test_profile_pca_laws(spark, sf01):
    out = series.metric_profile_pca(spark, sf01).toPandas()
    explained = out.explained.iloc[0]
    assert all(a >= b for a, b in zip(explained, explained[1:]))
    assert sum(explained) <= 1 + 1e-9
    coords = np.vstack(out.coords.to_numpy())
    assert np.allclose(coords.mean(axis=0), 0.0, atol=1e-9)


def test_profile_clusters_laws(spark, sf01):
    out = series.metric_profile_clusters(spark, sf01).toPandas()
    inertia = out.groupby("k").inertia.first().sort_index()
    assert all(b <= a * 1.01 for a, b in zip(inertia, inertia.iloc[1:]))
    assert out.silhouette.between(-1, 1).all()
    prof = series.hour_profiles(spark, sf01).toPandas().set_index("series_id")
    for k, grp in out.groupby("k"):
        x = np.vstack(prof.loc[grp.series_id, "profile"].to_numpy())
        labels = grp.cluster.to_numpy()
        centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
        within = sum(((x[labels == c] - m) ** 2).sum() for c, m in centres.items())
        assert abs(within - grp.inertia.iloc[0]) <= 1e-6 * max(1.0, within)
        for row, c in zip(x, labels):
            dist = {d: ((row - m) ** 2).sum() for d, m in centres.items()}
            assert dist[c] <= min(dist.values()) + 1e-9


def test_profiles_are_clustered_in_few_partitions(spark, monkeypatch):
    profiles = spark.range(200).repartition(20).select(F.col("id").alias("series_id"), F.array(F.col("id") * 1.0).alias("profile"))
    monkeypatch.setattr(series, "hour_profiles", lambda *_: profiles)

    def fit(self, rows):
        raise InterruptedError(rows.rdd.getNumPartitions())

    monkeypatch.setattr("pyspark.ml.clustering.KMeans.fit", fit)
    with pytest.raises(InterruptedError, match="^1$"):
        series.metric_profile_clusters(spark, "")


def _season(n):
    t = np.arange(n)
    return 50 + 0.02 * t + 8 * np.sin(2 * np.pi * t / 24) + np.random.default_rng(3).normal(0, 0.5, n)


def _frame(values):
    ts = pd.date_range("2023-01-01", periods=len(values), freq="h")
    return pd.DataFrame({"series_id": 7, "ts": ts, "pos": range(len(values)), "value": values})


def test_no_series_is_lost():
    edge = _season(500)
    edge[[0, -1]] = np.nan
    for values in (edge, np.full(500, 3.0), _season(30), np.full(30, np.nan)):
        frame = _frame(values)
        assert len(series._tune_group(frame)) == len(series._adf_group(frame)) == 1
        assert len(series._seasonal_ar_group(frame)) == 24
        assert len(series._trend_season_group(frame)) == min(168, len(values))
        assert len(series._holt_winters_group(frame)) == np.isfinite(values).sum()
    assert series._adf_group(_frame(np.full(500, 3.0)))["stationary_5pct"].iloc[0] is None
    assert np.allclose(series._seasonal_ar_group(_frame(np.full(500, 3.0)))["forecast"], 3)
    spiked = _season(500)
    spiked[300] += 40
    assert series._holt_winters_group(_frame(spiked))["anomaly"].iloc[300] == 1


def test_hours_are_laid_out_after_all_windows(spark, sf001):
    plan = series.metric_expanding_splits(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan[:plan.rindex("Generate")]


def test_lag_features_join_nothing(spark, sf001):
    assert "Join" not in series.metric_lag_features(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
