"""Streaming band anomalies: one-batch output equals the recurrence run per series in time order."""

from __future__ import annotations

import numpy as np

from quarry.streaming import band_anomalies as ba
from tests.conftest import duckdb_frame


def test_single_batch_matches_recurrence(spark, sf001, tmp_path):
    got = ba.metric_stream_band_anomalies_job(spark, sf001, str(tmp_path)).toPandas()
    raw = duckdb_frame("SELECT series_id, ts, arrived_at, value FROM metric_points WHERE value IS NOT NULL", sf001)
    assert len(got) == len(raw)
    for sid, grp in raw.groupby("series_id"):
        grp = grp.sort_values(["ts", "arrived_at"], kind="mergesort")
        rows, *_ = ba.band_updates(grp.value.tolist(), 0.0, 0.0, 0)
        mine = got[got.series_id == sid].sort_values(["ts", "value"], kind="mergesort")
        assert np.allclose(np.sort(mine.expected.to_numpy()), np.sort(np.array([r[0] for r in rows])))
        assert int(mine.anomaly.sum()) == sum(r[3] for r in rows)


def test_band_updates_flags_a_spike():
    values = [10.0 + 0.1 * (i % 3) for i in range(40)] + [50.0]
    rows, level, var, n = ba.band_updates(values, 0.0, 0.0, 0)
    assert rows[-1][3] and not any(r[3] for r in rows[:-1]) and n == 41
