"""The value model learns, and learns nothing twice."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, stream_table
from quarry.streaming.receipt_fit import STATE, FitRules, fit_receipt_stream, learn_batch

RULES = FitRules(width=512, steps=3)


def _deliver(lines, folder, parts):
    for part in parts:
        lines.where(F.pmod("txn_id", F.lit(4)) == part).coalesce(1).write.mode("append").parquet(
            f"{folder}/receipt_lines.parquet")


def _weights(spark, out):
    rows = spark.read.schema(STATE).parquet(f"{out}/weights").orderBy("batch_id").collect()
    return [r.batch_id for r in rows], np.array([r.weights for r in rows])


def test_restart_changes_nothing(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "receipt_lines")
    whole, stopped, out_a, out_b = (str(tmp_path / n) for n in ("whole", "stopped", "a", "b"))
    _deliver(lines, whole, range(4))
    got = fit_receipt_stream(stream_table(spark, whole, "receipt_lines", 1), out_a, RULES).orderBy("batch_id").collect()
    for parts in ([0, 1], [2, 3], []):
        _deliver(lines, stopped, parts)
        fit_receipt_stream(stream_table(spark, stopped, "receipt_lines", 1), out_b, RULES)
    (ids_a, a), (ids_b, b) = _weights(spark, out_a), _weights(spark, out_b)
    assert ids_a == ids_b == [0, 1, 2, 3]
    np.testing.assert_allclose(a, b, rtol=1e-9, atol=1e-12)
    usable = lines.where("trim(sales) <> ''").select("txn_id").distinct().count()
    assert got[-1].rows_seen == usable
    assert np.mean([r.mse_before for r in got[2:]]) < got[0].mse_before / 2


def test_batch_delivered_again_is_skipped(spark, sf001, tmp_path):
    lines, folder = read_table(spark, sf001, "receipt_lines"), str(tmp_path / "weights")
    learn_batch(lines, 0, folder, RULES)
    before = _weights(spark, tmp_path)
    learn_batch(lines, 0, folder, RULES)
    after = _weights(spark, tmp_path)
    assert before[0] == after[0] == [0] and (before[1] == after[1]).all()
    learn_batch(lines.limit(0), 1, folder, RULES)
    last = spark.read.schema(STATE).parquet(folder).where("batch_id = 1").first()
    assert last.mse_before is None and last.weights == before[1][0].tolist()
