"""Whitened components against a covariance matrix in exact fractions, and on odd vectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from quarry.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, row string"


def by_fractions(vectors: list[list[float]]) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Covariance, deviations and centred values of the whole numbers, without rounding until the end."""
    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors]
    n, width = len(x), len(x[0])
    mean = [Fraction(sum(r[i] for r in x), n) for i in range(width)]
    y = [[r[i] - mean[i] for i in range(width)] for r in x]
    cov = np.array([[float(sum(r[i] * r[j] for r in y) / n) for j in range(width)] for i in range(width)])
    return cov, [int(sum((n * v) ** 2 for v in r)) for r in y], np.array([[float(v) for v in r] for r in y])


@pytest.mark.parametrize("far", [1.0, 2.0 ** 14])
def test_components_match_exact_fractions(spark, far):
    pick = np.random.default_rng(7)
    made = (pick.normal(size=(300, 5)) * [5, 1, 3, .5, 2] @ pick.normal(size=(5, 5))).astype("float32")
    made[0] *= far  # one vector far off, whose squares need more than 64 bits
    cov, deviations, centred = by_fractions(made.tolist())
    bad = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0], [3e38] * 5]
    rows = [(i, v, "x") for i, v in enumerate(made.tolist())] + [(1000 + i, v, None) for i, v in enumerate(bad)]
    got = whiten(spark.createDataFrame(rows, SCHEMA), components=8).collect()
    values, directions = np.linalg.eigh(cov)
    assert len(got) == 300 * 5 and {r.n for r in got} == {300}
    for r in got:
        i, e = r.row.vec_id, values[5 - r.component]
        assert int(r.deviation) == deviations[i] and r.explained == pytest.approx(e / np.trace(cov), rel=1e-6, abs=1e-12)
        if far == 1.0:
            assert abs(r.whitened) == pytest.approx(abs(centred[i] @ directions[:, 5 - r.component]) / math.sqrt(e), abs=1e-7)
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < (1e-9 if far == 1.0 else 1e-4)


def test_tables_without_variance_give_nothing(spark):
    rows = [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (2, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert whiten(docs).count() == whiten(docs.limit(0)).count() == whiten(docs.where("embedding is null")).count() == 0
    line = [(i, [float(i), 2.0 * i], None) for i in range(10)]
    assert {r.component for r in whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_whole_table(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    got = whitened_embeddings(spark, folder).collect()
    cov, deviations, _ = by_fractions([r.embedding for r in rows])
    values = np.linalg.eigvalsh(cov)[::-1]
    expected = {r.vec_id: d for r, d in zip(rows, deviations)}
    assert len(got) == 8 * len(rows) and all(r.deviation == expected[r.vec_id] for r in got)
    assert all(r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) for r in got)
    white = np.zeros((len(rows), 8))
    at = {r.vec_id: i for i, r in enumerate(rows)}
    for r in got:
        white[at[r.vec_id], r.component - 1] = r.whitened
    assert np.abs(np.cov(white.T, bias=True) - np.eye(8)).max() < 1e-9
