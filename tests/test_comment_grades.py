"""Cut points against a search over all of them; laws of scores and grades."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest

from quarry.functions.grading import quadratic_kappa, tune_cut_points
from quarry.plans import comment_grades


def _plain_kappa(grades, truth):
    apart = np.mean((grades - truth) ** 2)
    return 1 - apart / np.mean((grades[:, None] - truth[None, :]) ** 2)


def test_kappa_from_rows():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 4, 200), rng.integers(0, 4, 200)
    table = np.zeros((4, 4))
    np.add.at(table, (a, b), 1)
    assert quadratic_kappa(table) == pytest.approx(_plain_kappa(a, b))
    assert quadratic_kappa(np.diag([5, 0])) == 1.0


def test_cut_points_match_full_search():
    rng = np.random.default_rng(5)
    truth = rng.integers(0, 3, 300)
    bins = np.clip(truth * 3 + rng.integers(0, 5, 300), 0, 9)
    counts = np.zeros((10, 3))
    np.add.at(counts, (bins, truth), 1)
    cuts, kappa = tune_cut_points(counts, [1, 2])
    every = [_plain_kappa((bins[:, None] >= np.array(c)).sum(1), truth) for c in combinations_with_replacement(range(11), 2)]
    assert kappa == pytest.approx(max(every))
    assert kappa == pytest.approx(_plain_kappa((bins[:, None] >= np.array(cuts)).sum(1), truth))


def test_grades_keep_their_laws(spark, sf01, tmp_path):
    got = comment_grades.comment_severity_grades_job(spark, sf01, str(tmp_path)).toPandas()
    saved = spark.read.parquet(str(tmp_path / "cut_points")).first()
    assert got["comment_id"].is_unique and got["score"].notna().all()
    in_order = got.sort_values("score")["grade"]
    assert in_order.is_monotonic_increasing
    known = got[got["severity"].notna()]
    truth = known["severity"].to_numpy(dtype=int)
    assert saved.kappa == pytest.approx(_plain_kappa(known["grade"].to_numpy(dtype=int), truth))
    fixed = (known["score"].to_numpy()[:, None] >= np.arange(0.5, 6)).sum(1)
    assert saved.kappa >= _plain_kappa(fixed, truth) - 1e-12


def test_comments_without_labels(spark):
    rows = pd.DataFrame({"comment_id": ["a", "b"], "comment_text": ["some words", ""]})
    df = spark.createDataFrame(rows).selectExpr("*", *[f"cast(null as int) as {c}" for c in comment_grades.COMMENT_LABELS])
    assert [r.score for r in comment_grades.cross_fitted_scores(df).collect()] == [None, None]
