"""Credit jobs: reference SQL, literal textbook cases and resampling checks."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import credit, credit_sql
from quarry.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql, duckdb_frame

CASES = [
    ("credit_features_build", credit.credit_features_build, credit_sql.CREDIT_FEATURES_BUILD_SQL),
    ("credit_status_first_last", credit.credit_status_first_last, credit_sql.CREDIT_STATUS_FIRST_LAST_SQL),
    ("credit_target_encoding", credit.credit_target_encoding, credit_sql.CREDIT_TARGET_ENCODING_SQL),
    ("credit_sigmoid_target_encoding", credit.credit_sigmoid_target_encoding,
     credit_sql.CREDIT_SIGMOID_TARGET_ENCODING_SQL),
    ("credit_frequency_encoding", credit.credit_frequency_encoding, credit_sql.CREDIT_FREQUENCY_ENCODING_SQL),
    ("credit_woe_encoding", credit.credit_woe_encoding, credit_sql.CREDIT_WOE_ENCODING_SQL),
    ("credit_leave_one_out_encoding", credit.credit_leave_one_out_encoding,
     credit_sql.CREDIT_LEAVE_ONE_OUT_ENCODING_SQL),
    ("credit_ordered_target_encoding", credit.credit_ordered_target_encoding,
     credit_sql.CREDIT_ORDERED_TARGET_ENCODING_SQL),
    ("credit_one_hot", credit.credit_one_hot, credit_sql.CREDIT_ONE_HOT_SQL),
    ("credit_category_drift", credit.credit_category_drift, credit_sql.CREDIT_CATEGORY_DRIFT_SQL),
    ("credit_stabilize_levels", credit.credit_stabilize_levels, credit_sql.CREDIT_STABILIZE_LEVELS_SQL),
    ("credit_rank_blend", credit.credit_rank_blend, credit_sql.CREDIT_RANK_BLEND_SQL),
    ("credit_blend_weights", credit.credit_blend_weights, credit_sql.CREDIT_BLEND_WEIGHTS_SQL),
    ("credit_class_weights", credit.credit_class_weights, credit_sql.CREDIT_CLASS_WEIGHTS_SQL),
    ("credit_quantile_trim", credit.credit_quantile_trim, credit_sql.CREDIT_QUANTILE_TRIM_SQL),
    ("credit_sigma_outliers", credit.credit_sigma_outliers, credit_sql.CREDIT_SIGMA_OUTLIERS_SQL),
    ("credit_feature_profile", credit.credit_feature_profile, credit_sql.CREDIT_FEATURE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, job, sql):
    assert_matches_sql(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def _apps_table(spark, tmp_path, rows: list[dict]) -> str:
    """Writes a small applications table (unset columns null) and returns its folder."""
    schema = SCHEMAS["applications"]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "applications.parquet"))
    return folder


def test_smoothed_target_encoding_literal_case(spark, tmp_path):
    levels = ["1", "2", "3", "1", "2", "3", "1", "1", "1"]
    targets = [0, 1, 0, 1, 0, 1, 0, 1, 0]
    rows = [dict(app_id=i, target=t, org_type=lv) for i, (lv, t) in enumerate(zip(levels, targets))]
    rows.append(dict(app_id=100, target=None, org_type="4"))
    folder = _apps_table(spark, tmp_path, rows)
    got = {r.app_id: r.org_type_te for r in credit.credit_target_encoding(spark, folder).collect()}
    assert got[0] == pytest.approx(0.429630, abs=1e-6)
    assert got[1] == pytest.approx(0.453704, abs=1e-6)
    assert got[2] == pytest.approx(0.453704, abs=1e-6)
    assert got[100] == pytest.approx(0.444444, abs=1e-6)
    freq = {r.app_id: r.org_type_freq for r in credit.credit_frequency_encoding(spark, folder).collect()}
    assert (freq[0], freq[1], freq[2], freq[100]) == (5, 2, 2, 1)


def test_mann_whitney_literal_case(spark, tmp_path):
    x = [22, 22, 15, 13, 19, 19, 18, 20, 21, 13, 13, 15]
    y = [17, 18, 18, 15, 12, 4, 14, 15, 10]
    rows = [dict(app_id=i, target=1, amt_income=float(v)) for i, v in enumerate(x)]
    rows += [dict(app_id=100 + i, target=0, amt_income=float(v)) for i, v in enumerate(y)]
    folder = _apps_table(spark, tmp_path, rows)
    res = {r.column: r for r in credit.credit_mann_whitney(spark, folder).collect()}
    assert res["amt_income"].u1 == 81 and res["amt_income"].u == 27
    assert res["amt_income"].n1 == 12 and res["amt_income"].n0 == 9
    assert 0.0 < res["amt_income"].p < 0.1
    assert res["amt_credit"].u is None


def test_chi_square_literal_case(spark):
    table = [[197, 111, 33], [382, 685, 331], [110, 342, 333]]
    cells = spark.createDataFrame([("k", str(i), str(j), table[i][j]) for i in range(3) for j in range(3)],
                                  "k string, r string, c string, o long")
    out = credit.contingency_chi_square(cells, ["k"], "r", "c", "o").first()
    assert out.chi2 == pytest.approx(293.6831, abs=1e-3)
    assert out.dof == 4
    assert out.cramers_v == pytest.approx(0.241201, abs=1e-6)


def test_pooled_z_literal_case(spark, tmp_path):
    rows = [dict(app_id=i, target=int(i < 10), education="A") for i in range(34)]
    rows += [dict(app_id=100 + i, target=int(i < 4), education="B") for i in range(16)]
    folder = _apps_table(spark, tmp_path, rows)
    res = {r.education: r for r in credit.default_rate_intervals(spark, folder).collect()}
    assert res["A"].z == pytest.approx(0.324102, abs=1e-6)
    assert res["B"].z == pytest.approx(-0.324102, abs=1e-6)
    assert res["A"].lower < res["A"].rate < res["A"].upper


def test_score_evaluation_matches_brute_force(spark, sf01):
    got = credit.score_evaluation(spark, sf01).first()
    exp = duckdb_frame(credit_sql.SCORE_EVALUATION_COUNTS_SQL, sf01).iloc[0]
    assert (got.n, got.tp, got.fp) == (exp["n"], exp["tp"], exp["fp"])
    assert got.best_threshold == pytest.approx(exp["best_threshold"])
    apps = pd.read_parquet(os.path.join(sf01, "applications.parquet"))
    apps = apps[apps.target.notna() & apps.ext_score_2.notna()]
    s, yv = 1 - apps.ext_score_2.to_numpy(), apps.target.to_numpy()
    pos, neg = s[yv == 1], s[yv == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert got.auc == pytest.approx(brute, abs=1e-12)


def test_assigned_folds_are_balanced_per_class(spark, sf01):
    rows = credit.credit_assign_folds(spark, sf01).collect()
    df = pd.DataFrame([r.asDict() for r in rows])
    sizes = df.groupby(["target", "fold"]).size().unstack(fill_value=0)
    assert ((sizes.max(axis=1) - sizes.min(axis=1)) <= 1).all()
    assert df.app_id.is_unique
    again = {r.app_id: r.fold for r in credit.credit_assign_folds(spark, sf01).collect()}
    assert again == dict(zip(df.app_id, df.fold))


def test_bootstrap_interval_close_to_numpy_resampling(spark, sf01):
    got = credit.credit_bootstrap_interval(spark, sf01).first()
    apps = pd.read_parquet(os.path.join(sf01, "applications.parquet"))
    apps = apps[apps.target.notna() & apps.amt_credit.notna()]
    a1, a0 = apps[apps.target == 1].amt_credit.to_numpy(), apps[apps.target == 0].amt_credit.to_numpy()
    assert got.estimate == pytest.approx(np.median(a1) - np.median(a0))
    rng = np.random.default_rng(0)
    d = [np.median(rng.choice(a1, len(a1))) - np.median(rng.choice(a0, len(a0))) for _ in range(10000)]
    lo, hi = np.percentile(d, [2.5, 97.5])
    width = hi - lo
    assert abs(got.lower - lo) <= 0.05 * width + 1e-9
    assert abs(got.upper - hi) <= 0.05 * width + 1e-9


def test_permutation_p_close_to_numpy(spark, sf01):
    got = credit.credit_permutation_test(spark, sf01).first()
    apps = pd.read_parquet(os.path.join(sf01, "applications.parquet"))
    apps = apps[apps.target.notna() & apps.ext_score_2.notna()]
    x, yv = apps.ext_score_2.to_numpy(), apps.target.to_numpy()
    gap = x[yv == 1].mean() - x[yv == 0].mean()
    assert got.gap == pytest.approx(gap)
    rng = np.random.default_rng(1)
    n1 = int((yv == 1).sum())
    hits = 0
    for _ in range(20000):
        perm = rng.permutation(x)
        hits += abs(perm[:n1].mean() - perm[n1:].mean()) >= abs(gap) - 1e-12
    assert abs(got.p_value - hits / 20000) <= 0.02


def test_relabelled_sums_shuffle_rows_once_and_keep_sizes(spark):
    # Made-up values of one: every draw of 30 rows sums to 30, whichever rows it takes.
    ones = spark.range(2000).select("id", F.lit(1.0).alias("x"))
    got = credit.relabelled_sums(ones, "id", "x", 30, 50, 3).toPandas()
    assert sorted(got.rep) == list(range(50)) and (got.s1 == 30).all()
    numbers = spark.range(45_000).select("id", F.col("id").cast("double").alias("x"))
    sums = credit.relabelled_sums(numbers, "id", "x", 40_000, 400, 3).toPandas().s1
    sd = 45_000 * np.sqrt(40_000 * 5_000 / 45_000 / 12)
    assert abs(sums.mean() - 40_000 * 22_499.5) < 4 * sd / 20 and 0.85 * sd < sums.std() < 1.15 * sd


def test_correlations_match_pandas_and_join_ranks_by_shuffle(spark, sf01):
    found = credit.credit_correlations(spark, sf01)
    # Ranks have as many rows as there are distinct values, too many to send to every machine.
    assert "SortMergeJoin" in found._jdf.queryExecution().sparkPlan().toString()
    apps = pd.read_parquet(os.path.join(sf01, "applications.parquet")).astype(
        {c: float for c in [*credit.PROFILE_COLUMNS, "target"]})
    rows = found.collect()
    assert len(rows) == 45
    for r in rows:
        both = apps[[r.col_a, r.col_b]].dropna()
        assert r.n == len(both)
        assert r.pearson == pytest.approx(both.corr().iloc[0, 1], abs=1e-9)
        assert r.spearman == pytest.approx(both.rank().corr().iloc[0, 1], abs=1e-9)


def test_ols_matches_numpy(spark, sf01):
    got = {r.term: r for r in credit.credit_ols_inference(spark, sf01).collect()}
    apps = pd.read_parquet(os.path.join(sf01, "applications.parquet")).dropna(
        subset=["amt_credit", "amt_income", "amt_annuity", "days_birth"])
    apps = apps[(apps.amt_credit > 0) & (apps.amt_income > 0) & (apps.amt_annuity > 0)]
    X = np.column_stack([np.ones(len(apps)), np.log(apps.amt_income), np.log(apps.amt_annuity),
                         apps.days_birth / -365.0])
    y = np.log(apps.amt_credit.to_numpy())
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ beta
    inv = np.linalg.inv(X.T @ X)
    cov = inv @ (X.T * e ** 2) @ X @ inv * len(y) / (len(y) - 4)
    for term, b, s in zip(["intercept", "ln_income", "ln_annuity", "age_years"], beta, np.sqrt(np.diag(cov))):
        assert got[term].coef == pytest.approx(b, rel=1e-6)
        assert got[term].se_hc1 == pytest.approx(s, rel=1e-6)
    assert 0 <= got["intercept"].bp_p <= 1


def test_libsvm_lines_round_trip(spark, sf01):
    lines = {r.app_id: r.line for r in credit.credit_export_libsvm(spark, sf01).collect()}
    feats = {r.app_id: r for r in credit.credit_features(spark, sf01).collect()}
    assert set(lines) == set(feats)
    for app_id, line in list(lines.items())[:200]:
        parts = line.split(" ")
        f = feats[app_id]
        assert int(parts[0]) == (f.target or 0)
        values = dict(p.split(":") for p in parts[1:])
        for i, col in enumerate(credit.FEATURE_COLUMNS):
            v = getattr(f, col)
            if v is None:
                assert values[str(i)] == "-1"
            elif v == 0:
                assert str(i) not in values
            else:
                assert float(values[str(i)]) == float(v)


def test_prune_columns_finds_planted_duplicate(spark, tmp_path):
    rows = [dict(app_id=i, target=i % 2, contract_type="Cash", gender="F" if i % 3 else "M",
                 education="F" if i % 3 else "M", amt_income=float(i)) for i in range(50)]
    folder = _apps_table(spark, tmp_path, rows)
    res = {r.column: r for r in credit.credit_prune_columns(spark, folder).collect()}
    assert res["education"].duplicate_of == "gender" and res["education"].drop
    assert res["contract_type"].constant and res["contract_type"].drop
    assert not res["amt_income"].drop
    assert res["gender"].duplicate_of is None
