"""Score curves, scales, encodings and paired tests against SQL, hand-written values and their laws."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.nearest import nearest_values
from quarry.plans import credit_scores, credit_scores_sql
from tests.conftest import assert_matches_sql

CASES = [
    (credit_scores.credit_score_curves, credit_scores_sql.CREDIT_SCORE_CURVES_SQL),
    (credit_scores.credit_scaled_features, credit_scores_sql.CREDIT_SCALED_FEATURES_SQL),
    (credit_scores.credit_cross_fitted_encoding, credit_scores_sql.CREDIT_CROSS_FITTED_ENCODING_SQL),
    (credit_scores.credit_score_rank_transfer, credit_scores_sql.CREDIT_SCORE_RANK_TRANSFER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, tables), sql, tables)


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_nearest_value_matches_a_full_search(spark, ranges):
    pick = random.Random(ranges)
    known = [(k, float(pick.randint(0, 300))) for k in "ab" for _ in range(60)] + [("a", None)]
    asked = [(i, pick.choice("abc"), pick.choice([None, float(pick.randint(-50, 350)), 1e9])) for i in range(300)]
    got = nearest_values(spark.createDataFrame(asked, "id int, k string, v double"),
                         spark.createDataFrame(known, "k string, v double"), "v", ["k"], ranges).collect()
    assert {(r.id, r.nearest) for r in got} == {
        (i, min((v for k2, v in known if k2 == k and v is not None), key=lambda v: (abs(v - x), v), default=None))
        for i, k, x in asked if x is not None} and len(got) == sum(x is not None for _, _, x in asked)


def test_nearest_value_of_infinite_and_missing_numbers(spark):
    inf, nan = float("inf"), float("nan")
    known = spark.createDataFrame([(v,) for v in (-inf, -inf, 1.0, 3.0, inf, nan)], "v double")
    asked = spark.createDataFrame([(v,) for v in (-inf, -9.0, 1.0, 2.0, 2.5, inf, nan)], "v double")
    for ranges in (1, 64):
        got = nearest_values(asked.withColumn("k", F.lit(1)), known.withColumn("k", F.lit(1)), "v", ["k"], ranges).collect()
        assert sorted((str(r.v), str(r.nearest)) for r in got) == sorted(
            [("-inf", "-inf"), ("-9.0", "1.0"), ("1.0", "1.0"), ("2.0", "1.0"), ("2.5", "3.0"), ("inf", "inf"), ("nan", "nan")])


def test_nearest_value_reads_each_range_once(spark):
    rows = spark.createDataFrame([("a", 1.0)], "k string, v double")
    plan = nearest_values(rows, rows, "v", ["k"])._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "_known" in line]
    assert windows and not any("unboundedfollowing" in line for line in windows)


def test_no_row_sees_its_own_target(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/applications.parquet")
    chosen = rows.where("target = 0").first().app_id
    flipped = rows.withColumn("target", F.when(F.col("app_id") == chosen, 1).otherwise(F.col("target")))
    encode = lambda df: credit_scores.cross_fitted_target(df, ["org_type", "gender"], "target", F.pmod("app_id", F.lit(5)))
    before, after = ({r.app_id: (r.org_type_te, r.gender_te) for r in encode(df).collect()} for df in (rows, flipped))
    assert before[chosen] == after[chosen] and before != after


def test_paired_accuracy_by_hand(spark, tmp_path):
    # Made-up scores: the first is right alone three times, the second once.
    rows = [(1, .1, .9, None)] * 3 + [(0, .1, .9, None)] + [(1, .2, .2, None)] * 6 + [(None, .1, .9, .5), (1, None, .1, .1)]
    apps = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "app_id long, target int, ext_score_1 double, ext_score_2 double, ext_score_3 double")
    apps.write.parquet(f"{tmp_path}/applications.parquet")
    got = {(r.score_a[-1], r.score_b[-1]): r for r in credit_scores.credit_score_accuracy_tests(spark, str(tmp_path)).collect()}
    first = got["1", "2"]
    assert (first.n, first.only_a, first.only_b, first["diff"]) == (10, 3, 1, .2)
    assert first.z == pytest.approx(2 / 3.6 ** .5) and first.upper - first["diff"] == pytest.approx(1.959964 * (.04 - .004) ** .5)
    assert (got["1", "3"].n, got["1", "3"]["diff"], got["1", "3"].p) == (0, None, None) and got["2", "3"].n == 1 and got["2", "3"].z is None
