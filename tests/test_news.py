"""News-pair jobs: reference SQL, a literal inference case and the classifier's held-out law."""

from __future__ import annotations

import json
import os

import pytest

from quarry.plans import news, news_sql
from tests.conftest import assert_matches_sql

CASES = [
    ("news_pair_similarity", news.news_pair_similarity, news_sql.NEWS_PAIR_SIMILARITY_SQL),
    ("news_pair_label_inference", news.news_pair_label_inference, news_sql.NEWS_PAIR_LABEL_INFERENCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_inference_literal_case(spark, tmp_path):
    # Made-up pairs: 1-2 agreed, 2-3 disagreed, 3-4 agreed, 1-2 also unrelated (conflict), 5-6 unrelated.
    rows = [(1, 1, 2, "a", "b", "agreed"), (2, 2, 3, "b", "c", "disagreed"), (3, 3, 4, "c", "d", "agreed"),
            (4, 2, 1, "b", "a", "unrelated"), (5, 5, 6, "e", "f", "unrelated"), (6, 7, 8, "g", "h", None)]
    spark.createDataFrame(rows, "pair_id long, tid1 long, tid2 long, title1 string, title2 string, label string") \
        .write.parquet(f"{tmp_path}/news_pairs.parquet")
    out = news.news_pair_label_inference_job(spark, str(tmp_path), f"{tmp_path}/out")
    got = {(r.tid1, r.tid2): (r.label, r.source) for r in out.collect()}
    assert got[(1, 2)] == ("agreed", "given") and got[(2, 1)] == ("agreed", "given")
    assert got[(1, 3)] == ("disagreed", "inferred") and got[(3, 1)] == ("disagreed", "inferred")
    assert got[(2, 4)] == ("disagreed", "inferred")
    assert (1, 4) not in got and (1, 1) not in got and (5, 7) not in got
    assert json.load(open(f"{tmp_path}/out/report.json"))["conflicting_ordered_pairs"] == 2


def test_classifier_beats_majority(spark, sf01, tmp_path):
    out = news.news_pair_classifier_job(spark, sf01, str(tmp_path)).toPandas()
    assert out.pair_id.is_unique
    total = out.p_agreed + out.p_disagreed + out.p_unrelated
    assert ((total - 1).abs() < 1e-9).all()
    report = json.load(open(f"{tmp_path}/holdout.json"))
    assert report["accuracy"] > report["majority_accuracy"]
    assert report["unrelated_recall"] >= 0.7
