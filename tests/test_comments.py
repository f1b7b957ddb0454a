"""Comment jobs: reference SQL, cleaning laws and a hand-checked 2x2 table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import comments, comments_sql
from tests.conftest import assert_matches_sql

CASES = [
    ("comment_normalize", comments.comment_normalize, comments_sql.COMMENT_NORMALIZE_SQL),
    ("comment_text_statistics", comments.comment_text_statistics, comments_sql.COMMENT_TEXT_STATISTICS_SQL),
    ("comment_entities", comments.comment_entities, comments_sql.COMMENT_ENTITIES_SQL),
    ("comment_vocabulary", comments.comment_vocabulary, comments_sql.COMMENT_VOCABULARY_SQL),
    ("comment_tfidf", comments.comment_tfidf, comments_sql.COMMENT_TFIDF_SQL),
    ("comment_top_terms_by_label", comments.comment_top_terms_by_label, comments_sql.COMMENT_TOP_TERMS_BY_LABEL_SQL),
    ("comment_term_log_ratio", comments.comment_term_log_ratio, comments_sql.COMMENT_TERM_LOG_RATIO_SQL),
    ("comment_label_association", comments.comment_label_association, comments_sql.COMMENT_LABEL_ASSOCIATION_SQL),
    ("comment_reposts", comments.comment_reposts, comments_sql.COMMENT_REPOSTS_SQL),
    ("comment_sequences", comments.comment_sequences, comments_sql.COMMENT_SEQUENCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_tfidf_rows_have_unit_norm(spark, sf001):
    norms = comments.comment_tfidf(spark, sf001).groupBy("comment_id").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("s")).toPandas()
    assert np.allclose(norms.s, 1.0)


def test_vocabulary_ids_are_a_permutation(spark, sf01):
    vocab = comments.comment_vocabulary(spark, sf01).toPandas().sort_values("id")
    assert list(vocab.id) == list(range(1, len(vocab) + 1))
    ordered = vocab.sort_values(["count", "term"], ascending=[False, True], key=None)
    assert list(ordered.term) == list(vocab.term)


def test_phi_of_known_table(spark, tmp_path):
    # Made-up labels reproducing the 2x2 table [[239, 515], [203, 718]] for toxic x insult.
    cells = [(1, 1, 239), (1, 0, 515), (0, 1, 203), (0, 0, 718)]
    rows = []
    for a, b, n in cells:
        rows += [(f"{a}{b}-{i}", "text", a, 0, 0, 0, b, 0) for i in range(n)]
    df = spark.createDataFrame(rows, "comment_id string, comment_text string, toxic int, severe_toxic int, "
                                     "obscene int, threat int, insult int, identity_hate int")
    df.write.parquet(f"{tmp_path}/comments.parquet")
    out = comments.comment_label_association(spark, str(tmp_path)).filter(
        (F.col("label_a") == "insult") & (F.col("label_b") == "toxic")).first()
    assert out.n11 == 239 and abs(out.phi - 0.109002) < 1e-6
    n = 1675.0
    r1, c1 = 754.0, 442.0
    d = abs(239 - r1 * c1 / n) - 0.5
    expected = d * d * sum(n / (r * c) for r in (r1, n - r1) for c in (c1, n - c1))
    assert abs(out.chi2 - expected) < 1e-9
