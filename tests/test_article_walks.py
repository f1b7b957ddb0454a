"""Walks follow links in proportion to their weights."""

from __future__ import annotations

from collections import Counter

import pytest

from quarry.plans.article_walks import article_random_walks, random_walks, shared_receipts


def test_shares_follow_weights(spark):
    weights = {(1, 2): 70, (1, 3): 20, (1, 4): 9, (1, 5): 1, (2, 3): 5}
    rows = [(*pair, w) for (a, b), w in weights.items() for pair in ((a, b), (b, a))]
    links = spark.createDataFrame(rows, "a long, b long, weight long")
    walks = random_walks(links, walks=1000, length=9).collect()
    assert {(r.article_id, r.walk) for r in walks} == {(a, w) for a in range(1, 6) for w in range(1, 1001)}
    steps = Counter(pair for r in walks for pair in zip(r.path, r.path[1:]))
    total, left = Counter(), Counter()
    for a, b, w in rows:
        total[a] += w
    for (a, _), n in steps.items():
        left[a] += n
    assert all(len(r.path) == 9 and r.path[0] == r.article_id for r in walks)
    assert set(steps) <= {(a, b) for a, b, _ in rows}
    for a, b, w in rows:
        assert steps[a, b] / left[a] == pytest.approx(w / total[a], abs=0.03)
    again = random_walks(links.repartition(3), walks=1000, length=9).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, walks))


def test_shared_receipts_ignore_repeated_lines(spark):
    lines = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 8), (2, 7), (3, 9)], "txn_id long, article_id long")
    assert sorted(map(tuple, shared_receipts(lines).collect())) == [(7, 8, 2), (8, 7, 2)]


def test_no_walk_is_lost(spark, sf001):
    walks = article_random_walks(spark, sf001)
    row = walks.selectExpr("count(*) n", "count(distinct article_id) a", "min(size(path)) s", "max(size(path)) t").first()
    assert row.n == 100 * row.a > 0 and row.s == row.t == 16
