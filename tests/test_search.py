"""Vector search against SQL, and spelling corrections against all possible typing errors."""

from __future__ import annotations

import random
from string import ascii_lowercase

import pytest

from quarry.plans import vectors
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_search_matches_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_matches_sql(vectors.embedding_search(spark, folder), vectors.EMBEDDING_SEARCH_SQL, folder, tol=1e-9)


def test_search_leaves_unlike_vectors_out(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(50)] + [(90, None), (91, [1.0]), (92, [None, 1.0]), (93, [])]
    got = vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), {3: [3.0, 1.0], 91: [1.0]}, 9)
    assert sorted((r["rank"], r.vec_id, r.distance) for r in got.collect()) == [
        (n + 1, i, d) for n, (d, i) in enumerate(sorted(((i % 7 - 3.0) ** 2, i) for i in range(50) if i != 3)[:9])]


def by_all_errors(counts: dict[str, int], fewest: int) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        if n < fewest:
            cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
            near = {a + b[1:] for a, b in cut if b} | {a + b[1] + b[0] + b[2:] for a, b in cut if len(b) > 1}
            near |= {a + c + b[1:] for a, b in cut if b for c in ascii_lowercase} | {a + c + b for a, b in cut for c in ascii_lowercase}
            known = [(-counts[w], w) for w in near if counts.get(w, 0) >= fewest]
            if known:
                found[word] = (n, min(known)[1], -min(known)[0])
    return found
