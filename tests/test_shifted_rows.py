"""Shifted rows against a comparison of all pairs."""

from __future__ import annotations

import random

from quarry.operators import shifted_rows
from quarry.operators.shifted_rows import followers, order_shifted_rows

WIDTH, MAX_LAG = 8, 5


def _compare_all(rows):
    links = {}
    for a, first in rows.items():
        found = []
        for lag in range(1, MAX_LAG + 1):
            run = first[:WIDTH - lag]
            if any(v != run[0] for v in run):
                found += [(lag, b) for b, other in rows.items() if b != a and other[lag:] == run]
        links[a] = min(found, default=(None, None))
    out = {}
    for a in rows:
        at, steps = a, 0
        while links[at][1] is not None and steps <= len(rows):
            at, steps = links[at][1], steps + 1
        out[a] = (links[a][1], links[a][0], *((at, steps) if steps <= len(rows) else (None, None)))
    return out


def test_matches_comparison_of_all_pairs(spark):
    # Made-up windows over two series, with gaps, nulls, copies, a constant row and rows that repeat in circles.
    rng = random.Random(2)
    rows = {}
    for name, series in (("a", [rng.random() for _ in range(60)]), ("b", [rng.choice([None, 1.0, 2.0, 3.0]) for _ in range(40)])):
        for start in range(len(series) - WIDTH):
            if rng.random() < 0.7:
                rows[f"{name}{rng.randrange(10**6)}"] = series[start:start + WIDTH][::-1]
    rows |= {"copy": list(next(iter(rows.values()))), "flat": [1.0] * WIDTH, "flat2": [1.0] * WIDTH, "none": [None] * WIDTH,
             "x": [5.0, 6.0] * 4, "y": [6.0, 5.0] * 4}
    table = spark.createDataFrame(list(rows.items()), "id string, held array<double>")
    got = {r.id: tuple(r)[1:] for r in order_shifted_rows(table, "id", "held", MAX_LAG).collect()}
    want = _compare_all(rows)
    assert got == want
    assert want["x"][2] is None and max(v[3] or 0 for v in want.values()) > 10


def test_repeated_and_missing_ids(spark):
    window = lambda start: [float(v * v) for v in range(start, start - WIDTH, -1)]
    rows = [("d", window(10)), ("c", window(11)), ("c", window(11)), ("b", window(13)), (None, window(14)), ("a", None)]
    found = order_shifted_rows(spark.createDataFrame(rows, "id string, held array<double>"), "id", "held", MAX_LAG)
    # Copies of a row are joined with each other; a row without an id continues none.
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", None, None, "a", 0), ("b", None, None, "b", 0), *[("c", "b", 2, "b", 1)] * 4, *[("d", "c", 1, "b", 2)] * 2]
    empty = order_shifted_rows(spark.createDataFrame([], "id string, held array<double>"), "id", "held", MAX_LAG)
    assert empty.collect() == [] and empty.columns == ["id", "next_id", "lag", "last_id", "steps"]


def test_long_ids_stay_out_of_the_search(spark, monkeypatch):
    searched = []

    def watched(rows, row_id, *more):
        searched.append(dict(rows.dtypes)[row_id])
        return followers(rows, row_id, *more)

    monkeypatch.setattr(shifted_rows, "followers", watched)
    rows = [("z" * 64, [1.0, 2.0, 3.0]), ("y" * 64, [0.0, 1.0, 2.0])]
    found = order_shifted_rows(spark.createDataFrame(rows, "id string, held array<double>"), "id", "held", 1)
    assert {r.id[0]: r.next_id and r.next_id[0] for r in found.collect()} == {"z": "y", "y": None} and searched == ["bigint"]
