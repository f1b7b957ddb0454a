"""Check-in jobs: reference SQL, brute-force regions and the fold laws."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from quarry.plans import places, places_sql
from tests.conftest import assert_matches_sql, duckdb_frame

CASES = [
    ("checkins_clean", places.clean_checkins, places_sql.CHECKINS_CLEAN_SQL),
    ("checkin_nearest_hotspots", places.checkin_nearest_hotspots, places_sql.CHECKIN_NEAREST_HOTSPOTS_SQL),
    ("checkin_cell_runs", places.checkin_cell_runs, places_sql.CHECKIN_CELL_RUNS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, tables), sql, tables, tol=1e-9)


def _regions_brute_force(cells: pd.DataFrame) -> set:
    todo = {(int(a), int(b)): int(n) for a, b, n in zip(cells.lat_cell, cells.lon_cell, cells.checkins)}
    out = set()
    while todo:
        start = min(todo)
        stack, members = [start], {start}
        while stack:
            a, b = stack.pop()
            for da in (-1, 0, 1):
                for db in (-1, 0, 1):
                    nb = (a + da, b + db)
                    if nb in todo and nb not in members:
                        members.add(nb)
                        stack.append(nb)
        if len(members) >= 2:
            lats, lons = [m[0] for m in members], [m[1] for m in members]
            out.add((f"{start[0]}:{start[1]}", len(members), sum(todo[m] for m in members),
                     min(lats), max(lats), min(lons), max(lons)))
        for m in members:
            todo.pop(m)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_flood_fill(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cells = duckdb_frame(f"WITH {places_sql.DENSE_CTE} SELECT * FROM dense", tables)
    got = {tuple(r) for r in places.checkin_cell_components(spark, tables).collect()}
    assert got == _regions_brute_force(cells)


def test_regions_reach_across_many_tiles(spark, monkeypatch):
    # A winding way over dozens of tiles of four cells, and a second region that starts at a smaller cell.
    monkeypatch.setattr(places, "TILE_CELLS", 4)
    winding = [(r, c) for r in range(0, 24, 3) for c in range(-20, 20)]
    winding += [(r + d, 19 if r % 6 == 0 else -20) for r in range(0, 21, 3) for d in (1, 2)]
    cells = spark.createDataFrame([*winding, (-9, 3), (-8, 4), (-7, 4)], "lat_cell int, lon_cell int")
    labels = {(r.lat_cell, r.lon_cell): tuple(r.label) for r in places.cell_regions(cells).collect()}
    assert labels == {c: (0, -20) for c in winding} | {c: (-9, 3) for c in [(-9, 3), (-8, 4), (-7, 4)]}
    # Inside one tile the length of a region costs no further rounds.
    monkeypatch.undo()
    rounds, cut = [], places.cut_lineage
    monkeypatch.setattr(places, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    one_tile = spark.createDataFrame([(r, c + 20) for r, c in winding], "lat_cell int, lon_cell int")
    assert {tuple(r.label) for r in places.cell_regions(one_tile).collect()} == {(0, 0)} and len(rounds) <= 4


def test_group_folds_laws(spark, sf01):
    folds = places.checkin_group_folds(spark, sf01).toPandas()
    raw = duckdb_frame("SELECT count(*) AS n FROM checkins", sf01)
    assert len(folds) == raw.n[0]
    assert (folds.groupby("user_id").fold.nunique() == 1).all()
    sizes = folds.groupby("fold").size().reindex(range(5), fill_value=0)
    assert sizes.max() - sizes.min() <= folds.groupby("user_id").size().max()
    again = places.checkin_group_folds(spark, sf01).toPandas()
    pd.testing.assert_frame_equal(folds.sort_values(["checkin_id", "fold"]).reset_index(drop=True),
                                  again.sort_values(["checkin_id", "fold"]).reset_index(drop=True))


def test_mean_shift_finds_two_made_up_clusters(spark):
    # Made-up check-ins: two tight clusters far apart and one stray point.
    rows = [(i, 1, 10.0 + (i % 7) * 0.001, 20.0 + (i % 5) * 0.001) for i in range(60)]
    rows += [(100 + i, 2, -30.0 + (i % 3) * 0.002, 150.0 - (i % 4) * 0.002) for i in range(40)]
    rows += [(500, 3, 60.0, -100.0)]
    df = spark.createDataFrame(rows, "checkin_id long, user_id long, latitude double, longitude double")
    modes = places.mean_shift_modes(df, 0.2).toPandas().sort_values("checkins", ascending=False)
    assert list(modes.checkins) == [60, 40, 1]
    assert abs(modes.lat.iloc[0] - 10.003) < 1e-3 and abs(modes.lon.iloc[0] - 20.002) < 1e-3
    assert abs(modes.lat.iloc[1] - (-29.998)) < 1e-3


def test_cells_at_the_date_line_are_neighbours(spark):
    cells = spark.createDataFrame([(100, 1800, 20, 10.05, 180.0), (100, -1800, 20, 10.05, -179.95), (101, 1799, 20, 10.15, 179.95),
                                   (-300, 5, 20, -29.95, 0.55)], "lat_cell int, lon_cell int, checkins long, lat double, lon double")
    nearest = {}
    for r in places.nearest_dense_cells(cells, k=3).collect():
        nearest.setdefault((r.lat_cell, r.lon_cell), []).append((r["rank"], r.near_lat_cell, r.near_lon_cell))
    assert {k: len(v) for k, v in nearest.items()} == {(100, 1800): 3, (100, -1800): 3, (101, 1799): 3, (-300, 5): 3}
    assert sorted(nearest[100, 1800])[0] == (1, 100, -1800) and sorted(nearest[100, -1800])[0] == (1, 100, 1800)


def test_dropped_modes_lie_near_a_kept_one(spark):
    # A chain of made-up modes, each beaten by the next: dropping one must free those that only it beats.
    chain = [(f"s{i}", 10.0 + 0.15 * i, 20.0, 100 + i) for i in range(7)] + [("far", -40.0, 3.0, 1)]
    kept = places.strongest_apart(spark.createDataFrame(chain, "seed string, lat double, lon double, checkins long"), 0.2)
    assert {r.seed for r in kept.collect()} == {"s6", "s4", "s2", "s0", "far"}


def test_mean_shift_sends_no_table_through_the_driver(spark, monkeypatch):
    plans, cut = [], places.cut_lineage
    monkeypatch.setattr(places, "cut_lineage", lambda df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    points = [(i, 10.0 + i % 7 * 0.05, 20.0 + i % 5 * 0.05) for i in range(60)]
    places.mean_shift_modes(spark.createDataFrame(points, "id long, latitude double, longitude double"), 0.2)
    assert plans and not any("Broadcast" in plan for plan in plans)
