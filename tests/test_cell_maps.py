"""Overlap of masks and ways between cells, against SQL and a plain shortest-path search."""

from __future__ import annotations

import heapq
import math
import os

import pytest

from quarry.plans import cell_maps, places_sql
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlap_matches_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(cell_maps.checkin_mask_overlap(spark, tables), places_sql.CHECKIN_MASK_OVERLAP_SQL, tables)


def test_two_empty_masks_agree(spark):
    cells = spark.createDataFrame([(1, False, False), (2, True, False), (3, True, True)], "tile int, a boolean, b boolean")
    got = {r.tile: (r.iou, r.dice) for r in cell_maps.mask_overlap(cells, ["tile"], "a", "b").collect()}
    assert got == {1: (1.0, 1.0), 2: (0.0, 0.0), 3: (1.0, 1.0)}


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _plain_search(cells, hub):
    km, queue = {}, [(0.0, hub)]
    while queue:
        d, at = heapq.heappop(queue)
        if at in km:
            continue
        km[at] = d
        for a in (-1, 0, 1):
            for b in (-1, 0, 1):
                to = (at[0] + a, at[1] + b)
                if to in cells and to not in km:
                    heapq.heappush(queue, (d + _km(cells[at], cells[to]), to))
    return km


def test_routes_across_tiles(spark):
    # A winding way that leaves a tile and comes back, a second region and a cell on its own.
    winding = [(98, c) for c in range(95, 106)] + [(r, 105) for r in range(99, 103)] + [(102, c) for c in range(94, 105)]
    rows = [(a, b, 16 + (a * 7 + b * 3) % 11, a / 10 + 0.03, b / 10 + 0.06) for a, b in winding]
    rows += [(-1, -1, 20, -0.05, -0.05), (0, 0, 20, 0.05, 0.05), (500, 500, 16, 50.05, 50.05)]
    table = spark.createDataFrame(rows, "lat_cell int, lon_cell int, checkins long, lat double, lon double")
    got = {(r.lat_cell, r.lon_cell): ((r.hub_lat_cell, r.hub_lon_cell), r.km) for r in cell_maps.region_routes(table).collect()}
    cells = {(r[0], r[1]): (r[3], r[4]) for r in rows}
    assert set(got) == set(cells)
    hubs = {hub for hub, _ in got.values()}
    busiest = min((-r[2], r[0], r[1]) for r in rows[:len(winding)])[1:]
    assert hubs == {busiest, (-1, -1), (500, 500)}
    for hub in hubs:
        for cell, km in _plain_search(cells, hub).items():
            assert got[cell][0] == hub and got[cell][1] == pytest.approx(km, abs=1e-9)


def test_cells_are_joined_by_shuffle(spark):
    # The map can hold millions of cells: none of its joins may send it whole to every machine.
    cells = spark.createDataFrame([(0, 0, 0.05, 0.05), (0, 1, 0.05, 0.15)], "lat_cell int, lon_cell int, lat double, lon double")
    plan = cell_maps.neighbour_steps(cells)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_routes_of_the_table(spark, sf01):
    rows = cell_maps.checkin_cell_routes(spark, sf01).collect()
    assert rows and all(math.isfinite(r.km) for r in rows)
    assert all((r.km == 0) == ((r.lat_cell, r.lon_cell) == (r.hub_lat_cell, r.hub_lon_cell)) for r in rows)
