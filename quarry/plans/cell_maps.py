"""Jobs on the map of dense check-in cells: overlap of two periods and ways between cells.

Check-ins are counted per cell first, so everything after that works on the
grid, which the globe bounds.  Ways are searched tile by tile: a tile holds at most
10,000 cells, and only distances at its border go on to its neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.places import (CELL_DEGREES, DENSE_MIN, NEIGHBOURS, TILE_CELLS, cell_regions, clean_checkins,
                                 dense_cells, haversine_km)
from quarry.session import cut_lineage

SECOND_PERIOD = "2022-06-01 00:00:00"
CELL = ["lat_cell", "lon_cell"]


def _tile(cell: Column) -> Column:
    return F.floor(cell / TILE_CELLS).cast("int")


# --------------------------------------------------------------------------- overlap of masks

def mask_overlap(cells: DataFrame, keys: Sequence[str], first: str, second: str) -> DataFrame:
    """Per ``keys``, how well two masks of the same cells overlap.

    ``first`` and ``second`` are boolean columns that tell whether a cell belongs
    to each mask.  Two empty masks agree fully, so both measures are 1.
    """
    count = lambda held: F.count_if(held)
    found = cells.groupBy(*keys).agg(
        count(F.col(first)).alias("first_cells"), count(F.col(second)).alias("second_cells"),
        count(F.col(first) & F.col(second)).alias("shared_cells"))
    both = F.col("first_cells") + F.col("second_cells")
    share = lambda part, whole: F.when(whole == 0, 1.0).otherwise(part / F.nullif(whole, F.lit(0)))
    return found.withColumn("iou", share(F.col("shared_cells"), both - F.col("shared_cells"))) \
        .withColumn("dice", share(2 * F.col("shared_cells"), both))


def checkin_mask_overlap(spark: SparkSession, tables_dir: str, border: str = SECOND_PERIOD) -> DataFrame:
    """Overlap of the cells that are dense before ``border`` with those dense from then on, per 10-degree tile."""
    late = F.col("checked_at") >= F.lit(border).cast("timestamp_ntz")
    cells = clean_checkins(spark, tables_dir).where("checked_at is not null").groupBy(
        F.floor(F.col("latitude") / CELL_DEGREES).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") / CELL_DEGREES).cast("int").alias("lon_cell")).agg(
        (F.count_if(~late) >= DENSE_MIN).alias("first"), (F.count_if(late) >= DENSE_MIN).alias("second"))
    tiles = cells.select(_tile(F.col("lat_cell")).alias("tile_lat"), _tile(F.col("lon_cell")).alias("tile_lon"),
                         "first", "second")
    return mask_overlap(tiles, ["tile_lat", "tile_lon"], "first", "second")


# --------------------------------------------------------------------------- shortest ways

STATE = ("lat_cell int, lon_cell int, tile_lat int, tile_lon int, steps array<struct<lat_cell:int,lon_cell:int,km:double>>, "
         "km double, moved boolean")


def _search_tile(tile: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
    """Dijkstra's search inside one tile, from the cells that are offered a shorter distance."""
    place = {cell: i for i, cell in enumerate(zip(tile["lat_cell"], tile["lon_cell"]))}
    steps, km = tile["steps"].tolist(), tile["km"].tolist()
    moved = [False] * len(km)
    queue = [(d, place[cell]) for *cell, d in offers[[*CELL, "km"]].itertuples(index=False, name=None)
             for cell in [tuple(cell)] if cell in place]
    heapq.heapify(queue)
    while queue:
        d, i = heapq.heappop(queue)
        if d >= km[i]:
            continue
        km[i], moved[i] = d, True
        for step in steps[i]:
            j = place.get((step["lat_cell"], step["lon_cell"]))
            if j is not None and d + step["km"] < km[j]:
                heapq.heappush(queue, (d + step["km"], j))
    return tile.assign(km=km, moved=moved)


def neighbour_steps(cells: DataFrame) -> DataFrame:
    """``steps`` of every cell: its dense neighbours (at most eight) and the distance of their centres."""
    offsets = F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a, b in NEIGHBOURS])
    near = cells.select(*CELL, "lat", "lon", F.explode(offsets).alias("by")).select(
        F.struct(*CELL).alias("cell"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
        (F.col("lat_cell") + F.col("by.lat")).alias("lat_cell"), (F.col("lon_cell") + F.col("by.lon")).alias("lon_cell"))
    km = haversine_km(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon"))
    found = near.join(cells.hint("merge"), CELL).groupBy("cell").agg(F.collect_list(F.struct(*CELL, km.alias("km"))).alias("steps"))
    return cells.join(found.select("cell.*", "steps").hint("merge"), CELL, "left").select(
        *CELL, F.coalesce("steps", F.array().cast("array<struct<lat_cell:int,lon_cell:int,km:double>>")).alias("steps"))


def shortest_ways(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """``km`` from the nearest of ``sources`` to every dense cell, over neighbouring dense cells.

    ``cells`` has cell numbers and centres (``lat``, ``lon``), ``sources`` cell
    numbers.  Joins are by shuffle, since sizes guessed before a run would send the
    cells to every machine.  A cell that no source reaches has an infinite distance.  The number of rounds
    grows with the tiles on a way, not with its cells.
    """
    tile = [_tile(F.col("lat_cell")).alias("tile_lat"), _tile(F.col("lon_cell")).alias("tile_lon")]
    state = cut_lineage(neighbour_steps(cells).select(
        *CELL, *tile, "steps", F.lit(float("inf")).alias("km"), F.lit(False).alias("moved")))
    offers = sources.select(*CELL, *tile, F.lit(0.0).alias("km"))
    while True:
        state = cut_lineage(state.groupBy("tile_lat", "tile_lon").cogroup(offers.groupBy("tile_lat", "tile_lon"))
                            .applyInPandas(_search_tile, STATE))
        across = state.where("moved").select("tile_lat", "tile_lon", F.col("km").alias("so_far"), F.explode("steps").alias("to")) \
            .where((_tile(F.col("to.lat_cell")) != F.col("tile_lat")) | (_tile(F.col("to.lon_cell")) != F.col("tile_lon"))) \
            .groupBy("to.lat_cell", "to.lon_cell").agg(F.min(F.col("so_far") + F.col("to.km")).alias("offer"))
        offers = cut_lineage(across.join(state.select(*CELL, "km").hint("merge"), CELL).where("offer < km")
                             .select(*CELL, *tile, F.col("offer").alias("km")))
        if offers.isEmpty():
            return state.select(*CELL, "km")


def region_routes(cells: DataFrame) -> DataFrame:
    """Each dense cell with the busiest cell of its region, its hub, and the shortest way from there."""
    regions = cell_regions(cells).join(cells.hint("merge"), CELL)
    hubs = regions.groupBy("label").agg(F.min(F.struct(
        (-F.col("checkins")).alias("order"), *CELL)).alias("hub")).select("label", "hub.lat_cell", "hub.lon_cell")
    hubs = cut_lineage(hubs)
    named = regions.select(*CELL, "label").join(hubs.select(
        "label", F.col("lat_cell").alias("hub_lat_cell"), F.col("lon_cell").alias("hub_lon_cell")).hint("merge"), "label")
    return named.join(shortest_ways(cells, hubs).hint("merge"), CELL).select(*CELL, "hub_lat_cell", "hub_lon_cell", "km")


def checkin_cell_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest way over dense cells from the busiest cell of each region to all its others."""
    return region_routes(cut_lineage(dense_cells(clean_checkins(spark, tables_dir))))
