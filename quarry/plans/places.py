"""Check-in jobs: cleaning, user-grouped folds, dense grid cells, their runs, regions and neighbours.

Input is ``checkins`` (one visit of a user at a coordinate and time).  Grid
work happens on 0.1-degree cells, whose number is bounded by the globe
(1800 x 3600) however many check-ins arrive; the check-ins themselves are
only ever aggregated, never paired.
"""

from __future__ import annotations

import math
import os
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.dedupe import latest_per_key
from quarry.operators.ranking import ranked_ids
from quarry.session import cut_lineage, output_dir
from quarry.sources.sinks import write_parquet, write_quarantine
from quarry.sources.tables import read_table

CELL_DEGREES = 0.1
DENSE_MIN = 16
EARTH_KM = 6371.0
TILE_CELLS = 100
FOLDS = 5


def checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "checkins")


# --------------------------------------------------------------------------- cleaning

def split_checkins(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean check-ins (one per id) and the removed rows with a ``reason``."""
    columns = raw.columns
    copies = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    distinct = copies.drop("_copies")
    repeated = copies.filter(F.col("_copies") > 1).select(
        *columns, F.explode(F.array_repeat(F.lit("repeated row"), F.col("_copies").cast("int") - 1)).alias("reason"))
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    unusable = distinct.filter(~usable).withColumn("reason", F.lit("missing or out-of-range coordinates"))
    valid = distinct.filter(usable)
    kept = latest_per_key(valid, ["checkin_id"], ["checked_at", "user_id", "latitude", "longitude"])
    superseded = valid.join(kept, columns, "left_anti").withColumn("reason", F.lit("earlier version of the id"))
    removed = repeated.unionByName(unusable).unionByName(superseded)
    return kept.select(*columns), removed


def clean_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_checkins(checkins(spark, tables_dir))[0]


def checkins_clean_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes the clean table and the quarantine of removed rows; returns the clean table."""
    kept, removed = split_checkins(checkins(spark, tables_dir))
    write_quarantine(removed, os.path.join(out_dir, "quarantine"))
    return write_parquet(kept, os.path.join(out_dir, "checkins_clean"))


def checkins_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable row per check-in id, removed rows quarantined with a reason."""
    return checkins_clean_job(spark, tables_dir, output_dir(spark, "checkins_clean"))


# --------------------------------------------------------------------------- folds

def checkin_group_folds(spark: SparkSession, tables_dir: str, folds: int = FOLDS) -> DataFrame:
    """Every row of a user in one fold; users dealt round-robin from the largest down.

    With users ordered by descending row count, dealing them to folds in
    turn keeps fold k's i-th user at least as large as fold k+1's, so the
    spread between folds telescopes to at most the largest user's count.
    Positions come from ``ranked_ids`` (no global window).
    """
    rows = checkins(spark, tables_dir)
    sizes = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    key = F.concat(F.lpad(F.hex(F.xxhash64("user_id")), 16, "0"), F.lit(":"),
                   F.lpad(F.col("user_id").cast("string"), 20, "0"))
    ranked = ranked_ids(sizes.withColumn("_key", key), "_n", "_key", out="_pos")
    user_folds = ranked.select("user_id", F.pmod(F.col("_pos") - 1, F.lit(folds)).cast("int").alias("fold"))
    return rows.join(user_folds, "user_id").select("checkin_id", "user_id", "fold")


# --------------------------------------------------------------------------- dense cells

def dense_cells(clean: DataFrame, min_count: int = DENSE_MIN) -> DataFrame:
    """Cells with at least ``min_count`` clean check-ins, their counts and mean coordinates."""
    cells = clean.groupBy(F.floor(F.col("latitude") / CELL_DEGREES).cast("int").alias("lat_cell"),
                          F.floor(F.col("longitude") / CELL_DEGREES).cast("int").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("checkins"), F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    return cells.filter(F.col("checkins") >= min_count)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


BLOCK_CELLS = 10


def _outside_bound_km(lat: Column, lon: Column, lat_lo: Column, lat_hi: Column, lon_lo: Column,
                      lon_hi: Column, full_lon: Column) -> Column:
    """Lower bound of the distance from (lat, lon) to any point outside a lat/lon box.

    North and south the bound is the latitude gap.  A point beyond a
    longitude edge is reached only across that edge's half meridian; its
    distance is asin(cos(lat) sin(gap)) while the gap is under 90 degrees
    and the distance to the nearer pole beyond that.
    """
    north = F.when(lat_hi >= 90.0, F.lit(float("inf"))).otherwise(F.radians(lat_hi - lat) * EARTH_KM)
    south = F.when(lat_lo <= -90.0, F.lit(float("inf"))).otherwise(F.radians(lat - lat_lo) * EARTH_KM)
    pole = F.radians(90.0 - F.abs(lat)) * EARTH_KM

    def edge(gap: Column) -> Column:
        return F.when(gap < 90.0, EARTH_KM * F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(F.radians(gap))))
                      ).otherwise(pole)

    east_west = F.when(full_lon, F.lit(float("inf"))).otherwise(F.least(edge(lon - lon_lo), edge(lon_hi - lon)))
    return F.least(north, south, east_west)


def nearest_dense_cells(cells: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest other dense cells of every dense cell, exactly, by growing search boxes.

    Cells are grouped in 1-degree blocks.  In round r a cell looks at the
    blocks within r of its own (longitude wrapping at the date line) and is
    finished once it has ``k`` candidates and the k-th distance is no more
    than the distance to anything outside the box; unfinished cells double
    r.  Once the box spans the globe every cell is finished.  Each round is
    a join of the unfinished cells' block lists with the cell table.
    """
    cells = cells.select("lat_cell", "lon_cell", "lat", "lon",
                         F.floor(F.col("lat_cell") / BLOCK_CELLS).cast("int").alias("blat"),
                         F.floor(F.col("lon_cell") / BLOCK_CELLS).cast("int").alias("blon"))
    cells = cut_lineage(cells)
    n_lon_blocks = int(360 / (CELL_DEGREES * BLOCK_CELLS))
    n_lat_blocks = int(180 / (CELL_DEGREES * BLOCK_CELLS))
    others = cells.select(F.col("lat_cell").alias("near_lat_cell"), F.col("lon_cell").alias("near_lon_cell"),
                          F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"),
                          F.col("blat").alias("_blat"),
                          # A cell at longitude 180 lies in the block that begins at -180.
                          (F.pmod(F.col("blon") + n_lon_blocks // 2, F.lit(n_lon_blocks)) - n_lon_blocks // 2).alias("_blon"))
    pending = cells
    done: list[DataFrame] = []
    radius = 1
    while True:
        full = 2 * radius + 1 >= n_lon_blocks
        lon_offsets = F.sequence(F.lit(-radius), F.lit(radius)) if not full else F.sequence(F.lit(0), F.lit(n_lon_blocks - 1))
        boxes = pending.select(
            "*", F.explode(F.sequence(F.col("blat") - radius, F.col("blat") + radius)).alias("_blat"))
        boxes = boxes.filter(F.col("_blat").between(-n_lat_blocks // 2, n_lat_blocks // 2))
        boxes = boxes.select("*", F.explode(lon_offsets).alias("_off"))
        half = n_lon_blocks // 2
        boxes = boxes.withColumn("_blon", (F.pmod(F.col("blon") + F.col("_off") + half, F.lit(n_lon_blocks)) - half)
                                 if not full else F.col("_off") - half).drop("_off")
        cand = boxes.join(others, ["_blat", "_blon"]).filter(
            (F.col("near_lat_cell") != F.col("lat_cell")) | (F.col("near_lon_cell") != F.col("lon_cell")))
        cand = cand.withColumn("km", haversine_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon")))
        order = Window.partitionBy("lat_cell", "lon_cell").orderBy("km", "near_lat_cell", "near_lon_cell")
        top = cand.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        top = cut_lineage(top.select("lat_cell", "lon_cell", "lat", "lon", "blat", "blon", "rank",
                                     "near_lat_cell", "near_lon_cell", "km"))
        whole = full and 2 * radius + 1 >= 2 * n_lat_blocks
        if whole:
            done.append(top)
            break
        deg = CELL_DEGREES * BLOCK_CELLS
        bound = _outside_bound_km(F.col("lat"), F.col("lon"),
                                  (F.col("blat") - radius) * deg, (F.col("blat") + radius + 1) * deg,
                                  (F.col("blon") - radius) * deg, (F.col("blon") + radius + 1) * deg, F.lit(full))
        status = top.groupBy("lat_cell", "lon_cell", "lat", "lon", "blat", "blon").agg(
            F.count(F.lit(1)).alias("_found"), F.max("km").alias("_kth"))
        finished = status.filter((F.col("_found") >= k) & (F.col("_kth") <= bound)).select("lat_cell", "lon_cell")
        done.append(top.join(finished, ["lat_cell", "lon_cell"], "left_semi"))
        pending = cut_lineage(pending.join(finished, ["lat_cell", "lon_cell"], "left_anti"))
        if pending.isEmpty():
            break
        radius *= 2
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select(F.col("lat_cell").cast("int"), F.col("lon_cell").cast("int"), F.col("rank").cast("int"),
                      F.col("near_lat_cell").cast("int"), F.col("near_lon_cell").cast("int"), "km")


def checkin_nearest_hotspots(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """For each dense cell, the 20 nearest other dense cells by great-circle distance."""
    return nearest_dense_cells(dense_cells(clean_checkins(spark, tables_dir)), k)


def checkin_cell_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-length encoding of each 10-degree tile's dense-cell mask (column-major, one-based).

    Consecutive pixel numbers share ``pixel - row_number``; a tile holds at
    most 10,000 pixels, so the window per tile is bounded.
    """
    cells = dense_cells(clean_checkins(spark, tables_dir))
    pixels = cells.select(
        F.floor(F.col("lat_cell") / TILE_CELLS).cast("int").alias("tile_lat"),
        F.floor(F.col("lon_cell") / TILE_CELLS).cast("int").alias("tile_lon"),
        (F.pmod("lon_cell", F.lit(TILE_CELLS)) * TILE_CELLS + F.pmod("lat_cell", F.lit(TILE_CELLS)) + 1)
        .cast("int").alias("pixel"))
    order = Window.partitionBy("tile_lat", "tile_lon").orderBy("pixel")
    runs = pixels.withColumn("_run", F.col("pixel") - F.row_number().over(order)).groupBy(
        "tile_lat", "tile_lon", "_run").agg(F.min("pixel").alias("start"), F.count(F.lit(1)).alias("length"))
    return runs.select("tile_lat", "tile_lon", F.col("start").cast("int"), F.col("length").cast("int"))


NEIGHBOURS = [(dl, dc) for dl in (-1, 0, 1) for dc in (-1, 0, 1) if (dl, dc) != (0, 0)]


def _tile_parts(tile: pd.DataFrame) -> pd.DataFrame:
    """Flood fill inside one tile: each cell with the smallest cell that it reaches there."""
    todo, found = set(zip(tile["lat_cell"].tolist(), tile["lon_cell"].tolist())), []
    for start in sorted(todo):
        if start not in todo:
            continue
        todo.remove(start)
        stack = [start]
        while stack:
            lat, lon = stack.pop()
            found.append((lat, lon, *start))
            near = [cell for a, b in NEIGHBOURS if (cell := (lat + a, lon + b)) in todo]
            todo.difference_update(near)
            stack += near
    return pd.DataFrame(found, columns=["lat_cell", "lon_cell", "part_lat", "part_lon"])


def _joined_parts(links: DataFrame) -> DataFrame:
    """Smallest ``part`` that each part of ``links`` (``part``, ``other``, both ways) reaches, as ``label``.

    Min-label propagation with pointer jumping (each part also takes its label's
    label), repeated until no label changes; lineage is cut every round.
    """
    labels = cut_lineage(links.select("part", F.col("part").alias("label")).distinct())
    while True:
        best = links.join(labels.select(F.col("part").alias("other"), F.col("label").alias("_near")).hint("merge"), "other") \
            .groupBy("part").agg(F.min("_near").alias("_near"))
        step = labels.join(best.hint("merge"), "part").select("part", "label", F.least("label", "_near").alias("_new"))
        hops = labels.select(F.col("part").alias("_new"), F.col("label").alias("_hop")).hint("merge")
        moved = cut_lineage(step.join(hops, "_new").select("part", "label", F.least("_new", "_hop").alias("_next")))
        labels = moved.select("part", F.col("_next").alias("label"))
        if moved.filter("_next <> label").isEmpty():
            return labels


def cell_regions(cells: DataFrame) -> DataFrame:
    """Region label (smallest member cell) of every dense cell under 8-connectivity.

    Each tile is filled in one task.  Only the parts that touch across a tile
    border are then joined by Spark, so the number of rounds depends on the tiles
    that a region crosses, not on its cells.  Joins are by shuffle: sizes guessed
    before a run would send the cells to every machine.
    """
    tile = [F.floor(F.col(c) / TILE_CELLS).cast("int") for c in ("lat_cell", "lon_cell")]
    parts = cut_lineage(cells.select("lat_cell", "lon_cell").groupBy(*[t.alias(n) for t, n in zip(tile, ("_r", "_c"))])
                        .applyInPandas(_tile_parts, "lat_cell int, lon_cell int, part_lat int, part_lon int")
                        .select("lat_cell", "lon_cell", F.struct(F.col("part_lat").alias("lat_cell"),
                                                                 F.col("part_lon").alias("lon_cell")).alias("part")))
    offsets = F.array(*[F.struct(F.lit(a).alias("dl"), F.lit(b).alias("dc")) for a, b in NEIGHBOURS])
    across = parts.select("part", *[t.alias(n) for t, n in zip(tile, ("_r", "_c"))], "lat_cell", "lon_cell",
                          F.explode(offsets).alias("o")).select(
        "part", "_r", "_c", (F.col("lat_cell") + F.col("o.dl")).alias("lat_cell"),
        (F.col("lon_cell") + F.col("o.dc")).alias("lon_cell")).filter((tile[0] != F.col("_r")) | (tile[1] != F.col("_c")))
    others = parts.select("lat_cell", "lon_cell", F.col("part").alias("other")).hint("merge")
    links = cut_lineage(across.join(others, ["lat_cell", "lon_cell"]).select("part", "other").distinct())
    return parts.join(_joined_parts(links).hint("merge"), "part", "left").select(
        "lat_cell", "lon_cell", F.coalesce("label", "part").alias("label"))


def checkin_cell_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected regions (8-connectivity) of at least two dense cells with size and bounding box."""
    cells = cut_lineage(dense_cells(clean_checkins(spark, tables_dir)))
    labels = cell_regions(cells)
    joined = labels.join(cells.hint("merge"), ["lat_cell", "lon_cell"])
    regions = joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("checkins").alias("checkins"),
        F.min("lat_cell").alias("min_lat_cell"), F.max("lat_cell").alias("max_lat_cell"),
        F.min("lon_cell").alias("min_lon_cell"), F.max("lon_cell").alias("max_lon_cell"))
    return regions.filter(F.col("cells") >= 2).select(
        F.concat_ws(":", F.col("label.lat_cell").cast("string"), F.col("label.lon_cell").cast("string")).alias("region_id"),
        "cells", F.col("checkins").cast("long"), F.col("min_lat_cell").cast("int"), F.col("max_lat_cell").cast("int"),
        F.col("min_lon_cell").cast("int"), F.col("max_lon_cell").cast("int"))


# --------------------------------------------------------------------------- mean-shift hot spots

BANDWIDTH = 0.2
FINE_STEPS = 20
SHIFT_TOLERANCE = 1e-6


def _neighbour_cells(lat: str, lon: str, size: float) -> Column:
    """The 3 x 3 block of ``size``-degree cells around a point, as an array of (r, c) structs."""
    r, c = F.floor(F.col(lat) / size), F.floor(F.col(lon) / size)
    return F.array(*[F.struct((r + dr).alias("r"), (c + dc).alias("c")) for dr in (-1, 0, 1) for dc in (-1, 0, 1)])


def mean_shift_modes(points: DataFrame, bandwidth: float = BANDWIDTH) -> DataFrame:
    """Flat-kernel mean shift on (latitude, longitude) with seeds at occupied bandwidth bins.

    Check-ins are first summed into fine cells (bandwidth / 20) with a count
    and a coordinate sum, so every iteration works on a table bounded by
    the globe rather than by the number of check-ins.  Each seed moves to
    the weighted mean of the fine cells whose centre lies within the
    bandwidth, found through the 3 x 3 bandwidth cells around it, until no
    seed moves more than the tolerance.  A mode is dropped if a stronger mode
    (more check-ins in its window) that stays lies within a bandwidth of it.
    Joins are by shuffle, since a broadcast would pass the cells through the
    driver at every iteration.
    """
    fine = bandwidth / FINE_STEPS
    cells = points.groupBy(F.floor(F.col("latitude") / fine).alias("_fr"), F.floor(F.col("longitude") / fine).alias("_fc")).agg(
        F.count(F.lit(1)).alias("w"), F.avg("latitude").alias("plat"), F.avg("longitude").alias("plon"))
    cells = cut_lineage(cells.select("w", "plat", "plon", F.floor(F.col("plat") / bandwidth).alias("r"),
                                     F.floor(F.col("plon") / bandwidth).alias("c")))
    seeds = cells.groupBy("r", "c").agg(F.sum("w").alias("_w")).select(
        F.concat_ws(":", "r", "c").alias("seed"), ((F.col("r") + 0.5) * bandwidth).alias("lat"),
        ((F.col("c") + 0.5) * bandwidth).alias("lon"))
    seeds = cut_lineage(seeds)

    def step(current: DataFrame) -> DataFrame:
        near = current.select("seed", "lat", "lon", F.inline(_neighbour_cells("lat", "lon", bandwidth)))
        joined = near.join(cells.hint("merge"), ["r", "c"]).filter(
            F.pow(F.col("plat") - F.col("lat"), 2) + F.pow(F.col("plon") - F.col("lon"), 2) <= bandwidth ** 2)
        moved = joined.groupBy("seed").agg(
            (F.sum(F.col("w") * F.col("plat")) / F.sum("w")).alias("nlat"),
            (F.sum(F.col("w") * F.col("plon")) / F.sum("w")).alias("nlon"), F.sum("w").alias("checkins"))
        return current.join(moved.hint("merge"), "seed", "left").select(
            "seed", F.coalesce("nlat", "lat").alias("lat"), F.coalesce("nlon", "lon").alias("lon"),
            F.coalesce("checkins", F.lit(0)).alias("checkins"),
            F.greatest(F.abs(F.coalesce("nlat", "lat") - F.col("lat")),
                       F.abs(F.coalesce("nlon", "lon") - F.col("lon"))).alias("_shift"))

    current = seeds
    while True:
        current = cut_lineage(step(current.select("seed", "lat", "lon")))
        if current.filter(F.col("_shift") > SHIFT_TOLERANCE).isEmpty():
            break
    modes = current.filter(F.col("checkins") > 0).select("seed", "lat", "lon", "checkins")
    return strongest_apart(modes, bandwidth)


def strongest_apart(modes: DataFrame, bandwidth: float) -> DataFrame:
    """The modes that stay when each, from the strongest down, drops all weaker ones within ``bandwidth``.

    Modes without a stronger one nearby stay in any case.  They drop their
    neighbours, which frees the modes that only those would have dropped.
    """
    strength = F.struct(F.col("checkins"), -F.col("lat"), -F.col("lon"), F.col("seed"))
    open_modes, kept = cut_lineage(modes.withColumn("_s", strength)), []

    def near(left: DataFrame, right: DataFrame) -> DataFrame:
        """Pairs of a mode of ``left`` and a stronger one of ``right`` within the bandwidth."""
        others = right.select(F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), F.col("_s").alias("o_s"),
                              F.floor(F.col("lat") / bandwidth).alias("r"), F.floor(F.col("lon") / bandwidth).alias("c"))
        blocks = left.select("seed", "lat", "lon", "_s", F.inline(_neighbour_cells("lat", "lon", bandwidth)))
        return blocks.join(others.hint("merge"), ["r", "c"]).filter(
            (F.pow(F.col("o_lat") - F.col("lat"), 2) + F.pow(F.col("o_lon") - F.col("lon"), 2) <= bandwidth ** 2)
            & (F.col("o_s") > F.col("_s"))).select("seed").distinct().hint("merge")

    while not kept or not open_modes.isEmpty():
        stays = cut_lineage(open_modes.join(near(open_modes, open_modes), "seed", "left_anti"))
        kept.append(stays)
        rest = open_modes.join(stays.hint("merge"), "seed", "left_anti")
        open_modes = cut_lineage(rest.join(near(rest, stays), "seed", "left_anti"))
    return reduce(DataFrame.unionByName, kept).drop("_s")


def checkin_hotspots(spark: SparkSession, tables_dir: str, bandwidth: float = BANDWIDTH) -> DataFrame:
    """Density modes of clean check-ins by flat-kernel mean shift, with check-ins in each mode's window."""
    modes = mean_shift_modes(clean_checkins(spark, tables_dir), bandwidth)
    return modes.select(F.col("seed").alias("mode_id"), F.col("lat").alias("latitude"),
                        F.col("lon").alias("longitude"), F.col("checkins").cast("long"))
