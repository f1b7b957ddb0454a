"""Reference SQL (DuckDB dialect) for the check-in jobs, used by the tests."""

CLEAN_CTE = """
distinct_rows AS (SELECT DISTINCT checkin_id, user_id, latitude, longitude, checked_at FROM checkins),
valid AS (SELECT * FROM distinct_rows
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL
            AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
clean AS (SELECT checkin_id, user_id, latitude, longitude, checked_at FROM (
            SELECT *, row_number() OVER (PARTITION BY checkin_id
                                         ORDER BY checked_at DESC, user_id DESC, latitude DESC, longitude DESC) AS rn
            FROM valid) WHERE rn = 1)"""

DENSE_CTE = CLEAN_CTE + """,
dense AS (SELECT CAST(floor(latitude / 0.1) AS INTEGER) AS lat_cell, CAST(floor(longitude / 0.1) AS INTEGER) AS lon_cell,
                 count(*) AS checkins, avg(latitude) AS lat, avg(longitude) AS lon
          FROM clean GROUP BY 1, 2 HAVING count(*) > 15)"""

CHECKINS_CLEAN_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CHECKIN_NEAREST_HOTSPOTS_SQL = f"""WITH {DENSE_CTE},
pairs AS (
  SELECT a.lat_cell, a.lon_cell, b.lat_cell AS near_lat_cell, b.lon_cell AS near_lon_cell,
         2 * 6371.0 * asin(least(1, sqrt(power(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS km
  FROM dense a JOIN dense b ON (a.lat_cell, a.lon_cell) <> (b.lat_cell, b.lon_cell)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY km, near_lat_cell, near_lon_cell) AS rank
  FROM pairs
)
SELECT lat_cell, lon_cell, CAST(rank AS INTEGER) AS rank, near_lat_cell, near_lon_cell, km FROM ranked WHERE rank <= 20"""

CHECKIN_CELL_RUNS_SQL = f"""WITH {DENSE_CTE},
pixels AS (
  SELECT CAST(floor(lat_cell / 100) AS INTEGER) AS tile_lat, CAST(floor(lon_cell / 100) AS INTEGER) AS tile_lon,
         CAST(((lon_cell % 100 + 100) % 100) * 100 + ((lat_cell % 100 + 100) % 100) + 1 AS INTEGER) AS pixel
  FROM dense
), runs AS (
  SELECT *, pixel - row_number() OVER (PARTITION BY tile_lat, tile_lon ORDER BY pixel) AS run FROM pixels
)
SELECT tile_lat, tile_lon, CAST(min(pixel) AS INTEGER) AS start, CAST(count(*) AS INTEGER) AS length
FROM runs GROUP BY tile_lat, tile_lon, run"""


CHECKIN_MASK_OVERLAP_SQL = f"""WITH {CLEAN_CTE},
cells AS (
  SELECT CAST(floor(latitude / 0.1) AS INTEGER) AS lat_cell, CAST(floor(longitude / 0.1) AS INTEGER) AS lon_cell,
         count(*) FILTER (checked_at < TIMESTAMP '2022-06-01') > 15 AS a, count(*) FILTER (checked_at >= TIMESTAMP '2022-06-01') > 15 AS b
  FROM clean WHERE checked_at IS NOT NULL GROUP BY 1, 2
), tiles AS (
  SELECT CAST(floor(lat_cell / 100) AS INTEGER) AS tile_lat, CAST(floor(lon_cell / 100) AS INTEGER) AS tile_lon,
         count(*) FILTER (a) AS first_cells, count(*) FILTER (b) AS second_cells, count(*) FILTER (a AND b) AS shared_cells,
         count(*) FILTER (a OR b) AS any_cells
  FROM cells GROUP BY 1, 2
)
SELECT tile_lat, tile_lon, first_cells, second_cells, shared_cells,
       CASE WHEN any_cells = 0 THEN 1.0 ELSE shared_cells / any_cells END AS iou,
       CASE WHEN any_cells = 0 THEN 1.0 ELSE 2 * shared_cells / (first_cells + second_cells) END AS dice
FROM tiles"""
