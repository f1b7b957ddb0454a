"""Reference SQL (DuckDB dialect) stating what the deterministic series queries return."""

# Current value per (series, hour): latest arrival, then the larger value (null loses).
CURRENT_CTE = """
cur AS (
  SELECT series_id, ts, metric, value, arrived_at, deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY arrived_at DESC, value DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY series_id, ts) AS deliveries
    FROM metric_points) WHERE rn = 1
)"""

METRIC_POINTS_CURRENT_SQL = f"""WITH {CURRENT_CTE}
SELECT series_id, ts, metric, value, arrived_at, deliveries, arrived_at > ts + INTERVAL 2 HOUR AS late FROM cur"""

# Complete hourly grid with linear interpolation between known values.
FILLED_CTE = CURRENT_CTE + """,
spine AS (
  SELECT series_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM cur GROUP BY 1
), grid AS (
  SELECT s.series_id, s.ts, c.value, CAST(epoch(s.ts) / 3600 AS BIGINT) AS pos
  FROM spine s LEFT JOIN cur c USING (series_id, ts)
), around AS (
  SELECT *,
    last_value(value IGNORE NULLS) OVER back AS pv,
    last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER back AS pp,
    first_value(value IGNORE NULLS) OVER ahead AS nv,
    first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER ahead AS np
  FROM grid
  WINDOW back AS (PARTITION BY series_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         ahead AS (PARTITION BY series_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
  SELECT series_id, ts, pos,
    CASE WHEN value IS NOT NULL THEN value
         WHEN pp IS NOT NULL AND np IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp) END AS value,
    value IS NULL AND pp IS NOT NULL AND np IS NOT NULL AS filled
  FROM around
)"""

METRIC_HOURLY_FILLED_SQL = f"WITH {FILLED_CTE} SELECT series_id, ts, value, filled FROM filled"

METRIC_DAILY_RESAMPLE_SQL = f"""WITH {CURRENT_CTE},
d AS (SELECT series_id, CAST(ts AS DATE) AS day, count(value) AS n, avg(value) AS mean, sum(value) AS s
      FROM cur GROUP BY 1, 2),
sp AS (SELECT series_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
       FROM d GROUP BY 1)
SELECT series_id, day, coalesce(n, 0) AS n, mean, coalesce(s, 0.0) AS sum FROM sp LEFT JOIN d USING (series_id, day)"""

METRIC_WEIGHTED_AVERAGES_SQL = f"""WITH {FILLED_CTE}
SELECT series_id, ts,
  0.1 * lag(value, 3) OVER w + 0.2 * lag(value, 2) OVER w + 0.3 * lag(value, 1) OVER w + 0.4 * value AS wma,
  ((value + lag(value, 1) OVER w + lag(value, 2) OVER w + lag(value, 3) OVER w) / 4
   + (lag(value, 1) OVER w + lag(value, 2) OVER w + lag(value, 3) OVER w + lag(value, 4) OVER w) / 4) / 2 AS ma2x4,
  ((value + lag(value, 1) OVER w + lag(value, 2) OVER w) / 3
   + (lag(value, 1) OVER w + lag(value, 2) OVER w + lag(value, 3) OVER w) / 3
   + (lag(value, 2) OVER w + lag(value, 3) OVER w + lag(value, 4) OVER w) / 3) / 3 AS ma3x3
FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY pos)"""

METRIC_DECOMPOSE_SQL = f"""WITH {FILLED_CTE},
ok AS (SELECT series_id FROM filled GROUP BY 1 HAVING count(*) = count(value)),
t AS (
  SELECT f.series_id, ts, value, pos % 24 AS phase,
    CASE WHEN count(*) OVER full_w = 25 THEN
      sum(value) OVER inner_w / 24 + (lag(value, 12) OVER w + lead(value, 12) OVER w) / 48 END AS trend
  FROM filled f JOIN ok USING (series_id)
  WINDOW w AS (PARTITION BY f.series_id ORDER BY pos),
         inner_w AS (PARTITION BY f.series_id ORDER BY pos ROWS BETWEEN 11 PRECEDING AND 11 FOLLOWING),
         full_w AS (PARTITION BY f.series_id ORDER BY pos ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
), pm AS (SELECT series_id, phase, avg(value - trend) AS m FROM t GROUP BY 1, 2),
s AS (SELECT series_id, phase, m - avg(m) OVER (PARTITION BY series_id) AS season FROM pm)
SELECT series_id, ts, value, trend, season, value - trend - season AS remainder
FROM t LEFT JOIN s USING (series_id, phase)"""

METRIC_BAND_ANOMALIES_SQL = f"""WITH {FILLED_CTE},
b AS (
  SELECT series_id, ts, value,
    avg(value) OVER w AS c, stddev_samp(value) OVER w AS sd, count(value) OVER w AS k
  FROM filled WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY series_id, pos % 24 ORDER BY pos RANGE BETWEEN 168 PRECEDING AND 24 PRECEDING)
), f AS (
  SELECT series_id, ts, value, c - 1.96 * sd AS lower, c + 1.96 * sd AS upper FROM b WHERE k >= 4
)
SELECT series_id, ts, value, lower, upper,
  CAST(CASE WHEN value > upper THEN 1 ELSE -1 END AS INTEGER) AS anomaly,
  CASE WHEN value = 0 THEN NULL WHEN value > upper THEN (value - upper) / value
       ELSE (lower - value) / value END AS importance
FROM f WHERE value > upper OR value < lower"""

METRIC_EXPANDING_SPLITS_SQL = f"""WITH {FILLED_CTE},
r AS (SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY pos) - 1 AS i,
             count(*) OVER (PARTITION BY series_id) AS n FROM filled),
x AS (SELECT r.*, f.fold, n // 4 AS b FROM r, (SELECT unnest([1, 2, 3]) AS fold) f)
SELECT series_id, CAST(fold AS INTEGER) AS fold, ts,
  CASE WHEN i < fold * b THEN 'train' ELSE 'test' END AS role
FROM x WHERE i < (fold + 1) * b"""
