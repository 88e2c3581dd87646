"""Reference SQL for the vorticity and the swirl of 10 m wind (DuckDB dialect, tables as views)."""

from stormnest.operators.track_sql import CLEAN_TRACK, TRACK_PAIRS_CTE, TRACK_QUALITY

VORTICITY = """
SELECT c.ts, c.ix, c.iy, c.lon, c.lat,
       CASE WHEN e.u10 + e.v10 + w.u10 + w.v10 + n.u10 + n.v10 + s.u10 + s.v10 IS NOT NULL THEN
       (e.v10 - w.v10) / ((e.lon - w.lon) * pi() / 180 * 6371000 * cos(radians(c.lat)))
     - (n.u10 - s.u10) / ((n.lat - s.lat) * pi() / 180 * 6371000) END AS vorticity
FROM wind_frames c
LEFT JOIN wind_frames e ON e.ts = c.ts AND e.ix = c.ix + 1 AND e.iy = c.iy
LEFT JOIN wind_frames w ON w.ts = c.ts AND w.ix = c.ix - 1 AND w.iy = c.iy
LEFT JOIN wind_frames n ON n.ts = c.ts AND n.ix = c.ix AND n.iy = c.iy + 1
LEFT JOIN wind_frames s ON s.ts = c.ts AND s.ix = c.ix AND s.iy = c.iy - 1
"""

WIND_PROFILE = f"""
WITH {TRACK_PAIRS_CTE},
centres AS (
  SELECT track_id, ts, arg_min(lon, point_id) AS clon, arg_min(lat, point_id) AS clat
  FROM fixes WHERE track_id IN (SELECT candidate_track_id FROM ranked WHERE rank = 1)
  GROUP BY track_id, ts
),
points AS (
  SELECT c.track_id, w.ts, w.u10, w.v10, w.lat - clat AS dy,
         (w.lon - clon - 360 * ceil((w.lon - clon - 180) / 360)) * cos(radians(clat)) AS dx,
         6371 * sqrt((cos(radians(w.lat)) * cos(radians(w.lon)) - cos(radians(clat)) * cos(radians(clon))) ^ 2
                     + (cos(radians(w.lat)) * sin(radians(w.lon)) - cos(radians(clat)) * sin(radians(clon))) ^ 2
                     + (sin(radians(w.lat)) - sin(radians(clat))) ^ 2) AS distance
  FROM wind_frames w JOIN centres c ON c.ts = w.ts
  WHERE w.u10 IS NOT NULL AND w.v10 IS NOT NULL AND NOT isnan(w.u10) AND NOT isnan(w.v10)
)
SELECT track_id, ts, CAST(floor(distance / 25) AS INTEGER) AS ring, 25.0::DOUBLE * (floor(distance / 25) + 1) AS outer_km,
       count(*) AS points, avg((v10 * dx - u10 * dy) / sqrt(dx ^ 2 + dy ^ 2)) AS mean_wind
FROM points WHERE distance < 300 AND (dx <> 0 OR dy <> 0)
GROUP BY ALL
"""

REFERENCE_RUN_CHECK = f"""
WITH quality AS ({TRACK_QUALITY}),
rings AS ({WIND_PROFILE}),
cleaned AS ({CLEAN_TRACK}),
valid AS (SELECT track_id, ts, pressure_hpa AS p FROM cleaned WHERE pressure_hpa IS NOT NULL AND NOT isnan(pressure_hpa)),
peaks AS (SELECT DISTINCT ON (track_id) track_id, ts, p FROM valid ORDER BY track_id, p, ts),
life AS (
  SELECT k.track_id, k.ts AS peak_ts,
         coalesce(max(v.p) FILTER (WHERE v.ts < k.ts) - k.p, 0) AS deepening,
         coalesce(max(v.p) FILTER (WHERE v.ts > k.ts) - k.p, 0) AS filling
  FROM peaks k JOIN valid v ON v.track_id = k.track_id GROUP BY k.track_id, k.ts, k.p
),
walls AS (SELECT DISTINCT ON (track_id) * FROM rings ORDER BY track_id, mean_wind DESC, ts, ring),
eyes AS (
  SELECT w.track_id, w.outer_km, count(r.ring) > 0 AS has_eye
  FROM walls w LEFT JOIN rings r ON r.track_id = w.track_id AND r.ts = w.ts AND r.ring < w.ring AND r.mean_wind < w.mean_wind
  GROUP BY w.track_id, w.outer_km
)
SELECT q.observed_track_id, q.candidate_track_id, q.mean_km, q.max_dp_hpa, q.passes AS track_ok,
       (epoch_us(m.peak_ts) - epoch_us(o.peak_ts)) / 3.6e9 AS lag_hours,
       o.deepening AS observed_deepening, o.filling AS observed_filling,
       m.deepening AS model_deepening, m.filling AS model_filling, e.outer_km AS eyewall_km, e.has_eye
FROM quality q
LEFT JOIN life o ON o.track_id = q.observed_track_id
LEFT JOIN life m ON m.track_id = q.candidate_track_id
LEFT JOIN eyes e ON e.track_id = q.candidate_track_id
"""
