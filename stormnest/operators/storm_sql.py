"""Reference SQL (DuckDB) for the jobs that follow the simulated storm."""

FOLLOW_STORM = r"""
WITH cur AS (
  SELECT mesh_id, run, ts, variable, level, element_id, arg_max_null(value, written_at) AS value
  FROM grid_values WHERE run IN ('exp110', 'exp111') AND variable IN ('pres', 'u', 'v') GROUP BY ALL
),
fills AS (
  SELECT DISTINCT variable, coalesce(fill_value, missing_value) AS fill FROM variable_attrs WHERE product_kind = 'model_state'
),
sound AS (
  SELECT regexp_extract(mesh_id, '^(.+)-seg(\d+)-dom(\d+)$', 1) AS case_id,
         CAST(regexp_extract(mesh_id, '^(.+)-seg(\d+)-dom(\d+)$', 2) AS INT) AS segment,
         CAST(regexp_extract(mesh_id, '^(.+)-seg(\d+)-dom(\d+)$', 3) AS INT) AS domain,
         run, ts, variable, level, element_id AS cell_id, value, refin_c_ctrl, degrees(clon) AS lon, degrees(clat) AS lat,
         6371 * cos(clat) * cos(clon) AS x, 6371 * cos(clat) * sin(clon) AS y, 6371 * sin(clat) AS z
  FROM cur LEFT JOIN fills USING (variable) JOIN mesh_cells m USING (mesh_id)
  WHERE m.cell_id = element_id AND regexp_matches(mesh_id, '^(.+)-seg(\d+)-dom(\d+)$')
    AND isfinite(value) AND NOT coalesce(abs(value - fill) <= 1e-8 + 1e-5 * abs(fill), false) AND abs(value + 999) > 0.01
),
centres AS (
  SELECT * FROM sound WHERE variable = 'pres' AND case_id IN (SELECT case_id FROM storm_cases)
  QUALIFY row_number() OVER (PARTITION BY case_id, segment, run, ts ORDER BY domain DESC, level DESC, value, cell_id) = 1
),
winds AS (
  SELECT case_id, segment, run, ts, domain, level, u.x, u.y, u.z, sqrt(u.value * u.value + v.value * v.value) AS speed
  FROM (FROM sound WHERE variable = 'u') u JOIN (FROM sound WHERE variable = 'v') v
  USING (case_id, segment, run, ts, domain, level, cell_id)
  SEMI JOIN centres USING (case_id, segment, run, ts, domain, level)
  QUALIFY row_number() OVER (PARTITION BY case_id, segment, run, ts ORDER BY speed DESC, cell_id) = 1
),
fixes AS (
  SELECT DISTINCT case_id, ts, 6371 * cos(radians(lat)) * cos(radians(lon)) AS x,
         6371 * cos(radians(lat)) * sin(radians(lon)) AS y, 6371 * sin(radians(lat)) AS z
  FROM track_fixes JOIN storm_cases USING (track_id)
)
SELECT c.case_id, c.segment, c.run, c.ts, c.domain, CAST(c.level AS INT) AS level, c.lon, c.lat, c.value AS min_pres,
       CAST(c.refin_c_ctrl AS INT) AS boundary_row, w.speed AS max_wind,
       sqrt((c.x - w.x) ** 2 + (c.y - w.y) ** 2 + (c.z - w.z) ** 2) AS wind_km,
       (SELECT min(sqrt((c.x - f.x) ** 2 + (c.y - f.y) ** 2 + (c.z - f.z) ** 2)) FROM fixes f
        WHERE f.case_id = c.case_id AND f.ts = c.ts) AS drift_km
FROM centres c LEFT JOIN winds w USING (case_id, segment, run, ts)
"""
