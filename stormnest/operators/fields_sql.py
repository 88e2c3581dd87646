"""Reference SQL for the model-value table queries (DuckDB dialect, tables as views)."""

SELECT_VARIABLES = """
SELECT mesh_id, run, ts, variable, level, element_id, value, written_at
FROM grid_values
WHERE variable NOT IN ('vn', 'z_mc')
"""

RENUMBER_LEVELS = """
WITH attrs AS (SELECT DISTINCT product_kind, variable, dims FROM variable_attrs),
kinds AS (
  SELECT DISTINCT g.mesh_id, g.run, g.ts,
         CASE WHEN list_contains(a.dims, 'height') THEN 'full'
              WHEN list_contains(a.dims, 'height_2') THEN 'half'
              ELSE 'surface' END AS level_kind,
         g.level
  FROM grid_values g JOIN attrs a
    ON a.variable = g.variable
   AND a.product_kind = CASE WHEN g.mesh_id = 'natl-r03b08-parent' THEN 'driving_input' ELSE 'model_state' END
)
SELECT mesh_id, run, ts, level_kind, level,
       CAST(row_number() OVER (PARTITION BY mesh_id, run, ts, level_kind ORDER BY level) AS INTEGER) AS new_level
FROM kinds
"""

ATTACH_STATIC = """
WITH cur AS (
  SELECT mesh_id, run, ts, variable, level, element_id, arg_max_null(value, written_at) AS value
  FROM grid_values WHERE mesh_id = 'natl-r03b08-parent'
  GROUP BY mesh_id, run, ts, variable, level, element_id
),
static_ts AS (
  SELECT mesh_id, run, min(ts) AS static_ts FROM cur WHERE variable = 'z_ifc' GROUP BY mesh_id, run
),
static AS (
  SELECT c.mesh_id, c.run, c.variable, c.level, c.element_id, c.value
  FROM cur c JOIN static_ts s ON s.mesh_id = c.mesh_id AND s.run = c.run AND s.static_ts = c.ts
  WHERE c.variable = 'z_ifc'
),
times AS (SELECT DISTINCT mesh_id, run, ts FROM cur)
SELECT mesh_id, run, ts, variable, level, element_id, value FROM cur WHERE variable <> 'z_ifc'
UNION ALL
SELECT t.mesh_id, t.run, t.ts, s.variable, s.level, s.element_id, s.value
FROM times t JOIN static s ON s.mesh_id = t.mesh_id AND s.run = t.run
"""

ATTACH_MESH = """
WITH edge_vars AS (SELECT DISTINCT variable FROM variable_attrs WHERE list_contains(dims, 'ncells_2')),
cells AS (SELECT DISTINCT mesh_id, cell_id AS element_id, clon * 180 / pi() AS lon, clat * 180 / pi() AS lat
          FROM mesh_cells),
edges AS (SELECT DISTINCT mesh_id, edge_id AS element_id, elon * 180 / pi() AS lon, elat * 180 / pi() AS lat
          FROM mesh_edges),
located AS (
  SELECT g.*, CASE WHEN e.variable IS NOT NULL THEN 'edge' ELSE 'cell' END AS location
  FROM grid_values g LEFT JOIN edge_vars e ON e.variable = g.variable
)
SELECT v.mesh_id, v.run, v.ts, v.variable, v.level, v.element_id, v.value, v.location,
       coalesce(c.lon, e.lon) AS lon, coalesce(c.lat, e.lat) AS lat,
       (c.element_id IS NOT NULL OR e.element_id IS NOT NULL) AS matched
FROM located v
LEFT JOIN cells c ON v.location = 'cell' AND c.mesh_id = v.mesh_id AND c.element_id = v.element_id
LEFT JOIN edges e ON v.location = 'edge' AND e.mesh_id = v.mesh_id AND e.element_id = v.element_id
"""
