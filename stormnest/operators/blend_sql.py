"""Reference SQL for the warm-start queries (DuckDB dialect, tables as views).

Nearest-cell searches here compare every target cell with every source
cell, so they also check the bucketed spatial joins of the operators.
"""

from stormnest.operators.track_sql import CASES_CTE

NEST_CELLS_CTE = r"""
nest AS (
  SELECT DISTINCT mesh_id, cell_id, refin_c_ctrl,
         regexp_extract(mesh_id, '^(.+)-seg(\d+)-dom(\d+)$', 1) AS case_id,
         CAST(regexp_extract(mesh_id, '^(.+)-seg(\d+)-dom(\d+)$', 2) AS INTEGER) AS segment,
         CAST(regexp_extract(mesh_id, '^(.+)-seg(\d+)-dom(\d+)$', 3) AS INTEGER) AS domain,
         6371 * cos(clat) * cos(clon) AS x, 6371 * cos(clat) * sin(clon) AS y, 6371 * sin(clat) AS z
  FROM mesh_cells
  WHERE regexp_matches(mesh_id, '^(.+)-seg(\d+)-dom(\d+)$')
),
ranked AS (
  SELECT d.case_id, d.segment, d.domain, d.cell_id, s.cell_id AS src_cell_id, s.refin_c_ctrl AS src_row,
         sqrt((d.x - s.x) * (d.x - s.x) + (d.y - s.y) * (d.y - s.y) + (d.z - s.z) * (d.z - s.z)) AS distance_km,
         row_number() OVER (PARTITION BY d.case_id, d.segment, d.domain, d.cell_id
                            ORDER BY sqrt((d.x - s.x) * (d.x - s.x) + (d.y - s.y) * (d.y - s.y)
                                          + (d.z - s.z) * (d.z - s.z)), s.cell_id) AS rn
  FROM nest d JOIN nest s
    ON s.case_id = d.case_id AND s.domain = d.domain AND s.segment = d.segment - 1
),
overlap AS (
  SELECT case_id, segment, domain, cell_id, src_cell_id, distance_km,
         distance_km <= 0.5 AND (src_row = 0 OR src_row > 8) AS inner
  FROM ranked WHERE rn = 1
)"""

MESH_OVERLAP = f"""
WITH {NEST_CELLS_CTE}
SELECT * FROM overlap
"""

BLEND_WEIGHTS = f"""
WITH {NEST_CELLS_CTE},
pts AS (
  SELECT o.case_id, o.segment, o.domain, o.cell_id, o.inner, n.x, n.y, n.z
  FROM overlap o JOIN nest n USING (case_id, segment, domain, cell_id)
),
to_outer AS (
  SELECT i.case_id, i.segment, i.domain, i.cell_id,
         min(sqrt((i.x - o.x) * (i.x - o.x) + (i.y - o.y) * (i.y - o.y) + (i.z - o.z) * (i.z - o.z))) AS d
  FROM pts i JOIN pts o
    ON o.case_id = i.case_id AND o.segment = i.segment AND o.domain = i.domain AND NOT o.inner
  WHERE i.inner
  GROUP BY i.case_id, i.segment, i.domain, i.cell_id
)
SELECT p.case_id, p.segment, p.domain, p.cell_id,
       CAST(CASE WHEN NOT p.inner THEN 1.0
                 WHEN t.d IS NULL OR 1 - t.d / 20 < 0.05 THEN 0.0
                 ELSE 1 - t.d / 20 END AS FLOAT) AS w
FROM pts p LEFT JOIN to_outer t USING (case_id, segment, domain, cell_id)
"""

SEED_WARM_START = f"""
WITH {CASES_CTE},
firsts AS (
  SELECT w.case_id, w.segment, w.start_ts, unnest(generate_series(1, w.nests)) AS domain
  FROM windows w JOIN cases c USING (case_id)
  WHERE w.segment = c.first_segment AND w.nests >= 1
),
cur AS (
  SELECT mesh_id, ts, variable, level, element_id, arg_max_null(value, written_at) AS value
  FROM grid_values WHERE run = 'exp110'
  GROUP BY mesh_id, ts, variable, level, element_id
)
SELECT f.case_id, f.segment, CAST(f.domain AS INTEGER) AS domain, c.ts, c.variable, c.level, c.element_id, c.value
FROM firsts f
JOIN cur c ON c.mesh_id = printf('%s-seg%02d-dom%d', f.case_id, f.segment, f.domain) AND c.ts = f.start_ts
"""

PROJECT_NORMAL = """
WITH attrs AS (
  SELECT DISTINCT product_kind, variable, coalesce(fill_value, missing_value) AS fill FROM variable_attrs
),
cur AS (
  SELECT mesh_id, run, ts, variable, level, element_id, arg_max_null(value, written_at) AS value
  FROM grid_values WHERE variable IN ('u', 'v')
  GROUP BY mesh_id, run, ts, variable, level, element_id
),
winds AS (
  SELECT c.mesh_id, c.run, c.ts, c.variable, c.level, c.element_id AS cell_id,
         CASE WHEN c.value IS NULL OR isnan(c.value) OR isinf(c.value)
                   OR (a.fill IS NOT NULL AND abs(c.value - a.fill) <= 1e-8 + 1e-5 * abs(a.fill))
              THEN NULL ELSE c.value END AS value
  FROM cur c LEFT JOIN attrs a
    ON a.variable = c.variable
   AND a.product_kind = CASE WHEN c.mesh_id = 'natl-r03b08-parent' THEN 'driving_input' ELSE 'model_state' END
),
edges AS (
  SELECT DISTINCT mesh_id, edge_id, zonal_normal_primal_edge AS ne, meridional_normal_primal_edge AS nn,
         adjacent_cell_1, adjacent_cell_2
  FROM mesh_edges
),
adj AS (
  SELECT mesh_id, edge_id, adjacent_cell_1 AS cell_id FROM edges
  UNION
  SELECT mesh_id, edge_id, adjacent_cell_2 FROM edges WHERE adjacent_cell_2 IS NOT NULL
),
means AS (
  SELECT w.mesh_id, w.run, w.ts, w.level, a.edge_id,
         avg(w.value) FILTER (WHERE w.variable = 'u') AS u,
         avg(w.value) FILTER (WHERE w.variable = 'v') AS v
  FROM winds w JOIN adj a ON a.mesh_id = w.mesh_id AND a.cell_id = w.cell_id
  GROUP BY w.mesh_id, w.run, w.ts, w.level, a.edge_id
)
SELECT m.mesh_id, m.run, m.ts, m.level, m.edge_id, m.u, m.v, m.u * e.ne + m.v * e.nn AS vn
FROM means m JOIN edges e ON e.mesh_id = m.mesh_id AND e.edge_id = m.edge_id
"""

REMAP_IDW = f"""
WITH {CASES_CTE},
{NEST_CELLS_CTE},
edge_vars AS (SELECT DISTINCT variable FROM variable_attrs WHERE list_contains(dims, 'ncells_2')),
fills AS (
  SELECT DISTINCT variable, coalesce(fill_value, missing_value) AS fill
  FROM variable_attrs WHERE product_kind = 'model_state'
),
cur AS (
  SELECT mesh_id, ts, variable, level, element_id, arg_max_null(value, written_at) AS value
  FROM grid_values WHERE run = 'exp111' AND variable NOT IN (SELECT variable FROM edge_vars)
  GROUP BY mesh_id, ts, variable, level, element_id
),
src_vals AS (
  SELECT w.case_id, w.segment, d.domain, c.variable, c.level, c.element_id AS src_cell_id, c.value,
         c.value IS NOT NULL AND NOT isnan(c.value) AND NOT isinf(c.value)
           AND NOT coalesce(abs(c.value - f.fill) <= 1e-8 + 1e-5 * abs(f.fill), false) AS valid
  FROM windows w
  JOIN (SELECT DISTINCT case_id, segment, domain FROM overlap) d
    ON d.case_id = w.case_id AND d.segment = w.segment
  JOIN cur c ON c.mesh_id = printf('%s-seg%02d-dom%d', w.case_id, w.segment - 1, d.domain) AND c.ts = w.start_ts
  LEFT JOIN fills f ON f.variable = c.variable
),
near AS (
  SELECT case_id, segment, domain, cell_id, src_cell_id, distance_km FROM ranked WHERE rn <= 4
),
slabs AS (SELECT DISTINCT case_id, segment, domain, variable, level FROM src_vals),
idw AS (
  SELECT n.case_id, n.segment, n.domain, v.variable, v.level, n.cell_id,
         avg(v.value) FILTER (WHERE v.valid AND n.distance_km = 0) AS v0,
         sum(v.value / n.distance_km) FILTER (WHERE v.valid AND n.distance_km > 0) AS vw,
         sum(1 / n.distance_km) FILTER (WHERE v.valid AND n.distance_km > 0) AS w
  FROM near n JOIN src_vals v
    ON v.case_id = n.case_id AND v.segment = n.segment AND v.domain = n.domain AND v.src_cell_id = n.src_cell_id
  GROUP BY n.case_id, n.segment, n.domain, v.variable, v.level, n.cell_id
),
targets AS (
  SELECT s.case_id, s.segment, s.domain, s.variable, s.level, c.cell_id
  FROM slabs s JOIN (SELECT DISTINCT case_id, segment, domain, cell_id FROM near) c
    ON c.case_id = s.case_id AND c.segment = s.segment AND c.domain = s.domain
)
SELECT t.case_id, t.segment, t.domain, t.variable, t.level, t.cell_id,
       coalesce(i.v0, i.vw / i.w) AS value
FROM targets t LEFT JOIN idw i
  ON i.case_id = t.case_id AND i.segment = t.segment AND i.domain = t.domain
 AND i.variable = t.variable AND i.level = t.level AND i.cell_id = t.cell_id
"""

REBUILD_NORMAL_WIND = """
WITH attrs AS (
  SELECT DISTINCT product_kind, variable, coalesce(fill_value, missing_value) AS fill FROM variable_attrs
),
cur AS (
  SELECT mesh_id, run, ts, variable, level, element_id, arg_max_null(value, written_at) AS value
  FROM grid_values WHERE variable IN ('u', 'v')
  GROUP BY mesh_id, run, ts, variable, level, element_id
),
winds AS (
  SELECT c.mesh_id, c.run, c.ts, c.variable, c.level, c.element_id AS cell_id,
         CASE WHEN c.value IS NULL OR isnan(c.value) OR isinf(c.value)
                   OR (a.fill IS NOT NULL AND abs(c.value - a.fill) <= 1e-8 + 1e-5 * abs(a.fill))
              THEN NULL ELSE c.value END AS value
  FROM cur c LEFT JOIN attrs a
    ON a.variable = c.variable
   AND a.product_kind = CASE WHEN c.mesh_id = 'natl-r03b08-parent' THEN 'driving_input' ELSE 'model_state' END
),
groups AS (SELECT DISTINCT mesh_id, run, ts, level FROM winds),
cellpts AS (
  SELECT DISTINCT mesh_id, cell_id, 6371 * cos(clat) * cos(clon) AS x, 6371 * cos(clat) * sin(clon) AS y,
         6371 * sin(clat) AS z
  FROM mesh_cells
),
edgepts AS (
  SELECT DISTINCT mesh_id, edge_id, zonal_normal_primal_edge AS ne, meridional_normal_primal_edge AS nn,
         6371 * cos(elat) * cos(elon) AS x, 6371 * cos(elat) * sin(elon) AS y, 6371 * sin(elat) AS z
  FROM mesh_edges
),
near AS (
  SELECT * FROM (
    SELECT e.mesh_id, e.edge_id, c.cell_id,
           sqrt((e.x - c.x) * (e.x - c.x) + (e.y - c.y) * (e.y - c.y) + (e.z - c.z) * (e.z - c.z)) AS d,
           row_number() OVER (PARTITION BY e.mesh_id, e.edge_id
                              ORDER BY sqrt((e.x - c.x) * (e.x - c.x) + (e.y - c.y) * (e.y - c.y)
                                            + (e.z - c.z) * (e.z - c.z)), c.cell_id) AS rn
    FROM edgepts e JOIN cellpts c ON c.mesh_id = e.mesh_id)
  WHERE rn <= 4
),
agg AS (
  SELECT g.mesh_id, g.run, g.ts, g.level, n.edge_id,
         avg(w.value) FILTER (WHERE w.variable = 'u' AND w.value IS NOT NULL AND n.d = 0) AS u0,
         sum(w.value / n.d) FILTER (WHERE w.variable = 'u' AND w.value IS NOT NULL AND n.d > 0) AS uw,
         sum(1 / n.d) FILTER (WHERE w.variable = 'u' AND w.value IS NOT NULL AND n.d > 0) AS us,
         avg(w.value) FILTER (WHERE w.variable = 'v' AND w.value IS NOT NULL AND n.d = 0) AS v0,
         sum(w.value / n.d) FILTER (WHERE w.variable = 'v' AND w.value IS NOT NULL AND n.d > 0) AS vw,
         sum(1 / n.d) FILTER (WHERE w.variable = 'v' AND w.value IS NOT NULL AND n.d > 0) AS vs
  FROM groups g
  JOIN near n ON n.mesh_id = g.mesh_id
  LEFT JOIN winds w ON w.mesh_id = g.mesh_id AND w.run = g.run AND w.ts = g.ts AND w.level = g.level
                   AND w.cell_id = n.cell_id
  GROUP BY g.mesh_id, g.run, g.ts, g.level, n.edge_id
),
edge_winds AS (
  SELECT mesh_id, run, ts, level, edge_id, coalesce(u0, uw / us) AS u, coalesce(v0, vw / vs) AS v FROM agg
)
SELECT w.mesh_id, w.run, w.ts, w.level, w.edge_id, w.u, w.v, w.u * e.ne + w.v * e.nn AS vn
FROM edge_winds w JOIN edgepts e ON e.mesh_id = w.mesh_id AND e.edge_id = w.edge_id
"""

SEGMENT_OVERLAP_SHARE = f"""
WITH weights AS ({BLEND_WEIGHTS}),
overlap_cells AS ({MESH_OVERLAP})
SELECT case_id, segment, domain, count(*) AS cells,
       count(*) FILTER (distance_km <= 0.5) AS covered,
       count(*) FILTER (o.inner) AS blendable,
       count(*) FILTER (distance_km <= 0.5) / count(*) AS covered_share,
       count(*) FILTER (o.inner) / count(*) AS blendable_share,
       avg(1 - CAST(w AS DOUBLE)) AS previous_share
FROM overlap_cells o JOIN weights USING (case_id, segment, domain, cell_id)
GROUP BY case_id, segment, domain
"""

REINIT_JUMP = f"""
WITH {CASES_CTE}, {NEST_CELLS_CTE},
cur AS (
  SELECT mesh_id, run, ts, variable, level, element_id, arg_max_null(value, written_at) AS value
  FROM grid_values GROUP BY ALL
),
attrs AS (
  SELECT DISTINCT variable, coalesce(fill_value, missing_value) AS fill, coalesce(list_contains(dims, 'ncells_2'), false) AS on_edges
  FROM variable_attrs WHERE product_kind = 'model_state'
),
states AS (
  SELECT c.*, CASE WHEN isfinite(value) AND NOT coalesce(abs(value - fill) <= 1e-8 + 1e-5 * abs(fill), false)
                    AND abs(value + 999) > 0.01 THEN value END AS good
  FROM cur c LEFT JOIN attrs a ON a.variable = c.variable WHERE NOT coalesce(on_edges, false)
),
nests AS (SELECT case_id, segment, start_ts, unnest([1, 2, 3]) AS domain FROM windows),
new AS (
  SELECT n.case_id, n.segment, n.domain, s.* FROM nests n
  JOIN states s ON s.run = 'exp110' AND s.ts = n.start_ts AND s.mesh_id = printf('%s-seg%02d-dom%d', n.case_id, n.segment, n.domain)
),
old AS (
  SELECT n.case_id, n.segment, n.domain, s.* FROM nests n
  JOIN states s ON s.run = 'exp111' AND s.ts = n.start_ts AND s.mesh_id = printf('%s-seg%02d-dom%d', n.case_id, n.segment - 1, n.domain)
),
met AS (
  SELECT n.case_id, n.segment, n.domain, n.ts, n.variable, n.level, n.good - o.good AS jump
  FROM new n
  JOIN (SELECT DISTINCT case_id, segment, domain, variable, level FROM old) k
    ON k.case_id = n.case_id AND k.segment = n.segment AND k.domain = n.domain AND k.variable = n.variable AND k.level = n.level
  LEFT JOIN overlap v ON v.case_id = n.case_id AND v.segment = n.segment AND v.domain = n.domain
    AND v.cell_id = n.element_id AND v.distance_km <= 0.5
  LEFT JOIN old o ON o.case_id = n.case_id AND o.segment = n.segment AND o.domain = n.domain
    AND o.variable = n.variable AND o.level = n.level AND o.element_id = v.src_cell_id
)
SELECT case_id, segment, domain, ts, variable, level, count(jump) AS cells, avg(jump) AS bias,
       sqrt(avg(jump * jump)) AS rmse, max(abs(jump)) AS max_abs
FROM met GROUP BY ALL
"""
