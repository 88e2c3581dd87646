"""Reference SQL (DuckDB) for the comparison of run variants."""


def _side(i: int, j: int) -> str:
    """Triple product of corners ``i`` and ``j`` of a cell with a point."""
    return (f"(y{i} * z{j} - z{i} * y{j}) * px + (z{i} * x{j} - x{i} * z{j}) * py + (x{i} * y{j} - y{i} * x{j}) * pz")


_CORNERS = ", ".join(
    f"cos(vertices[{i}].vlat) * cos(vertices[{i}].vlon) AS x{i}, cos(vertices[{i}].vlat) * sin(vertices[{i}].vlon) AS y{i}, "
    f"sin(vertices[{i}].vlat) AS z{i}" for i in (1, 2, 3))

COMPARE_VARIANTS = rf"""
WITH cur AS (
  SELECT mesh_id, ts, variable, level, element_id, arg_max_null(value, written_at) AS value
  FROM grid_values WHERE run = 'exp111' AND regexp_matches(mesh_id, '^(.+)-seg(\d+)-dom(\d+)$') GROUP BY ALL
),
attrs AS (
  SELECT DISTINCT variable, coalesce(fill_value, missing_value) AS fill, coalesce(list_contains(dims, 'ncells_2'), false) AS on_edges
  FROM variable_attrs WHERE product_kind = 'model_state'
),
states AS (
  SELECT cur.* EXCLUDE value, CASE WHEN isfinite(value) AND NOT coalesce(abs(value - fill) <= 1e-8 + 1e-5 * abs(fill), false)
                              AND abs(value + 999) > 0.01 THEN value END AS value
  FROM cur LEFT JOIN attrs USING (variable) WHERE NOT coalesce(on_edges, false)
),
fields AS (
  SELECT DISTINCT mesh_id, ts, variable, level, case_id, project,
         CAST(regexp_extract(mesh_id, '-seg(\d+)-dom(\d+)$', 1) AS INT) AS segment,
         CAST(regexp_extract(mesh_id, '-seg(\d+)-dom(\d+)$', 2) AS INT) AS domain
  FROM states JOIN storm_cases ON case_id = regexp_extract(mesh_id, '^(.+)-seg(\d+)-dom(\d+)$', 1)
),
pairs AS (
  SELECT a.case_id AS case_a, b.case_id AS case_b, a.segment AS segment_a, b.segment AS segment_b, domain, ts, variable, level,
         a.mesh_id AS mesh_a, b.mesh_id AS mesh_b
  FROM fields a JOIN fields b USING (project, domain, ts, variable, level) WHERE a.case_id < b.case_id
),
points AS (SELECT mesh_id AS mesh_a, cell_id AS cell_a, cos(clat) * cos(clon) AS px, cos(clat) * sin(clon) AS py, sin(clat) AS pz FROM mesh_cells),
shapes AS (SELECT mesh_id AS mesh_b, cell_id AS cell_b, clon, clat, {_CORNERS} FROM mesh_cells),
held AS (
  SELECT mesh_a, mesh_b, cell_a, min(cell_b) AS cell_b
  FROM (SELECT DISTINCT mesh_a, mesh_b FROM pairs) JOIN points USING (mesh_a) JOIN shapes USING (mesh_b)
  WHERE px * x1 + py * y1 + pz * z1 > 0
    AND (least({_side(1, 2)}, {_side(2, 3)}, {_side(3, 1)}) >= -1e-15 OR greatest({_side(1, 2)}, {_side(2, 3)}, {_side(3, 1)}) <= 1e-15)
  GROUP BY ALL
),
met AS (
  SELECT h.mesh_a, h.mesh_b, a.ts, a.variable, a.level, b.value - a.value AS d
  FROM held h JOIN states a ON a.mesh_id = h.mesh_a AND a.element_id = h.cell_a
  JOIN states b ON b.mesh_id = h.mesh_b AND b.element_id = h.cell_b AND b.ts = a.ts AND b.variable = a.variable AND b.level = a.level
)
SELECT case_a, case_b, segment_a, segment_b, domain, ts, variable, level, count(d) AS cells, avg(d) AS bias, sqrt(avg(d * d)) AS rmse
FROM pairs LEFT JOIN met USING (mesh_a, mesh_b, ts, variable, level) GROUP BY ALL
"""
