"""Reference SQL for output routing and validated ingest (DuckDB dialect, tables as views)."""

from stormnest.operators.track_sql import CASES_CTE

CURRENT_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY mesh_id, run, ts, variable, level, element_id
      ORDER BY written_at DESC, CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE 1 END DESC, value DESC) AS rn
    FROM src) WHERE rn = 1
)"""

ROUTE_OUTPUTS = f"""
WITH {CASES_CTE},
src AS (SELECT * FROM grid_values WHERE run IN ('exp110', 'exp111')),
{CURRENT_CTE},
keyed AS (
  SELECT c.*, regexp_extract(mesh_id, '^(.+)-seg(\\d+)-dom(\\d+)$', 1) AS case_id,
         CAST(regexp_extract(mesh_id, '^(.+)-seg(\\d+)-dom(\\d+)$', 2) AS INTEGER) AS seg
  FROM cur c WHERE regexp_matches(mesh_id, '^(.+)-seg(\\d+)-dom(\\d+)$')
),
offs AS (
  SELECT k.*, CAST(epoch(k.ts) - epoch(w.start_ts) AS BIGINT) AS off
  FROM keyed k JOIN windows w ON w.case_id = k.case_id AND w.segment = k.seg
),
streams AS (SELECT DISTINCT name, unnest(variables) AS variable, start_offset_s, end_offset_s, cadence_s,
                   file_interval_s, include_last FROM output_streams)
SELECT s.name AS stream, o.mesh_id, o.run, o.ts, o.variable, o.level, o.element_id, o.value,
       CAST(CASE WHEN s.file_interval_s = 0 THEN 0
                 ELSE floor((o.off - s.start_offset_s) / s.file_interval_s) END AS BIGINT) AS file_index
FROM offs o JOIN streams s ON s.variable = o.variable
WHERE o.off >= s.start_offset_s
  AND (o.off < s.end_offset_s OR (o.off = s.end_offset_s AND s.include_last))
  AND CASE WHEN s.cadence_s = 0 THEN o.off = s.start_offset_s
           ELSE (o.off - s.start_offset_s) % s.cadence_s = 0 END
"""

INGEST_GRID_VALUES = f"""
WITH attrs AS (SELECT DISTINCT product_kind, variable, dims FROM variable_attrs),
tagged AS (
  SELECT g.*, a.dims,
         CASE WHEN list_contains(a.dims, 'ncells_2') THEN 'edge' ELSE 'cell' END AS location
  FROM grid_values g LEFT JOIN attrs a
    ON a.variable = g.variable
   AND a.product_kind = CASE WHEN g.mesh_id = 'natl-r03b08-parent' THEN 'driving_input' ELSE 'model_state' END
),
elements AS (
  SELECT DISTINCT mesh_id, 'cell' AS location, cell_id AS element_id FROM mesh_cells
  UNION SELECT DISTINCT mesh_id, 'edge', edge_id FROM mesh_edges
),
src AS (
  SELECT t.mesh_id, t.run, t.ts, t.variable, t.location, t.level, t.element_id, t.value, t.written_at
  FROM tagged t
  WHERE t.dims IS NOT NULL
    AND CASE WHEN list_contains(t.dims, 'height') OR list_contains(t.dims, 'height_2') THEN t.level >= 1
             ELSE t.level = 0 END
    AND EXISTS (SELECT 1 FROM elements e WHERE e.mesh_id = t.mesh_id AND e.location = t.location
                AND e.element_id = t.element_id)
),
{CURRENT_CTE}
SELECT mesh_id, run, ts, variable, location, level, element_id, value, written_at FROM cur
"""
