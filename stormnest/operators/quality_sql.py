"""Reference SQL for the value-quality queries (DuckDB dialect, tables as views)."""

FLAGS_CTE = """
attrs AS (
  SELECT product_kind, variable, coalesce(fill_value, missing_value) AS fill, is_coord
  FROM variable_attrs
),
flagged AS (
  SELECT g.*, a.fill, coalesce(a.is_coord, false) AS is_coord,
         (g.value IS NULL OR isnan(g.value)) AS is_nan,
         coalesce(isinf(g.value), false) AS is_inf,
         coalesce(a.fill IS NOT NULL AND isfinite(g.value)
                  AND abs(g.value - a.fill) <= 1e-8 + 1e-5 * abs(a.fill), false) AS is_fill
  FROM grid_values g LEFT JOIN attrs a
    ON a.variable = g.variable
   AND a.product_kind = CASE WHEN g.mesh_id = 'natl-r03b08-parent' THEN 'driving_input' ELSE 'model_state' END
)"""

FLAG_INVALID = f"""
WITH {FLAGS_CTE}
SELECT mesh_id, run, ts, variable, level, element_id, written_at, value, is_nan, is_inf, is_fill,
       (is_nan OR is_inf OR is_fill) AS invalid,
       CASE WHEN is_nan OR is_inf OR is_fill THEN NULL ELSE value END AS clean_value
FROM flagged
"""

INVALID_PROFILE = f"""
WITH {FLAGS_CTE},
once AS (
  SELECT DISTINCT mesh_id, run, ts, variable, level, element_id, written_at, value,
         is_nan, is_inf, is_fill, is_coord
  FROM flagged
),
counts AS (
  SELECT mesh_id, run, ts, written_at, variable, count(*) AS total,
         count(*) FILTER (WHERE is_nan) AS nan, count(*) FILTER (WHERE is_inf) AS inf,
         count(*) FILTER (WHERE is_fill) AS fill
  FROM once WHERE NOT is_coord
  GROUP BY mesh_id, run, ts, written_at, variable
)
SELECT mesh_id, run, ts, written_at, variable, total, nan, inf, fill,
       least(nan + inf + fill, total) AS invalid, total - least(nan + inf + fill, total) AS valid,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * least(nan + inf + fill, total) / total END AS percent_invalid
FROM counts
"""

FIELD_SUMMARY = f"""
WITH {FLAGS_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY mesh_id, run, ts, variable, level, element_id
    ORDER BY written_at DESC,
             CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE 1 END DESC,
             value DESC) AS rn
  FROM flagged
),
cur AS (SELECT *, (is_nan OR is_inf OR is_fill) AS invalid FROM ranked WHERE rn = 1)
SELECT mesh_id, run, ts, variable, level, count(*) AS count,
       count(*) FILTER (WHERE invalid) AS missing,
       min(value) FILTER (WHERE NOT invalid) AS min,
       avg(value) FILTER (WHERE NOT invalid) AS mean,
       max(value) FILTER (WHERE NOT invalid) AS max
FROM cur GROUP BY mesh_id, run, ts, variable, level
"""

BLEND_POLICY = """
WITH norm AS (
  SELECT DISTINCT variable,
         list_transform(dims, lambda d: CASE WHEN d = 'cell' THEN 'ncells' ELSE d END) AS dims
  FROM variable_attrs WHERE product_kind = 'model_state' AND NOT is_coord
)
SELECT variable, dims,
       CASE WHEN variable IN ('vn', 'z_mc') THEN 'drop'
            WHEN variable = 'z_ifc' OR contains(variable, 'bnds') THEN 'copy'
            WHEN list_contains(dims, 'vertices') OR list_contains(dims, 'vertices_2') THEN 'skip'
            WHEN list_contains(dims, 'ncells') THEN 'blend'
            ELSE 'skip' END AS action
FROM norm
"""

NORMALIZE_DIMS = """
SELECT product_kind, variable,
       list_transform(dims, lambda d: CASE WHEN d = 'cell' THEN 'ncells' ELSE d END) AS dims
FROM variable_attrs
"""

RANK_INVALID = f"""
WITH profile AS ({INVALID_PROFILE}),
ords AS (SELECT DISTINCT product_kind, variable, ordinal FROM variable_attrs)
SELECT p.mesh_id, p.run, p.ts, p.written_at, p.variable, p.percent_invalid,
       CAST(row_number() OVER (PARTITION BY p.mesh_id, p.run, p.ts, p.written_at
                               ORDER BY p.percent_invalid DESC, o.ordinal ASC NULLS LAST, p.variable) AS INTEGER)
         AS rank
FROM profile p LEFT JOIN ords o
  ON o.variable = p.variable
 AND o.product_kind = CASE WHEN p.mesh_id = 'natl-r03b08-parent' THEN 'driving_input' ELSE 'model_state' END
"""

INVALID_VERDICT = f"""
WITH profile AS ({INVALID_PROFILE}),
totals AS (
  SELECT mesh_id, run, ts, written_at, CAST(sum(total) AS BIGINT) AS total, CAST(sum(invalid) AS BIGINT) AS invalid
  FROM profile GROUP BY mesh_id, run, ts, written_at
)
SELECT mesh_id, run, ts, written_at, total, invalid,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * invalid / total END AS percent_invalid,
       CASE WHEN (CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * invalid / total END) > 0.1 THEN 1 ELSE 0 END AS code
FROM totals
"""
