"""Reference SQL for pixel assignment and the zonal statistics (DuckDB dialect).

The assignment pairs every nest cell with every pixel and applies the
triple-product containment test directly, so it checks the bucketed
candidate search of the Spark operator.
"""

ASSIGN_CTE = """
pix AS (
  SELECT ix, iy, min(lon) AS lon, min(lat) AS lat FROM surface_pixels GROUP BY ix, iy
),
pxyz AS (
  SELECT ix, iy, cos(radians(lat)) * cos(radians(lon)) AS px, cos(radians(lat)) * sin(radians(lon)) AS py,
         sin(radians(lat)) AS pz FROM pix
),
tri AS (
  SELECT mesh_id, cell_id,
         cos(vertices[1].vlat) * cos(vertices[1].vlon) AS ax, cos(vertices[1].vlat) * sin(vertices[1].vlon) AS ay,
         sin(vertices[1].vlat) AS az,
         cos(vertices[2].vlat) * cos(vertices[2].vlon) AS bx, cos(vertices[2].vlat) * sin(vertices[2].vlon) AS by_,
         sin(vertices[2].vlat) AS bz,
         cos(vertices[3].vlat) * cos(vertices[3].vlon) AS cx, cos(vertices[3].vlat) * sin(vertices[3].vlon) AS cy,
         sin(vertices[3].vlat) AS cz,
         cos(clat) * cos(clon) AS ux, cos(clat) * sin(clon) AS uy, sin(clat) AS uz
  FROM mesh_cells WHERE mesh_id <> 'natl-r03b08-parent'
),
oriented AS (
  SELECT *, sign(ax * (by_ * cz - bz * cy) + ay * (bz * cx - bx * cz) + az * (bx * cy - by_ * cx)) AS o FROM tri
),
inside AS (
  SELECT t.mesh_id, t.cell_id, p.ix, p.iy
  FROM oriented t, pxyz p
  WHERE t.o * (p.px * (ay * bz - az * by_) + p.py * (az * bx - ax * bz) + p.pz * (ax * by_ - ay * bx)) >= 0
    AND t.o * (p.px * (by_ * cz - bz * cy) + p.py * (bz * cx - bx * cz) + p.pz * (bx * cy - by_ * cx)) >= 0
    AND t.o * (p.px * (cy * az - cz * ay) + p.py * (cz * ax - cx * az) + p.pz * (cx * ay - cy * ax)) >= 0
    AND p.px * (ax + bx + cx) + p.py * (ay + by_ + cy) + p.pz * (az + bz + cz) > 0
),
owned AS (
  SELECT mesh_id, min(cell_id) AS cell_id, ix, iy FROM inside GROUP BY mesh_id, ix, iy
),
empty AS (
  SELECT t.* FROM tri t WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.mesh_id = t.mesh_id AND o.cell_id = t.cell_id)
),
fallback AS (
  SELECT mesh_id, cell_id, ix, iy FROM (
    SELECT e.mesh_id, e.cell_id, p.ix, p.iy,
           row_number() OVER (PARTITION BY e.mesh_id, e.cell_id
             ORDER BY (e.ux - p.px) ^ 2 + (e.uy - p.py) ^ 2 + (e.uz - p.pz) ^ 2, p.ix, p.iy) AS rn
    FROM empty e, pxyz p) WHERE rn = 1
),
assigned AS (
  SELECT mesh_id, cell_id, ix, iy, false AS fallback FROM owned
  UNION ALL
  SELECT mesh_id, cell_id, ix, iy, true AS fallback FROM fallback
),
month0 AS (
  SELECT dataset, ix, iy, first(value) AS value FROM surface_pixels WHERE month = 0 GROUP BY dataset, ix, iy
)"""

ASSIGN_PIXELS = f"""
WITH {ASSIGN_CTE}
SELECT mesh_id, cell_id, CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy, fallback FROM assigned
"""

ZONAL_LANDUSE = f"""
WITH {ASSIGN_CTE},
cls AS (
  SELECT coalesce(p.ix, f.ix) AS ix, coalesce(p.iy, f.iy) AS iy, CAST(coalesce(p.value, f.value) AS INTEGER) AS class_id
  FROM (SELECT * FROM month0 WHERE dataset = 'landuse') p
  FULL JOIN (SELECT * FROM month0 WHERE dataset = 'landuse_fallback') f ON p.ix = f.ix AND p.iy = f.iy
),
counts AS (
  SELECT a.mesh_id, a.cell_id, c.class_id, count(*) AS pixels
  FROM assigned a JOIN cls c ON a.ix = c.ix AND a.iy = c.iy
  WHERE c.class_id IS NOT NULL GROUP BY ALL
)
SELECT c.mesh_id, c.cell_id, c.class_id, c.pixels,
       c.pixels / sum(c.pixels) OVER (PARTITION BY c.mesh_id, c.cell_id) AS share, l.is_water
FROM counts c LEFT JOIN landuse_classes l ON l.class_id = c.class_id
"""

ZONAL_SOIL = f"""
WITH {ASSIGN_CTE},
counts AS (
  SELECT a.mesh_id, a.cell_id, CAST(trunc(m.value) AS INTEGER) AS soil_class, count(*) AS pixels
  FROM assigned a JOIN month0 m ON m.dataset = 'soiltype' AND a.ix = m.ix AND a.iy = m.iy
  WHERE m.value IS NOT NULL AND NOT isnan(m.value) GROUP BY ALL
)
SELECT mesh_id, cell_id, soil_class, pixels FROM (
  SELECT *, row_number() OVER (PARTITION BY mesh_id, cell_id ORDER BY pixels DESC, soil_class) AS rn FROM counts
) WHERE rn = 1
"""

ZONAL_LAKES = f"""
WITH {ASSIGN_CTE}
SELECT a.mesh_id, a.cell_id,
       count(m.ix) / count(*) AS lake_fraction,
       avg(CASE WHEN isnan(m.value) THEN NULL ELSE m.value END) AS mean_depth_m
FROM assigned a LEFT JOIN (SELECT * FROM month0 WHERE dataset = 'lake_depth') m ON a.ix = m.ix AND a.iy = m.iy
GROUP BY a.mesh_id, a.cell_id
"""
