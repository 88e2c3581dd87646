"""Reference SQL for the mesh-table queries (DuckDB dialect, tables as views).

Plain statements of what each query returns, kept beside the operators so
tests can compare the two over the same tables.
"""

ELEMENTS = """
WITH cells AS (
    SELECT DISTINCT mesh_id, 'cell' AS location, cell_id AS element_id,
           clon * 180 / pi() AS lon, clat * 180 / pi() AS lat,
           cell_area / 1e6 AS area_km2, refin_c_ctrl AS boundary_row
    FROM mesh_cells
), edges AS (
    SELECT DISTINCT mesh_id, 'edge' AS location, edge_id AS element_id,
           elon * 180 / pi() AS lon, elat * 180 / pi() AS lat,
           CAST(NULL AS DOUBLE) AS area_km2, refin_e_ctrl AS boundary_row
    FROM mesh_edges
)
SELECT * FROM cells UNION ALL SELECT * FROM edges
"""

READ_MESH = ELEMENTS

INTERIOR_MASK = f"""
SELECT mesh_id, location, element_id, boundary_row,
       coalesce(boundary_row = 0 OR boundary_row > 8, false) AS interior
FROM ({ELEMENTS})
"""

BOUNDARY_ZONE = f"""
SELECT mesh_id, location, element_id, lon, lat, boundary_row
FROM ({ELEMENTS})
WHERE boundary_row BETWEEN 1 AND 21
"""

REGION_BOUNDS = """
WITH b AS (
    SELECT mesh_id,
           min(CASE WHEN isnan(clon) THEN NULL ELSE clon END) * 180 / pi() AS lon_min,
           max(CASE WHEN isnan(clon) THEN NULL ELSE clon END) * 180 / pi() AS lon_max,
           min(CASE WHEN isnan(clat) THEN NULL ELSE clat END) * 180 / pi() AS lat_min,
           max(CASE WHEN isnan(clat) THEN NULL ELSE clat END) * 180 / pi() AS lat_max
    FROM mesh_cells
    GROUP BY mesh_id
)
SELECT mesh_id, lon_min, lon_max, lat_min, lat_max,
       printf('%.2f,0.01,%.2f', lon_min, lon_max) AS lon_def,
       printf('%.2f,0.01,%.2f', lat_min, lat_max) AS lat_def
FROM b
"""

INFER_DEGREES = """
WITH c AS (SELECT DISTINCT mesh_id, cell_id, clon, clat FROM mesh_cells),
axes AS (
    SELECT mesh_id,
           max(abs(CASE WHEN isnan(clon) THEN NULL ELSE clon END)) <= pi() AS lon_is_radians,
           max(abs(CASE WHEN isnan(clat) THEN NULL ELSE clat END)) <= pi() / 2 AS lat_is_radians
    FROM c
    GROUP BY mesh_id
)
SELECT c.mesh_id, c.cell_id, a.lon_is_radians, a.lat_is_radians,
       CASE WHEN a.lon_is_radians THEN c.clon * 180 / pi() ELSE c.clon END AS lon,
       CASE WHEN a.lat_is_radians THEN c.clat * 180 / pi() ELSE c.clat END AS lat
FROM c JOIN axes a USING (mesh_id)
"""

REGULAR_GRID = """
WITH b AS (
    SELECT mesh_id,
           round(min(CASE WHEN isnan(clon) THEN NULL ELSE clon END) * 180 / pi(), 2) AS a_lon,
           round(max(CASE WHEN isnan(clon) THEN NULL ELSE clon END) * 180 / pi(), 2) AS b_lon,
           round(min(CASE WHEN isnan(clat) THEN NULL ELSE clat END) * 180 / pi(), 2) AS a_lat,
           round(max(CASE WHEN isnan(clat) THEN NULL ELSE clat END) * 180 / pi(), 2) AS b_lat
    FROM mesh_cells
    WHERE mesh_id <> 'natl-r03b08-parent'
    GROUP BY mesh_id
)
SELECT b.mesh_id, CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy,
       b.a_lon + ix * 0.01 AS lon, b.a_lat + iy * 0.01 AS lat
FROM b,
     LATERAL (SELECT unnest(range(0, CAST(floor((b.b_lon - b.a_lon) / 0.01 + 1e-9) AS BIGINT) + 1)) AS ix) x,
     LATERAL (SELECT unnest(range(0, CAST(floor((b.b_lat - b.a_lat) / 0.01 + 1e-9) AS BIGINT) + 1)) AS iy) y
"""
