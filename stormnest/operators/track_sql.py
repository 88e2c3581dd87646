"""Reference SQL for the calendar, track and corridor queries.

Each constant is a brute-force statement over the input tables registered
as views under their own names (DuckDB dialect). The tests run them next to
the Spark operators; the nearest-fix search here pairs every cell with every
fix, so it also checks the bucketed spatial joins.
"""

CASES_CTE = """
cases AS (
  SELECT case_id, project, expname, track_id, nests, dom_width, first_segment, last_segment,
         segment_reinit_hours AS h, coalesce(segment_length_added, 0) AS pad,
         coalesce(spinup_hours, 0) AS spinup,
         coalesce(try_strptime(init_time, '%Y%m%dT%H%M%SZ'),
                  try_strptime(init_time, '%Y-%m-%dT%H:%M:%SZ')) AS init
  FROM storm_cases
),
segs0 AS (
  SELECT *, unnest(generate_series(first_segment, last_segment)) AS k
  FROM cases WHERE init IS NOT NULL AND last_segment >= first_segment
),
segs AS (
  SELECT case_id, project, expname, track_id, nests, dom_width, init, spinup, pad,
         CAST(k AS INTEGER) AS segment,
         init + to_hours(CAST(floor(k * h) AS BIGINT)) AS start_ts,
         init + to_hours(CAST(floor((k + 1) * h) AS BIGINT)) AS end_ts
  FROM segs0
),
windows AS (
  SELECT *, start_ts - to_microseconds(CAST(round(pad * 3600000000) AS BIGINT)) AS pad_start_ts,
         end_ts + to_microseconds(CAST(round(pad * 3600000000) AS BIGINT)) AS pad_end_ts
  FROM segs
)"""

FIXES_CTE = """
fixes AS (
  SELECT DISTINCT track_id, point_id, source, ts,
         lon - 360 * ceil((lon - 180) / 360) AS lon, lat, pressure_hpa
  FROM track_fixes
),
sliced AS (
  SELECT w.case_id, w.segment, f.point_id, f.ts, f.lon, f.lat
  FROM windows w JOIN fixes f ON f.track_id = w.track_id
  WHERE f.ts BETWEEN w.pad_start_ts AND w.pad_end_ts
)"""

SEARCH_CTE = """
search AS (
  SELECT case_id, segment, d AS domain,
         CASE WHEN d = 1 THEN 'natl-r03b08-parent'
              ELSE printf('%s-seg%02d-dom%d', case_id, segment, d - 1) END AS mesh_id,
         dom_width[d] AS width_km
  FROM (SELECT *, unnest(generate_series(1, nests)) AS d FROM windows WHERE nests >= 1)
),
cellpts AS (
  SELECT s.case_id, s.segment, s.domain, s.mesh_id, s.width_km, c.cell_id,
         6371 * cos(c.clat) * cos(c.clon) AS x, 6371 * cos(c.clat) * sin(c.clon) AS y,
         6371 * sin(c.clat) AS z, c.clon, c.clat
  FROM search s JOIN mesh_cells c ON c.mesh_id = s.mesh_id
),
fixpts AS (
  SELECT case_id, segment, point_id,
         6371 * cos(radians(lat)) * cos(radians(lon)) AS fx,
         6371 * cos(radians(lat)) * sin(radians(lon)) AS fy,
         6371 * sin(radians(lat)) AS fz
  FROM sliced
),
dists AS (
  SELECT c.case_id, c.segment, c.domain, c.mesh_id, c.cell_id, c.width_km, c.clon, c.clat, f.point_id,
         sqrt((c.x - f.fx) ^ 2 + (c.y - f.fy) ^ 2 + (c.z - f.fz) ^ 2) AS dist
  FROM cellpts c LEFT JOIN fixpts f ON f.case_id = c.case_id AND f.segment = c.segment
),
nearest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id, segment, domain, cell_id
                                 ORDER BY dist NULLS LAST, point_id) AS rn
    FROM dists) WHERE rn = 1
)"""

SEGMENT_CALENDAR = f"""
WITH {CASES_CTE}
SELECT case_id, segment, start_ts, end_ts, pad_start_ts, pad_end_ts,
       start_ts + INTERVAL 5 MINUTE AS test_end_ts,
       strftime(start_ts, '%Y-%m-%dT%H:%M:%SZ') AS label_iso,
       strftime(start_ts, '%Y%m%dT%H%MZ') AS label_short,
       strftime(start_ts, '%Y%m%dT%H%M%SZ') AS label_long
FROM windows
"""

DROP_SPINUP = f"""
WITH {CASES_CTE},
kept AS (
  SELECT case_id, segment, start_ts FROM windows
  WHERE start_ts >= init + to_microseconds(CAST(round(spinup * 3600000000) AS BIGINT))
)
SELECT case_id, segment, start_ts, CAST(min(segment) OVER (PARTITION BY case_id) AS INTEGER) AS first_kept
FROM kept
"""

CLEAN_TRACK = """
SELECT DISTINCT track_id, point_id, source, ts, lon - 360 * ceil((lon - 180) / 360) AS lon, lat, pressure_hpa
FROM track_fixes
"""

SEGMENT_TRACK = f"""
WITH {CASES_CTE}, {FIXES_CTE}
SELECT case_id, segment, point_id, ts, lon, lat FROM sliced
"""

NEAREST_TRACK_DISTANCE = f"""
WITH {CASES_CTE}, {FIXES_CTE}, {SEARCH_CTE}
SELECT case_id, segment, domain, mesh_id, cell_id, dist AS distance_km, point_id AS nearest_point_id
FROM nearest
"""

CORRIDOR_MASK = f"""
WITH {CASES_CTE}, {FIXES_CTE}, {SEARCH_CTE}
SELECT case_id, segment, domain, mesh_id, cell_id, width_km,
       CAST(CASE WHEN dist < width_km THEN 1 ELSE 0 END AS INTEGER) AS mask
FROM nearest WHERE width_km IS NOT NULL
"""

CORRIDOR_CELL_COUNTS = f"""
WITH {CASES_CTE}, {FIXES_CTE}, {SEARCH_CTE},
masked AS (
  SELECT *, dist < width_km AS inside FROM nearest WHERE width_km IS NOT NULL
)
SELECT case_id, segment, domain,
       CAST(count(*) FILTER (WHERE inside) AS BIGINT) AS cells,
       min(degrees(clon)) FILTER (WHERE inside) AS lon_min,
       max(degrees(clon)) FILTER (WHERE inside) AS lon_max,
       min(degrees(clat)) FILTER (WHERE inside) AS lat_min,
       max(degrees(clat)) FILTER (WHERE inside) AS lat_max
FROM masked GROUP BY case_id, segment, domain
"""

CUT_MESH = f"""
WITH {CASES_CTE}, {FIXES_CTE}, {SEARCH_CTE},
inside AS (
  SELECT DISTINCT case_id, segment, domain, mesh_id, cell_id
  FROM nearest WHERE width_km IS NOT NULL AND dist < width_km
),
cells AS (SELECT DISTINCT mesh_id, cell_id, clon, clat, cell_area, vertices FROM mesh_cells)
SELECT i.case_id, i.segment, i.domain, i.cell_id, c.clon * 180 / pi() AS lon, c.clat * 180 / pi() AS lat,
       c.cell_area / 1e6 AS area_km2, c.vertices
FROM inside i JOIN cells c ON c.mesh_id = i.mesh_id AND c.cell_id = i.cell_id
"""

TRACK_PAIRS_CTE = f"""
fixes AS ({CLEAN_TRACK}),
obs AS (
  SELECT track_id, ts, pressure_hpa,
         6371 * cos(radians(lat)) * cos(radians(lon)) AS x, 6371 * cos(radians(lat)) * sin(radians(lon)) AS y,
         6371 * sin(radians(lat)) AS z
  FROM fixes WHERE source = 'observed'
),
model AS (
  SELECT track_id, ts, pressure_hpa,
         6371 * cos(radians(lat)) * cos(radians(lon)) AS x, 6371 * cos(radians(lat)) * sin(radians(lon)) AS y,
         6371 * sin(radians(lat)) AS z
  FROM fixes WHERE source = 'model'
),
pairs AS (
  SELECT o.track_id AS observed_track_id, m.track_id AS candidate_track_id,
         sqrt((o.x - m.x) * (o.x - m.x) + (o.y - m.y) * (o.y - m.y) + (o.z - m.z) * (o.z - m.z)) AS d,
         abs(m.pressure_hpa - o.pressure_hpa) AS dp
  FROM obs o JOIN model m ON m.ts = o.ts
),
scored AS (
  SELECT observed_track_id, candidate_track_id, CAST(count(*) AS BIGINT) AS n_common, avg(d) AS mean_km,
         max(dp) AS max_dp_hpa
  FROM pairs GROUP BY observed_track_id, candidate_track_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY observed_track_id ORDER BY mean_km, candidate_track_id)
                 AS INTEGER) AS rank
  FROM scored
)"""

BEST_FIT_TRACK = f"""
WITH {TRACK_PAIRS_CTE}
SELECT observed_track_id, candidate_track_id, n_common, mean_km, rank FROM ranked
"""

TRACK_QUALITY = f"""
WITH {TRACK_PAIRS_CTE}
SELECT observed_track_id, candidate_track_id, mean_km, max_dp_hpa,
       coalesce(mean_km < 200 AND max_dp_hpa <= 20, false) AS passes
FROM ranked WHERE rank = 1
"""

MASK_CALENDAR_SHIFT = f"""
WITH {CASES_CTE}, {FIXES_CTE}, {SEARCH_CTE},
midnight AS (
  SELECT c.case_id, s.segment, c.track_id, c.h, c.pad,
         date_trunc('day', c.init) + to_microseconds(CAST(round((s.segment * c.h - c.pad) * 3600000000) AS BIGINT)) AS mask_start_ts
  FROM segs s JOIN cases c ON c.case_id = s.case_id
),
shifted AS (
  SELECT *, mask_start_ts + to_microseconds(CAST(round((h + 2 * pad) * 3600000000) AS BIGINT)) AS mask_end_ts FROM midnight
),
near AS (
  SELECT DISTINCT p.case_id, p.segment, p.domain, p.cell_id
  FROM cellpts p
  JOIN shifted m ON m.case_id = p.case_id AND m.segment = p.segment
  JOIN fixes f ON f.track_id = m.track_id AND f.ts BETWEEN m.mask_start_ts AND m.mask_end_ts
  WHERE sqrt((p.x - 6371 * cos(radians(f.lat)) * cos(radians(f.lon))) ^ 2
             + (p.y - 6371 * cos(radians(f.lat)) * sin(radians(f.lon))) ^ 2
             + (p.z - 6371 * sin(radians(f.lat))) ^ 2) < p.width_km
),
counted AS (
  SELECT n.case_id, n.segment, n.domain,
         count(*) FILTER (WHERE n.dist < n.width_km) AS run_cells,
         count(s.cell_id) AS midnight_cells,
         count(s.cell_id) FILTER (WHERE n.dist < n.width_km) AS shared_cells
  FROM nearest n
  LEFT JOIN near s ON s.case_id = n.case_id AND s.segment = n.segment AND s.domain = n.domain AND s.cell_id = n.cell_id
  WHERE n.width_km IS NOT NULL GROUP BY ALL
)
SELECT c.case_id, c.segment, c.domain, m.mask_start_ts, m.mask_end_ts, run_cells, midnight_cells, shared_cells,
       run_cells = shared_cells AND midnight_cells = shared_cells AS same
FROM counted c JOIN shifted m ON m.case_id = c.case_id AND m.segment = c.segment
"""

VALIDATE_CASES = f"""
WITH {CASES_CTE},
spans AS (SELECT track_id, min(ts) AS first_ts, max(ts) AS last_ts FROM track_fixes GROUP BY track_id),
timed AS (
  SELECT s.*, c.init, c.init IS NULL AS e_init,
         s.first_segment < 0 OR s.last_segment < s.first_segment AS e_segments,
         NOT isfinite(s.segment_reinit_hours) OR s.segment_reinit_hours <= 0 AS e_reinit,
         coalesce(NOT isfinite(s.segment_length_added) OR s.segment_length_added < 0, false) AS e_padding
  FROM storm_cases s JOIN cases c ON c.case_id = s.case_id
),
periods AS (
  SELECT *, NOT (e_init OR e_segments OR e_reinit OR e_padding) AS sound,
         CASE WHEN sound THEN init + to_hours(CAST(floor(first_segment * segment_reinit_hours) AS BIGINT))
           - to_microseconds(CAST(round(coalesce(segment_length_added, 0) * 3600000000) AS BIGINT)) END AS begins,
         CASE WHEN sound THEN init + to_hours(CAST(floor((last_segment + 1) * segment_reinit_hours) AS BIGINT))
           + to_microseconds(CAST(round(coalesce(segment_length_added, 0) * 3600000000) AS BIGINT)) END AS ends
  FROM timed
),
report AS (
  SELECT case_id,
         list_sort(list_filter([
           CASE WHEN e_init THEN 'init_time' END, CASE WHEN e_segments THEN 'segments' END,
           CASE WHEN e_reinit THEN 'reinit' END, CASE WHEN e_padding THEN 'padding' END,
           CASE WHEN nests NOT BETWEEN 1 AND 3 THEN 'nests' END,
           CASE WHEN len(dom_width) <> nests THEN 'width_count' END,
           CASE WHEN len(list_filter(range(1, len(dom_width) + 1), lambda i: dom_width[i] IS NULL OR NOT isfinite(dom_width[i])
                OR dom_width[i] <= 0 OR (i > 1 AND dom_width[i] >= dom_width[i - 1]))) > 0 THEN 'widths' END,
           CASE WHEN sound AND NOT coalesce(first_ts <= begins AND last_ts >= ends, false) THEN 'track' END
         ], lambda e: e IS NOT NULL)) AS errors,
         list_sort(list_filter([
           CASE WHEN segment_length_added IS NULL THEN 'padding_unset' END,
           CASE WHEN NOT (regexp_full_match(project, '[A-Za-z0-9._-]+') AND regexp_full_match(variant, '[A-Za-z0-9._-]+')
                AND regexp_full_match(expname, '[A-Za-z0-9._-]+')) THEN 'name' END
         ], lambda e: e IS NOT NULL)) AS warnings
  FROM periods LEFT JOIN spans USING (track_id)
)
SELECT *, len(errors) = 0 AS runnable FROM report
"""
