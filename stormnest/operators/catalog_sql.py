"""Reference SQL for the product-catalog queries (DuckDB dialect, tables as views).

The segment calendar comes from the calendar SQL; file names are matched
as plain strings, so these statements also check the path parsing of the
Spark operators.
"""

from stormnest.operators.track_sql import CASES_CTE

MATCH_INITIAL = f"""
WITH {CASES_CTE},
listed AS (SELECT DISTINCT path FROM product_files)
SELECT w.case_id, w.segment, w.start_ts, l.path, l.path IS NOT NULL AS found
FROM windows w
LEFT JOIN listed l
  ON l.path = '/data/driving/' || w.expname || '/NESTING/lam_input_IC_DOM02_ML_'
              || strftime(w.start_ts, '%Y%m%dT%H%M') || '00Z.nc'
"""

MATCH_BOUNDARY = f"""
WITH {CASES_CTE},
named AS (
  SELECT DISTINCT c.case_id, p.path,
         try_strptime(replace(split_part(string_split(p.path, '/')[-1], '_', 6), '.nc', ''),
                      '%Y%m%dT%H%M00Z') AS ts
  FROM product_files p
  JOIN cases c
    ON p.path LIKE '/data/driving/' || c.expname || '/NESTING/lam_input_BC_DOM02_ML_%.nc'
   AND NOT contains(substr(p.path, length('/data/driving/' || c.expname || '/NESTING/') + 1), '/')
),
hits AS (
  SELECT w.case_id, w.segment, n.path, n.ts
  FROM windows w JOIN named n ON n.case_id = w.case_id
  WHERE n.ts IS NOT NULL AND n.ts BETWEEN w.start_ts AND w.end_ts
)
SELECT w.case_id, w.segment, h.path, h.ts,
       CAST(CASE WHEN h.path IS NULL THEN NULL
                 ELSE row_number() OVER (PARTITION BY w.case_id, w.segment ORDER BY h.path) END AS INTEGER)
         AS ordinal
FROM windows w
LEFT JOIN hits h ON h.case_id = w.case_id AND h.segment = w.segment
"""

PRODUCT_NAMES = f"""
WITH {CASES_CTE},
seg AS (
  SELECT w.case_id, w.segment, w.nests, w.start_ts, w.end_ts, w.expname, w.project, s.variant,
         c.first_segment,
         printf('%02d', w.segment) AS kk,
         printf('/data/%s/seg%02d_%s/', w.project, w.segment, s.variant) AS dir,
         strftime(w.start_ts, '%Y%m%dT%H%MZ') AS label_short
  FROM windows w
  JOIN storm_cases s USING (case_id)
  JOIN cases c USING (case_id)
),
dom AS (SELECT *, unnest(generate_series(1, nests)) AS d FROM seg WHERE nests >= 1),
per_domain AS (
  SELECT case_id, segment, d AS domain, 'mask' AS kind, CAST(NULL AS TIMESTAMP) AS ts,
         dir || project || '_mask_' || expname || '_seg' || kk || '_dom' || d || '.nc' AS path FROM dom
  UNION ALL
  SELECT case_id, segment, d, 'grid', NULL, dir || project || '-seg' || kk || '_dom' || d || '_DOM01.nc' FROM dom
  UNION ALL
  SELECT case_id, segment, d, 'surface', NULL,
         dir || 'sfcpar_' || project || '-seg' || kk || '_dom' || d || '_DOM01_tiles.nc' FROM dom
  UNION ALL
  SELECT case_id, segment, d, 'ic', NULL, dir || label_short || '_DOM0' || d || '_ini.nc' FROM dom
  UNION ALL
  SELECT case_id, segment, d, 'warm', NULL, dir || label_short || '_DOM0' || d || '_warmini.nc'
  FROM dom WHERE segment > first_segment
),
per_segment AS (
  SELECT case_id, segment, 1 AS domain, 'boundary_grid' AS kind, CAST(NULL AS TIMESTAMP) AS ts,
         dir || project || '-seg' || kk || '_dom1_DOM01_lbc.nc' AS path FROM seg
  UNION ALL
  SELECT case_id, segment, 1, 'bc', hr, dir || 'lbc/' || strftime(hr, '%Y%m%dT%H%M%SZ') || '_lbc.nc'
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', start_ts) +
                                           CASE WHEN date_trunc('hour', start_ts) < start_ts
                                                THEN INTERVAL 1 HOUR ELSE INTERVAL 0 HOUR END,
                                         end_ts, INTERVAL 1 HOUR)) AS hr
        FROM seg)
)
SELECT case_id, CAST(segment AS INTEGER) AS segment, CAST(domain AS INTEGER) AS domain, kind, ts, path
FROM per_domain
UNION ALL
SELECT case_id, CAST(segment AS INTEGER), CAST(domain AS INTEGER), kind, ts, path FROM per_segment
"""

SIGNATURES = "('89484446', '43444601', '43444602')"

# Path and status only: the message wording is free.
PROBE_PRODUCTS = f"""
WITH names AS ({PRODUCT_NAMES}),
expected AS (SELECT DISTINCT path FROM names WHERE path NOT IN (SELECT path FROM product_files))
SELECT path,
       CASE WHEN size_bytes = 0 OR head_hex IS NULL OR head_hex NOT IN {SIGNATURES} THEN 'unreadable'
            ELSE 'valid' END AS status
FROM product_files
UNION ALL
SELECT path, 'missing' FROM expected
"""

AUDIT_PRODUCTS = f"""
WITH names AS ({PRODUCT_NAMES}),
{CASES_CTE},
segdir AS (
  SELECT w.case_id, w.segment, printf('/data/%s/seg%02d_%s/', w.project, w.segment, s.variant) AS dir
  FROM windows w JOIN storm_cases s USING (case_id)
),
files AS (
  SELECT path,
         CASE WHEN size_bytes = 0 OR head_hex IS NULL OR head_hex NOT IN {SIGNATURES} THEN 'unreadable'
              ELSE 'valid' END AS status
  FROM product_files
),
per_domain AS (
  SELECT n.case_id, n.segment, n.kind, n.domain, n.path, coalesce(f.status, 'missing') AS status
  FROM names n LEFT JOIN files f USING (path)
  WHERE n.kind IN ('grid', 'surface', 'ic')
),
bc_listed AS (
  SELECT d.case_id, d.segment, f.path, f.status
  FROM segdir d JOIN files f ON starts_with(f.path, d.dir || 'lbc/')
  WHERE regexp_matches(substr(f.path, length(d.dir || 'lbc/') + 1), '^[0-9][^/]*_lbc\\.nc$')
),
bc AS (
  SELECT case_id, segment, 'bc' AS kind, CAST(NULL AS INTEGER) AS domain, path, status FROM bc_listed
  UNION ALL
  SELECT d.case_id, d.segment, 'bc', NULL, NULL, 'missing' FROM segdir d
  WHERE NOT EXISTS (SELECT 1 FROM bc_listed b WHERE b.case_id = d.case_id AND b.segment = d.segment)
)
SELECT case_id, CAST(segment AS INTEGER) AS segment, kind, CAST(domain AS INTEGER) AS domain, path, status,
       status = 'valid' AS valid
FROM (SELECT * FROM per_domain UNION ALL SELECT * FROM bc)
"""

AUDIT_SUMMARY = f"""
WITH a AS ({AUDIT_PRODUCTS})
SELECT case_id, segment, kind, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalid, CAST(count(*) AS BIGINT) AS total
FROM a GROUP BY case_id, segment, kind
UNION ALL
SELECT case_id, segment, NULL, CAST(count(*) FILTER (WHERE valid) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT), CAST(count(*) AS BIGINT)
FROM a GROUP BY case_id, segment
"""

READINESS = f"""
WITH a AS ({AUDIT_PRODUCTS}),
{CASES_CTE},
overall AS (
  SELECT case_id, segment, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid,
         CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalid
  FROM a GROUP BY case_id, segment
),
req AS (
  SELECT w.case_id, w.segment, w.start_ts, w.end_ts,
         CAST(round_even(c.h, 0) AS INTEGER) + 1 + 3 * w.nests AS required
  FROM windows w JOIN cases c USING (case_id)
),
hours AS (
  SELECT case_id, segment,
         unnest(generate_series(date_trunc('hour', start_ts) +
                                  CASE WHEN date_trunc('hour', start_ts) < start_ts
                                       THEN INTERVAL 1 HOUR ELSE INTERVAL 0 HOUR END,
                                end_ts, INTERVAL 1 HOUR)) AS hr
  FROM req
),
covered AS (
  SELECT DISTINCT case_id, segment,
         try_strptime(regexp_extract(path, '([0-9]{{8}}T[0-9]{{6}}Z)_lbc\\.nc$', 1), '%Y%m%dT%H%M%SZ') AS hr
  FROM a WHERE kind = 'bc' AND valid
),
missing AS (
  SELECT h.case_id, h.segment, list(h.hr ORDER BY h.hr) AS missing_hours
  FROM hours h
  WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.case_id = h.case_id AND c.segment = h.segment AND c.hr = h.hr)
  GROUP BY h.case_id, h.segment
)
SELECT r.case_id, r.segment, o.valid, o.invalid, CAST(r.required AS INTEGER) AS required,
       CAST(CASE WHEN o.invalid > 0 THEN 2 WHEN o.valid < r.required THEN 3 ELSE 0 END AS INTEGER) AS code,
       coalesce(m.missing_hours, CAST([] AS TIMESTAMP[])) AS missing_hours
FROM req r
JOIN overall o ON o.case_id = r.case_id AND o.segment = r.segment
LEFT JOIN missing m ON m.case_id = r.case_id AND m.segment = r.segment
"""

DOMAIN_COVERAGE = rf"""
WITH {CASES_CTE},
variants AS (SELECT case_id, project, variant FROM storm_cases),
states AS (
  SELECT v.case_id,
         CAST(regexp_extract(p.path, '/runs/[^/]+-segment([0-9]+)-[0-9]{{8}}T[0-9]{{4}}Z-exp110/', 1) AS INTEGER)
           AS segment,
         CAST(regexp_extract(string_split(p.path, '/')[-1], '_DOM0([0-9])_ML_', 1) AS INTEGER) AS domain,
         try_strptime(regexp_extract(p.path, '_ML_([0-9]{{8}}T[0-9]{{6}}Z)\.nc$', 1), '%Y%m%dT%H%M%SZ') AS ts
  FROM product_files p
  JOIN variants v
    ON starts_with(p.path, '/data/' || v.project || '/runs/' || v.project || '-' || v.variant || '-segment')
  WHERE regexp_matches(p.path,
          '/runs/[^/]+-segment[0-9]+-[0-9]{{8}}T[0-9]{{4}}Z-exp110/(.*/)?[^/]+_DOM0[0-9]_ML_[0-9]{{8}}T[0-9]{{6}}Z\.nc$')
    AND starts_with(string_split(p.path, '/')[-1], v.project || '_DOM0')
),
doms AS (
  SELECT case_id, segment, start_ts, nests, unnest(generate_series(1, nests)) AS domain
  FROM windows WHERE nests >= 1
),
flags AS (
  SELECT d.case_id, d.segment, d.nests, d.domain,
         EXISTS (SELECT 1 FROM states s WHERE s.case_id = d.case_id AND s.segment = d.segment
                 AND s.domain = d.domain AND s.ts = d.start_ts) AS present
  FROM doms d
),
per_segment AS (
  SELECT case_id, segment, max(nests) AS nests,
         coalesce(list(CAST(domain AS INTEGER) ORDER BY domain) FILTER (WHERE NOT present), []) AS missing
  FROM flags GROUP BY case_id, segment
)
SELECT w.case_id, w.segment,
       CASE WHEN coalesce(len(p.missing), 0) = 0 THEN 'all'
            WHEN len(p.missing) = p.nests THEN 'none' ELSE 'some' END AS coverage,
       coalesce(p.missing, CAST([] AS INTEGER[])) AS missing_domains
FROM windows w LEFT JOIN per_segment p ON p.case_id = w.case_id AND p.segment = w.segment
"""

PAIR_SEGMENTS = rf"""
WITH {CASES_CTE},
variants AS (SELECT case_id, project, variant FROM storm_cases),
states AS (
  SELECT v.case_id, p.path,
         CAST(regexp_extract(p.path, '/runs/[^/]+-segment([0-9]+)-[0-9]{{8}}T[0-9]{{4}}Z-exp11[01]/', 1) AS INTEGER)
           AS segment,
         regexp_extract(p.path, '/runs/[^/]+-segment[0-9]+-[0-9]{{8}}T[0-9]{{4}}Z-(exp11[01])/', 1) AS run,
         CAST(regexp_extract(string_split(p.path, '/')[-1], '_DOM0([0-9])_ML_', 1) AS INTEGER) AS domain,
         try_strptime(regexp_extract(p.path, '_ML_([0-9]{{8}}T[0-9]{{6}}Z)\.nc$', 1), '%Y%m%dT%H%M%SZ') AS ts
  FROM product_files p
  JOIN variants v
    ON starts_with(p.path, '/data/' || v.project || '/runs/' || v.project || '-' || v.variant || '-segment')
  WHERE regexp_matches(p.path,
          '/runs/[^/]+-segment[0-9]+-[0-9]{{8}}T[0-9]{{4}}Z-exp11[01]/(.*/)?[^/]+_DOM0[0-9]_ML_[0-9]{{8}}T[0-9]{{6}}Z\.nc$')
    AND starts_with(string_split(p.path, '/')[-1], v.project || '_DOM0')
),
grids AS (
  SELECT v.case_id, p.path,
         CAST(regexp_extract(p.path, '^/data/[^/]+/seg([0-9]+)_', 1) AS INTEGER) AS segment,
         CAST(regexp_extract(string_split(p.path, '/')[-1], '_dom([0-9]+)', 1) AS INTEGER) AS domain
  FROM product_files p
  JOIN variants v ON regexp_matches(p.path, '^/data/[^/]+/seg[0-9]+_[^/]+/')
   AND regexp_extract(p.path, '^/data/([^/]+)/seg[0-9]+_([^/]+)/', 1) = v.project
   AND regexp_extract(p.path, '^/data/([^/]+)/seg[0-9]+_([^/]+)/', 2) = v.variant
  WHERE ends_with(string_split(p.path, '/')[-1], '_DOM01.nc')
    AND NOT contains(string_split(p.path, '/')[-1], '_mask_')
    AND NOT starts_with(string_split(p.path, '/')[-1], 'sfcpar_')
    AND NOT starts_with(string_split(p.path, '/')[-1], 'lam_input_')
),
keys AS (
  SELECT w.case_id, w.segment, d AS domain, w.start_ts, p.end_ts AS prev_end_ts
  FROM (SELECT *, unnest(generate_series(1, nests)) AS d FROM windows WHERE nests >= 1) w
  JOIN cases c ON c.case_id = w.case_id
  JOIN windows p ON p.case_id = w.case_id AND p.segment = w.segment - 1
  WHERE w.segment > c.first_segment
),
picked AS (
  SELECT k.case_id, k.segment, k.domain,
         (SELECT CASE WHEN count(*) = 1 THEN min(s.path) END FROM states s
           WHERE s.case_id = k.case_id AND s.segment = k.segment - 1 AND s.domain = k.domain
             AND s.run = 'exp111' AND s.ts = k.prev_end_ts) AS prev_state,
         (SELECT CASE WHEN count(*) = 1 THEN min(g.path) END FROM grids g
           WHERE g.case_id = k.case_id AND g.segment = k.segment - 1 AND g.domain = k.domain) AS prev_grid,
         (SELECT CASE WHEN count(*) = 1 THEN min(s.path) END FROM states s
           WHERE s.case_id = k.case_id AND s.segment = k.segment AND s.domain = k.domain
             AND s.run = 'exp110' AND s.ts = k.start_ts) AS background,
         (SELECT CASE WHEN count(*) = 1 THEN min(g.path) END FROM grids g
           WHERE g.case_id = k.case_id AND g.segment = k.segment AND g.domain = k.domain) AS grid
  FROM keys k
)
SELECT case_id, CAST(segment AS INTEGER) AS segment, CAST(domain AS INTEGER) AS domain,
       prev_state, prev_grid, background, grid,
       prev_state IS NOT NULL AND prev_grid IS NOT NULL AND background IS NOT NULL AND grid IS NOT NULL
         AS complete
FROM picked
"""

SCAN_CATALOG = r"""
WITH files AS (
  SELECT path, size_bytes, string_split(path, '/')[-1] AS name FROM product_files
),
typed AS (
  SELECT *,
         CASE WHEN starts_with(name, 'lam_input_IC_') THEN 'ic_input'
              WHEN starts_with(name, 'lam_input_BC_') THEN 'bc_input'
              WHEN contains(name, '_mask_') THEN 'mask'
              WHEN ends_with(name, '_DOM01.nc') THEN 'grid'
              WHEN ends_with(name, '_DOM01_lbc.nc') THEN 'boundary_grid'
              WHEN starts_with(name, 'sfcpar_') THEN 'surface'
              WHEN regexp_matches(name, '^[0-9]{8}T[0-9]{4}Z_DOM0[0-9]_ini\.nc$') THEN 'ic'
              WHEN regexp_matches(name, '^[0-9]{8}T[0-9]{4}Z_DOM0[0-9]_warmini\.nc$') THEN 'warm'
              WHEN regexp_matches(path, '/lbc/(.*/)?[0-9]{8}T[0-9]{6}Z_lbc\.nc$') THEN 'bc'
              WHEN regexp_matches(path, '^/data/[^/]+/runs/[^/]+-segment[0-9]+-[0-9]{8}T[0-9]{4}Z-[^/]+/')
                   AND regexp_matches(name, '_DOM0[0-9]_ML_[0-9]{8}T[0-9]{6}Z\.nc$') THEN 'state'
              ELSE 'other' END AS kind,
         nullif(regexp_extract(path, '^/data/([^/]+)/seg[0-9]+_[^/]+/', 1), '') AS seg_project,
         nullif(regexp_extract(path, '^/data/[^/]+/seg[0-9]+_([^/]+)/', 1), '') AS seg_variant,
         nullif(regexp_extract(path, '^/data/[^/]+/seg([0-9]+)_[^/]+/', 1), '') AS seg_kk,
         nullif(regexp_extract(path, '^/data/([^/]+)/runs/', 1), '') AS run_project,
         nullif(regexp_extract(path, '^/data/[^/]+/runs/([^/]+)/', 1), '') AS run_folder
  FROM files
),
run_parts AS (
  SELECT *,
         CASE WHEN starts_with(run_folder, run_project || '-') THEN substr(run_folder, length(run_project) + 2) END
           AS run_rest
  FROM typed
),
keyed AS (
  SELECT *,
         nullif(regexp_extract(run_rest, '^(.+)-segment[0-9]+-[0-9]{8}T[0-9]{4}Z-[^/]+$', 1), '') AS run_variant,
         nullif(regexp_extract(run_rest, '^.+-segment([0-9]+)-[0-9]{8}T[0-9]{4}Z-[^/]+$', 1), '') AS run_kk,
         nullif(regexp_extract(run_rest, '^.+-segment[0-9]+-[0-9]{8}T[0-9]{4}Z-([^/]+)$', 1), '') AS run_name,
         kind IN ('ic_input', 'bc_input') AS is_input
  FROM run_parts
),
parsed AS (
  SELECT path, size_bytes, kind, is_input,
         CASE WHEN NOT is_input THEN coalesce(seg_project, CASE WHEN run_variant IS NOT NULL THEN run_project END) END
           AS project,
         CASE WHEN NOT is_input THEN coalesce(seg_variant, run_variant) END AS variant,
         CASE WHEN NOT is_input THEN CAST(coalesce(seg_kk, run_kk) AS INTEGER) END AS segment,
         CASE WHEN NOT is_input THEN CAST(coalesce(nullif(regexp_extract(name, '_dom([0-9]+)', 1), ''),
                                                   nullif(regexp_extract(name, 'DOM0([0-9])', 1), '')) AS INTEGER)
         END AS domain,
         CASE WHEN kind = 'state' THEN run_name END AS run,
         CASE WHEN is_input
                THEN try_strptime(regexp_replace(split_part(name, '_', 6), '\.nc$', ''), '%Y%m%dT%H%M00Z')
              WHEN kind IN ('ic', 'warm')
                THEN try_strptime(regexp_extract(name, '^([0-9]{8}T[0-9]{4}Z)_', 1), '%Y%m%dT%H%MZ')
              WHEN kind IN ('bc', 'state')
                THEN try_strptime(regexp_extract(name, '([0-9]{8}T[0-9]{6}Z)(_lbc)?\.nc$', 1), '%Y%m%dT%H%M%SZ')
         END AS ts,
         regexp_matches(path, '/(old|retry)/') AS nested
  FROM keyed
)
SELECT p.path, p.kind, s.case_id, p.segment, p.domain, p.run, p.ts, p.nested, p.size_bytes
FROM parsed p
LEFT JOIN storm_cases s ON s.project = p.project AND s.variant = p.variant
"""

# Listed files are put in the expected-key form before matching: boundary
# files belong to domain 1, initial and warm-start files carry no time.
RESOLVE_CTE = f"""
names AS ({PRODUCT_NAMES}),
{CASES_CTE},
doms AS (SELECT *, unnest(generate_series(1, nests)) AS d FROM windows WHERE nests >= 1),
expected AS (
  SELECT case_id, segment, domain, kind, CAST(NULL AS VARCHAR) AS run, ts FROM names
  UNION
  SELECT case_id, segment, d, 'state', 'exp110', start_ts FROM doms
  UNION
  SELECT case_id, segment, d, 'state', 'exp111', end_ts FROM doms
),
listed AS (
  SELECT path, case_id, segment, CASE WHEN kind = 'bc' THEN coalesce(domain, 1) ELSE domain END AS domain,
         kind, run, CASE WHEN kind IN ('ic', 'warm') THEN NULL ELSE ts END AS ts
  FROM ({SCAN_CATALOG})
),
matched AS (
  SELECT e.case_id, e.segment, e.domain, e.kind, e.run, e.ts, l.path
  FROM expected e LEFT JOIN listed l
    ON l.case_id IS NOT DISTINCT FROM e.case_id AND l.segment IS NOT DISTINCT FROM e.segment
   AND l.domain IS NOT DISTINCT FROM e.domain AND l.kind IS NOT DISTINCT FROM e.kind
   AND l.run IS NOT DISTINCT FROM e.run AND l.ts IS NOT DISTINCT FROM e.ts
)"""

RESOLVE_UNIQUE = f"""
WITH {RESOLVE_CTE}
SELECT case_id, CAST(segment AS INTEGER) AS segment, CAST(domain AS INTEGER) AS domain, kind, run, ts,
       CAST(CASE count(path) WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END AS INTEGER) AS status,
       coalesce(list(path ORDER BY path) FILTER (WHERE path IS NOT NULL), CAST([] AS VARCHAR[])) AS candidates
FROM matched
GROUP BY case_id, segment, domain, kind, run, ts
"""

FIRST_MATCH = f"""
WITH {RESOLVE_CTE}
SELECT case_id, CAST(segment AS INTEGER) AS segment, CAST(domain AS INTEGER) AS domain, kind, run, ts,
       min(path) AS path, count(path) > 1 AS warning
FROM matched WHERE path IS NOT NULL
GROUP BY case_id, segment, domain, kind, run, ts
"""

# Walks from every faulty product along what is made from it; the longest way there is its stage.
REBUILD_PLAN = f"""
WITH RECURSIVE names AS ({PRODUCT_NAMES}),
products AS (
  SELECT n.case_id, n.segment, n.domain, n.kind, n.ts, n.path, f.modified_at,
    CASE WHEN f.path IS NULL THEN 'missing'
         WHEN coalesce(f.size_bytes, 0) > 0 AND coalesce(f.head_hex, '') IN ('89484446', '43444601', '43444602') THEN 'valid'
         ELSE 'unreadable' END AS status
  FROM names n LEFT JOIN product_files f ON f.path = n.path),
needs AS (
  SELECT p.path, s.path AS source, s.modified_at > p.modified_at AS newer
  FROM products p JOIN products s ON s.case_id = p.case_id AND (
    (s.segment = p.segment AND (
      (p.kind = 'mask' AND s.kind = 'grid' AND s.domain = p.domain - 1)
      OR (p.kind = 'grid' AND s.kind = 'mask' AND s.domain = p.domain)
      OR (p.kind IN ('surface', 'ic', 'boundary_grid', 'warm') AND s.kind = 'grid' AND s.domain = p.domain)
      OR (p.kind = 'bc' AND s.kind = 'boundary_grid')))
    OR (p.kind = 'warm' AND s.kind = 'grid' AND s.domain = p.domain AND s.segment = p.segment - 1))),
faults AS (
  SELECT path, CASE WHEN status <> 'valid' THEN status ELSE 'stale' END AS reason FROM products
  WHERE status <> 'valid' OR path IN (SELECT path FROM needs WHERE newer)),
walk AS (
  SELECT path, 1 AS stage FROM faults
  UNION
  SELECT n.path, w.stage + 1 FROM walk w JOIN needs n ON n.source = w.path)
SELECT p.case_id, p.segment, p.domain, p.kind, p.ts, p.path, coalesce(any_value(f.reason), 'upstream') AS reason, max(w.stage)::INT AS stage
FROM walk w JOIN products p ON p.path = w.path LEFT JOIN faults f ON f.path = w.path
GROUP BY ALL
"""
