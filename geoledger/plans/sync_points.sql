-- Outcome of the last admitted item of every point key after applying all point bodies.
WITH a AS (
WITH b AS (SELECT DISTINCT ON (body_id) * FROM sync_bodies WHERE endpoint = 'points'),
ok AS (SELECT body_id, body FROM b
       WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.points')) = 'ARRAY'),
items AS (SELECT body_id, CAST(p AS INTEGER) AS position, json_extract(body, '$.points[' || p || ']') AS r
          FROM ok, unnest(range(CAST(json_array_length(json_extract(body, '$.points')) AS BIGINT))) t(p))
SELECT body_id, position,
       regexp_replace(json_extract_string(r, '$.PROJ_ID'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS proj_id,
       regexp_replace(json_extract_string(r, '$.POINT_ID'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS point_id
FROM items
WHERE json_type(r) = 'OBJECT'
  AND json_extract(r, '$.PROJ_ID') IS NOT NULL AND json_type(json_extract(r, '$.PROJ_ID')) <> 'NULL'
  AND CAST(json_extract(r, '$.PROJ_ID') AS VARCHAR) <> '""'
  AND NOT COALESCE(json_type(json_extract(r, '$.PROJ_ID')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.PROJ_ID') AS VARCHAR) AS DOUBLE) = 0, false)
  AND json_extract(r, '$.POINT_ID') IS NOT NULL AND json_type(json_extract(r, '$.POINT_ID')) <> 'NULL'
  AND CAST(json_extract(r, '$.POINT_ID') AS VARCHAR) <> '""'
  AND NOT COALESCE(json_type(json_extract(r, '$.POINT_ID')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(json_extract(r, '$.POINT_ID') AS VARCHAR) AS DOUBLE) = 0, false)
),
v AS (
WITH c AS (
WITH b AS (SELECT DISTINCT ON (body_id) * FROM sync_bodies WHERE endpoint = 'points'),
ok AS (SELECT body_id, body FROM b
       WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.points')) = 'ARRAY'),
adm AS (SELECT body_id, CAST(p AS INTEGER) AS position, json_extract(body, '$.points[' || p || ']') AS r
        FROM ok, unnest(range(CAST(json_array_length(json_extract(body, '$.points')) AS BIGINT))) t(p))
SELECT body_id, position,
       NULLIF(regexp_replace(json_extract_string(r, '$.PROJ_ID'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS proj_id,
       NULLIF(regexp_replace(json_extract_string(r, '$.POINT_ID'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS point_id,
       NULLIF(regexp_replace(json_extract_string(r, '$.Type'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS type,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.HoleDepth'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.HoleDepth'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS hole_depth,
       NULLIF(regexp_replace(json_extract_string(r, '$.Location'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS location,
       NULLIF(regexp_replace(json_extract_string(r, '$.Remarks'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS remarks,
       NULLIF(regexp_replace(json_extract_string(r, '$.Status'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS status,
       NULLIF(regexp_replace(json_extract_string(r, '$.Rig'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS rig,
       NULLIF(regexp_replace(json_extract_string(r, '$.DrillerLookup'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS driller_lookup,
       NULLIF(regexp_replace(json_extract_string(r, '$.Grid'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS grid
FROM adm WHERE TRUE
)
SELECT body_id, position, proj_id, point_id, CASE
    WHEN proj_id IS NULL OR point_id IS NULL THEN 'ids_missing'
    WHEN NOT EXISTS (SELECT 1 FROM site_projects s WHERE s.clnt_id = 'TN001' AND s.proj_id = c.proj_id) THEN 'project_not_found'
    WHEN type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_entries l WHERE l.lut_name = 'LUT_HoleType' AND l.value = c.type) THEN 'type_unknown'
    WHEN status IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_entries l WHERE l.lut_name = 'LUT_HoleStatus' AND l.value = c.status) THEN 'status_unknown'
    WHEN rig IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_entries l WHERE l.lut_name = 'Rig' AND l.clnt_id = 'TN001' AND l.value = c.rig) THEN 'rig_unknown'
    WHEN driller_lookup IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_entries l WHERE l.lut_name = 'DrillerLookup' AND l.clnt_id = 'TN001' AND l.value = c.driller_lookup) THEN 'driller_unknown'
    WHEN grid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_entries l WHERE l.lut_name = 'Grids' AND l.clnt_id = 'TN001' AND l.value = c.grid) THEN 'grid_unknown'
END AS error
FROM c
),
last AS (SELECT proj_id, point_id, max((body_id, position)) AS bp FROM a GROUP BY proj_id, point_id)
SELECT l.proj_id, l.point_id, CASE WHEN v.error IS NULL THEN 'applied' ELSE 'rejected' END AS outcome, v.error
FROM last l LEFT JOIN v ON v.body_id = l.bp[1] AND v.position = l.bp[2]
