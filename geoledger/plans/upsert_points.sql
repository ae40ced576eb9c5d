-- Tenant TN001 master points after merging every valid point item (last item per key wins).
WITH c AS (SELECT * FROM (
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
)),
v AS (SELECT * FROM (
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
)),
ok AS (SELECT c.* FROM c JOIN v USING (body_id, position) WHERE v.error IS NULL),
src AS (SELECT proj_id, point_id, arg_max(struct_pack(hole_depth := hole_depth, location := location, remarks := remarks, type := type, status := status, rig := rig, driller_lookup := driller_lookup, grid := grid), (body_id, position)) AS x
        FROM ok GROUP BY proj_id, point_id),
t AS (SELECT DISTINCT ON (clnt_id, proj_id, point_id) * FROM boreholes)
SELECT COALESCE(t.clnt_id, 'TN001') AS clnt_id, COALESCE(t.proj_id, src.proj_id) AS proj_id,
       COALESCE(t.point_id, src.point_id) AS point_id,
       CASE WHEN src.proj_id IS NOT NULL THEN TRY_CAST(src.x.hole_depth AS DECIMAL(6,2)) ELSE t.hole_depth END AS hole_depth,
       CASE WHEN src.proj_id IS NOT NULL THEN src.x.type ELSE t.type END AS type,
       CASE WHEN src.proj_id IS NOT NULL THEN src.x.location ELSE t.location END AS location,
       CASE WHEN src.proj_id IS NOT NULL THEN src.x.remarks ELSE t.remarks END AS remarks,
       CASE WHEN src.proj_id IS NOT NULL THEN src.x.status ELSE t.status END AS status,
       CASE WHEN src.proj_id IS NOT NULL THEN src.x.rig ELSE t.rig END AS rig,
       CASE WHEN src.proj_id IS NOT NULL THEN src.x.driller_lookup ELSE t.driller_lookup END AS driller_lookup,
       CASE WHEN src.proj_id IS NOT NULL THEN src.x.grid ELSE t.grid END AS grid,
       t.start_date,
       t.end_date,
       t.logged_by,
       t.driller,
       t.sort,
       CASE WHEN t.proj_id IS NULL THEN 'insert' WHEN src.proj_id IS NULL THEN 'unchanged' ELSE 'update' END AS action
FROM t FULL OUTER JOIN src ON t.clnt_id = 'TN001' AND t.proj_id = src.proj_id AND t.point_id = src.point_id
