-- Cached points of tenant TN001 projects with their cleansed project fields.
WITH p AS (
    SELECT DISTINCT ON (proj_id) proj_id AS stored,
        NULLIF(regexp_replace(proj_id, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS pid,
        NULLIF(regexp_replace(proj_name, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS pname,
        NULLIF(regexp_replace(location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS ploc,
        NULLIF(regexp_replace(client, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS pclient,
        NULLIF(regexp_replace(engineer, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS peng
    FROM site_projects WHERE clnt_id = 'TN001'
), c AS (
    SELECT NULLIF(regexp_replace(c.proj_id, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS proj_id,
        NULLIF(regexp_replace(c.point_id, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS point_id,
        CASE WHEN p.pid IS NOT NULL AND p.pname IS NOT NULL THEN p.pname END AS proj_name,
        CASE WHEN p.pid IS NOT NULL AND p.pname IS NOT NULL THEN p.ploc END AS location,
        CASE WHEN p.pid IS NOT NULL AND p.pname IS NOT NULL THEN p.pclient END AS client,
        CASE WHEN p.pid IS NOT NULL AND p.pname IS NOT NULL THEN p.peng END AS engineer,
        NULLIF(regexp_replace(c.type, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS type,
        c.hole_depth,
        NULLIF(regexp_replace(c.location, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS point_location,
        NULLIF(regexp_replace(c.remarks, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS remarks,
        NULLIF(regexp_replace(c.status, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS status,
        NULLIF(regexp_replace(c.rig, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS rig,
        NULLIF(regexp_replace(c.driller_lookup, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS driller_lookup,
        NULLIF(regexp_replace(c.grid, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS grid
    FROM cached_points c JOIN p ON c.proj_id = p.stored
)
SELECT * FROM c WHERE proj_id IS NOT NULL AND point_id IS NOT NULL
