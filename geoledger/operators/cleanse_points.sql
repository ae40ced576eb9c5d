-- Point items cleansed: trimmed text with blanks as null and a numeric hole depth.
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
