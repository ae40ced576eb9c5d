-- Admitted geology items cleansed: aliases resolved on raw values, then trimmed text and numbers.
WITH b AS (SELECT DISTINCT ON (body_id) * FROM sync_bodies WHERE endpoint = 'records'),
ok AS (SELECT body_id, body FROM b
       WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.records')) = 'ARRAY'),
items AS (SELECT body_id, CAST(p AS INTEGER) AS position, json_extract(body, '$.records[' || p || ']') AS e
          FROM ok, unnest(range(CAST(json_array_length(json_extract(body, '$.records')) AS BIGINT))) t(p)),
parts AS (SELECT body_id, position, e, json_extract(e, '$.record') AS r FROM items WHERE json_type(e) = 'OBJECT'),
fields AS (SELECT body_id, position, r,
                  json_extract(e, '$.record_type') AS t, json_extract(r, '$.id') AS i,
                  json_extract(r, '$.PROJ_ID') AS p, json_extract(r, '$.POINT_ID') AS q,
                  json_extract_string(e, '$.record_type') AS record_type,
                  json_extract_string(r, '$.id') AS i_s, json_extract_string(r, '$.PROJ_ID') AS p_s,
                  json_extract_string(r, '$.POINT_ID') AS q_s
           FROM parts WHERE json_type(r) = 'OBJECT'),
adm AS (SELECT body_id, position, record_type, r FROM fields
WHERE t IS NOT NULL AND json_type(t) <> 'NULL' AND CAST(t AS VARCHAR) <> '""' AND NOT COALESCE(json_type(t) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(t AS VARCHAR) AS DOUBLE) = 0, false)
  AND i IS NOT NULL AND json_type(i) <> 'NULL' AND CAST(i AS VARCHAR) <> '""' AND NOT COALESCE(json_type(i) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(i AS VARCHAR) AS DOUBLE) = 0, false)
  AND p IS NOT NULL AND json_type(p) <> 'NULL' AND CAST(p AS VARCHAR) <> '""' AND NOT COALESCE(json_type(p) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(p AS VARCHAR) AS DOUBLE) = 0, false)
  AND q IS NOT NULL AND json_type(q) <> 'NULL' AND CAST(q AS VARCHAR) <> '""' AND NOT COALESCE(json_type(q) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(q AS VARCHAR) AS DOUBLE) = 0, false))
SELECT body_id, position,
       NULLIF(regexp_replace(json_extract_string(r, '$.id'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS record_id,
       NULLIF(regexp_replace(json_extract_string(r, '$.PROJ_ID'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS proj_id,
       NULLIF(regexp_replace(json_extract_string(r, '$.POINT_ID'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS point_id,
       CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.TOP') IS NULL OR json_type(json_extract(r, '$.TOP')) = 'NULL' THEN json_extract_string(r, '$.top') ELSE json_extract_string(r, '$.TOP') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.TOP') IS NULL OR json_type(json_extract(r, '$.TOP')) = 'NULL' THEN json_extract_string(r, '$.top') ELSE json_extract_string(r, '$.TOP') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS top,
       CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.BASE') IS NULL OR json_type(json_extract(r, '$.BASE')) = 'NULL' THEN json_extract_string(r, '$.base') ELSE json_extract_string(r, '$.BASE') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.BASE') IS NULL OR json_type(json_extract(r, '$.BASE')) = 'NULL' THEN json_extract_string(r, '$.base') ELSE json_extract_string(r, '$.BASE') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS base,
       NULLIF(regexp_replace(CASE WHEN json_extract(r, '$.Description') IS NULL OR json_type(json_extract(r, '$.Description')) = 'NULL' THEN json_extract_string(r, '$.description') ELSE json_extract_string(r, '$.Description') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS description,
       NULLIF(regexp_replace(CASE WHEN json_extract(r, '$.Remarks') IS NULL OR json_type(json_extract(r, '$.Remarks')) = 'NULL' THEN json_extract_string(r, '$.remarks') ELSE json_extract_string(r, '$.Remarks') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS remarks,
       NULLIF(regexp_replace(CASE WHEN json_extract(r, '$.MoistureCondition') IS NULL OR json_type(json_extract(r, '$.MoistureCondition')) = 'NULL' THEN json_extract_string(r, '$.moisture_condition') ELSE json_extract_string(r, '$.MoistureCondition') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS moisture_text,
       NULLIF(regexp_replace(json_extract_string(r, '$.Type'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS type,
       COALESCE(NULLIF(regexp_replace(json_extract_string(r, '$.mode'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), 'soil') AS mode,
       NULLIF(regexp_replace(json_extract_string(r, '$.material'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS material,
       NULLIF(regexp_replace(json_extract_string(r, '$.created_at'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS created_at
FROM adm WHERE record_type = 'geology'
