-- Admitted record items (type, id, project and point present) and their route.
WITH b AS (SELECT DISTINCT ON (body_id) * FROM sync_bodies WHERE endpoint = 'records'),
ok AS (SELECT body_id, body FROM b
       WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.records')) = 'ARRAY'),
items AS (SELECT body_id, CAST(p AS INTEGER) AS position, json_extract(body, '$.records[' || p || ']') AS e
          FROM ok, unnest(range(CAST(json_array_length(json_extract(body, '$.records')) AS BIGINT))) t(p)),
parts AS (SELECT body_id, position, e, json_extract(e, '$.record') AS r FROM items WHERE json_type(e) = 'OBJECT'),
fields AS (SELECT body_id, position,
                  json_extract(e, '$.record_type') AS t, json_extract(r, '$.id') AS i,
                  json_extract(r, '$.PROJ_ID') AS p, json_extract(r, '$.POINT_ID') AS q,
                  json_extract_string(e, '$.record_type') AS record_type,
                  json_extract_string(r, '$.id') AS i_s, json_extract_string(r, '$.PROJ_ID') AS p_s,
                  json_extract_string(r, '$.POINT_ID') AS q_s
           FROM parts WHERE json_type(r) = 'OBJECT')
SELECT body_id, position, record_type,
       regexp_replace(i_s, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS record_id,
       regexp_replace(p_s, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS proj_id,
       regexp_replace(q_s, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS point_id,
       CASE WHEN record_type IN ('geology', 'spt', 'core') THEN record_type ELSE 'ledger' END AS route
FROM fields
WHERE t IS NOT NULL AND json_type(t) <> 'NULL' AND CAST(t AS VARCHAR) <> '""' AND NOT COALESCE(json_type(t) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(t AS VARCHAR) AS DOUBLE) = 0, false)
  AND i IS NOT NULL AND json_type(i) <> 'NULL' AND CAST(i AS VARCHAR) <> '""' AND NOT COALESCE(json_type(i) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(i AS VARCHAR) AS DOUBLE) = 0, false)
  AND p IS NOT NULL AND json_type(p) <> 'NULL' AND CAST(p AS VARCHAR) <> '""' AND NOT COALESCE(json_type(p) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(p AS VARCHAR) AS DOUBLE) = 0, false)
  AND q IS NOT NULL AND json_type(q) <> 'NULL' AND CAST(q AS VARCHAR) <> '""' AND NOT COALESCE(json_type(q) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(CAST(q AS VARCHAR) AS DOUBLE) = 0, false)
