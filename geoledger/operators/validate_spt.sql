-- First broken rule of each SPT item (tenant TN001).
WITH c AS (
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
       CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.Base') IS NULL OR json_type(json_extract(r, '$.Base')) = 'NULL' THEN json_extract_string(r, '$.base') ELSE json_extract_string(r, '$.Base') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.Base') IS NULL OR json_type(json_extract(r, '$.Base')) = 'NULL' THEN json_extract_string(r, '$.base') ELSE json_extract_string(r, '$.Base') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS base,
       CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(r, '$.NValue') IS NULL OR json_type(json_extract(r, '$.NValue')) = 'NULL' THEN json_extract_string(r, '$.nValue') ELSE json_extract_string(r, '$.NValue') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(r, '$.NValue') IS NULL OR json_type(json_extract(r, '$.NValue')) = 'NULL' THEN json_extract_string(r, '$.nValue') ELSE json_extract_string(r, '$.NValue') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS n_value,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Blow1'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Blow1'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS blow1,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Blow2'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Blow2'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS blow2,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Blow3'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Blow3'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS blow3,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Blow4'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Blow4'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS blow4,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Blow5'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Blow5'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS blow5,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Blow6'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Blow6'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS blow6,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Incr1'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Incr1'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS incr1,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Incr2'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Incr2'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS incr2,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Incr3'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Incr3'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS incr3,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Incr4'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Incr4'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS incr4,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Incr5'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Incr5'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS incr5,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.Incr6'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.Incr6'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS incr6,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.TotalBlowCount'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.TotalBlowCount'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS total_blow_count,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(r, '$.TotalPenetration'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.TotalPenetration'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS total_penetration,
       NULLIF(regexp_replace(json_extract_string(r, '$.Standard'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS standard,
       NULLIF(regexp_replace(CASE WHEN json_extract(r, '$.Remarks') IS NULL OR json_type(json_extract(r, '$.Remarks')) = 'NULL' THEN json_extract_string(r, '$.remarks') ELSE json_extract_string(r, '$.Remarks') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS remarks,
       NULLIF(regexp_replace(json_extract_string(r, '$.Type'), '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS type
FROM adm WHERE record_type = 'spt'
)
SELECT body_id, position, CASE
    WHEN proj_id IS NULL OR point_id IS NULL THEN 'ids_missing'
    WHEN top IS NULL THEN 'top_missing'
    WHEN NOT EXISTS (SELECT 1 FROM boreholes h WHERE h.clnt_id = 'TN001' AND h.proj_id = c.proj_id AND h.point_id = c.point_id) THEN 'point_not_found'
    WHEN type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_entries l WHERE l.lut_name = 'LUT_SptType' AND l.value = c.type) THEN 'spt_type_unknown'
    WHEN abs(round(top, 2)) >= 1000 THEN 'depth_out_of_range'
END AS error
FROM c
