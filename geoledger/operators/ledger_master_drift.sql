-- Geology description and remarks where the latest ledger record differs from the tenant TN001 master.
WITH l AS (SELECT record_type, record_id, updated_at, NULLIF(regexp_replace(proj_id, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS proj_id, NULLIF(regexp_replace(point_id, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS point_id,
       CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(payload, '$.TOP') IS NULL OR json_type(json_extract(payload, '$.TOP')) = 'NULL' THEN json_extract_string(payload, '$.top') ELSE json_extract_string(payload, '$.TOP') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(payload, '$.TOP') IS NULL OR json_type(json_extract(payload, '$.TOP')) = 'NULL' THEN json_extract_string(payload, '$.top') ELSE json_extract_string(payload, '$.TOP') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END AS top,
       CASE WHEN record_type = 'spt' THEN CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(payload, '$.Base') IS NULL OR json_type(json_extract(payload, '$.Base')) = 'NULL' THEN json_extract_string(payload, '$.base') ELSE json_extract_string(payload, '$.Base') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(payload, '$.Base') IS NULL OR json_type(json_extract(payload, '$.Base')) = 'NULL' THEN json_extract_string(payload, '$.base') ELSE json_extract_string(payload, '$.Base') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END ELSE CASE WHEN regexp_full_match(regexp_replace(CASE WHEN json_extract(payload, '$.BASE') IS NULL OR json_type(json_extract(payload, '$.BASE')) = 'NULL' THEN json_extract_string(payload, '$.base') ELSE json_extract_string(payload, '$.BASE') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CASE WHEN json_extract(payload, '$.BASE') IS NULL OR json_type(json_extract(payload, '$.BASE')) = 'NULL' THEN json_extract_string(payload, '$.base') ELSE json_extract_string(payload, '$.BASE') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS DOUBLE) END END AS base,
       NULLIF(regexp_replace(CASE WHEN json_extract(payload, '$.Description') IS NULL OR json_type(json_extract(payload, '$.Description')) = 'NULL' THEN json_extract_string(payload, '$.description') ELSE json_extract_string(payload, '$.Description') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS description,
       NULLIF(regexp_replace(CASE WHEN json_extract(payload, '$.Remarks') IS NULL OR json_type(json_extract(payload, '$.Remarks')) = 'NULL' THEN json_extract_string(payload, '$.remarks') ELSE json_extract_string(payload, '$.Remarks') END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS remarks
FROM job_records WHERE record_type IN ('geology', 'spt', 'core') AND json_valid(payload)),
k AS (SELECT proj_id, point_id, TRY_CAST(round(top, 2) AS DECIMAL(5,2)) AS top, TRY_CAST(round(base, 2) AS DECIMAL(5,2)) AS base,
             updated_at, record_id, description, remarks FROM l WHERE record_type = 'geology'),
w AS (SELECT proj_id, point_id, top, base,
             arg_max(struct_pack(d := description, r := remarks), (updated_at, record_id)) AS x
      FROM k WHERE top IS NOT NULL AND base IS NOT NULL GROUP BY ALL),
latest AS (SELECT proj_id, point_id, top, base, x.d AS description, x.r AS remarks FROM w),
m AS (SELECT DISTINCT ON (proj_id, point_id, top, base) proj_id, point_id, top, base, description, remarks
      FROM geology_intervals WHERE clnt_id = 'TN001')
SELECT proj_id, point_id, top, base, 'description' AS field, latest.description AS ledger_value, m.description AS master_value
FROM latest JOIN m USING (proj_id, point_id, top, base) WHERE latest.description IS DISTINCT FROM m.description
UNION ALL
SELECT proj_id, point_id, top, base, 'remarks', latest.remarks, m.remarks
FROM latest JOIN m USING (proj_id, point_id, top, base) WHERE latest.remarks IS DISTINCT FROM m.remarks
