-- Tenant TN001 master geology intervals as application records.
SELECT proj_id, point_id,
       CAST(row_number() OVER (PARTITION BY proj_id, point_id ORDER BY top, base) AS INTEGER) AS position,
       'geo_' || proj_id || '_' || point_id || '_'
         || regexp_replace(regexp_replace(CAST(top AS VARCHAR), '0+$', ''), '\.$', '') || '_'
         || regexp_replace(regexp_replace(CAST(base AS VARCHAR), '0+$', ''), '\.$', '') AS record_id,
       CAST(top AS DOUBLE) AS top, CAST(base AS DOUBLE) AS base,
       NULLIF(regexp_replace(description, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS description,
       NULLIF(regexp_replace(remarks, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS remarks,
       NULLIF(regexp_replace(moisture_condition, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS moisture_condition,
       NULLIF(regexp_replace(legend, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS material,
       'soil' AS mode
FROM geology_intervals
WHERE clnt_id = 'TN001'
