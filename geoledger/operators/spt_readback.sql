-- Tenant TN001 master SPT tests as application records with recovery.
WITH s AS (
    SELECT *, NULLIF(regexp_replace(remarks, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS rem
    FROM spt_tests WHERE clnt_id = 'TN001'
), r AS (
    SELECT *,
        CAST(NULLIF(regexp_extract(rem, '(?i)sample[\s\p{Z}\x{FEFF}]+recovery:[\s\p{Z}\x{FEFF}]*(\d+(?:\.\d+)?)[\s\p{Z}\x{FEFF}]*mm(?:[\s\p{Z}\x{FEFF}]*\((\d+)%\))?', 1), '') AS DOUBLE) AS rec_mm,
        CAST(NULLIF(regexp_extract(rem, '(?i)sample[\s\p{Z}\x{FEFF}]+recovery:[\s\p{Z}\x{FEFF}]*(\d+(?:\.\d+)?)[\s\p{Z}\x{FEFF}]*mm(?:[\s\p{Z}\x{FEFF}]*\((\d+)%\))?', 2), '') AS INTEGER) AS rec_pct
    FROM s
)
SELECT proj_id, point_id,
       CAST(row_number() OVER (PARTITION BY proj_id, point_id ORDER BY top) AS INTEGER) AS position,
       'spt_' || proj_id || '_' || point_id || '_'
         || regexp_replace(regexp_replace(CAST(top AS VARCHAR), '0+$', ''), '\.$', '') AS record_id,
       CAST(top AS DOUBLE) AS top, CAST(base AS DOUBLE) AS base,
       NULLIF(regexp_replace(type, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS type,
       n_value,
       CASE WHEN n_value IS NULL THEN 1 ELSE 0 END AS refusal,
       [blow1, blow2, blow3, blow4, blow5, blow6] AS blows,
       [CASE WHEN incr1 IS NULL OR incr1 = 0 THEN 75 ELSE CAST(incr1 AS INTEGER) END,
        CASE WHEN incr2 IS NULL OR incr2 = 0 THEN 75 ELSE CAST(incr2 AS INTEGER) END,
        CASE WHEN incr3 IS NULL OR incr3 = 0 THEN 75 ELSE CAST(incr3 AS INTEGER) END,
        CASE WHEN incr4 IS NULL OR incr4 = 0 THEN 75 ELSE CAST(incr4 AS INTEGER) END,
        CASE WHEN incr5 IS NULL OR incr5 = 0 THEN 75 ELSE CAST(incr5 AS INTEGER) END,
        CASE WHEN incr6 IS NULL OR incr6 = 0 THEN 75 ELSE CAST(incr6 AS INTEGER) END] AS penetration,
       NULLIF(regexp_replace(standard, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS standard,
       rem AS remarks,
       rec_mm AS recovery_mm,
       COALESCE(rec_pct, CAST(floor(rec_mm / 450 * 100 + 0.5) AS INTEGER)) AS recovery_pct
FROM r
