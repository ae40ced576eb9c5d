-- Sample recovery stated in SPT remarks.
WITH r AS (
    SELECT clnt_id, proj_id, point_id, top,
        regexp_replace(remarks, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS rem
    FROM spt_tests
), m AS (
    SELECT *,
        CAST(NULLIF(regexp_extract(rem, '(?i)sample[\s\p{Z}\x{FEFF}]+recovery:[\s\p{Z}\x{FEFF}]*(\d+(?:\.\d+)?)[\s\p{Z}\x{FEFF}]*mm(?:[\s\p{Z}\x{FEFF}]*\((\d+)%\))?', 1), '') AS DOUBLE) AS mm,
        CAST(NULLIF(regexp_extract(rem, '(?i)sample[\s\p{Z}\x{FEFF}]+recovery:[\s\p{Z}\x{FEFF}]*(\d+(?:\.\d+)?)[\s\p{Z}\x{FEFF}]*mm(?:[\s\p{Z}\x{FEFF}]*\((\d+)%\))?', 2), '') AS INTEGER) AS pct
    FROM r
)
SELECT clnt_id, proj_id, point_id, top, mm AS recovery_mm,
       COALESCE(pct, CAST(floor(mm / 450 * 100 + 0.5) AS INTEGER)) AS recovery_pct
FROM m
