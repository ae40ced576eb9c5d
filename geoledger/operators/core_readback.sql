-- Tenant TN001 master core runs as application records.
SELECT proj_id, point_id,
       CAST(row_number() OVER (PARTITION BY proj_id, point_id ORDER BY top, base) AS INTEGER) AS position,
       'core_' || proj_id || '_' || point_id || '_'
         || regexp_replace(regexp_replace(CAST(top AS VARCHAR), '0+$', ''), '\.$', '') || '_'
         || regexp_replace(regexp_replace(CAST(base AS VARCHAR), '0+$', ''), '\.$', '') AS record_id,
       proj_id || '_' || point_id AS job_key,
       CAST(top AS DOUBLE) AS top, CAST(base AS DOUBLE) AS base, tcr, scr, rqd,
       NULLIF(regexp_replace(remarks, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS remarks,
       diameter,
       strftime(drill_time, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS drill_time,
       drivability,
       CAST(thickness AS DOUBLE) AS thickness, CAST(tcr_calc AS DOUBLE) AS tcr_calc,
       CAST(tcr_length AS DOUBLE) AS tcr_length, CAST(scr_length AS DOUBLE) AS scr_length,
       CAST(rqd_length AS DOUBLE) AS rqd_length,
       CAST(NULL AS VARCHAR) AS method
FROM core_runs
WHERE clnt_id = 'TN001'
