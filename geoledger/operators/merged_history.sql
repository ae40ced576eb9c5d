-- Per point: every ledger record, then master geology, SPT and core rows that
-- no ledger record shadows on (type, project, point, top, base).
WITH led AS (
    SELECT proj_id, point_id, record_type, record_id, created_at,
           CASE WHEN regexp_matches(trim(json_extract_string(payload, '$.top')), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                THEN CAST(trim(json_extract_string(payload, '$.top')) AS DOUBLE) END AS top,
           NULLIF(CASE WHEN regexp_matches(trim(json_extract_string(payload, '$.base')), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                THEN CAST(trim(json_extract_string(payload, '$.base')) AS DOUBLE) END, 0) AS base
    FROM job_records
),
mst AS (
    SELECT proj_id, point_id, 'geology' AS record_type, 1 AS sec,
           'geo_' || proj_id || '_' || point_id || '_'
             || regexp_replace(regexp_replace(CAST(top AS VARCHAR), '0+$', ''), '\.$', '') || '_'
             || regexp_replace(regexp_replace(CAST(base AS VARCHAR), '0+$', ''), '\.$', '') AS record_id,
           CAST(top AS DOUBLE) AS top, CAST(base AS DOUBLE) AS base
    FROM geology_intervals WHERE clnt_id = 'TN001'
    UNION ALL
    SELECT proj_id, point_id, 'spt', 2,
           'spt_' || proj_id || '_' || point_id || '_'
             || regexp_replace(regexp_replace(CAST(top AS VARCHAR), '0+$', ''), '\.$', ''),
           CAST(top AS DOUBLE), CAST(NULL AS DOUBLE)
    FROM spt_tests WHERE clnt_id = 'TN001'
    UNION ALL
    SELECT proj_id, point_id, 'core', 3,
           'core_' || proj_id || '_' || point_id || '_'
             || regexp_replace(regexp_replace(CAST(top AS VARCHAR), '0+$', ''), '\.$', '') || '_'
             || regexp_replace(regexp_replace(CAST(base AS VARCHAR), '0+$', ''), '\.$', ''),
           CAST(top AS DOUBLE), CAST(base AS DOUBLE)
    FROM core_runs WHERE clnt_id = 'TN001'
),
vis AS (
    SELECT * FROM mst m
    WHERE NOT EXISTS (
        SELECT 1 FROM led l
        WHERE l.record_type = m.record_type AND l.proj_id = m.proj_id AND l.point_id = m.point_id
          AND l.top IS NOT NULL AND l.top = m.top AND l.base IS NOT DISTINCT FROM m.base)
),
allrows AS (
    SELECT proj_id, point_id, 'ledger' AS origin, record_type, record_id, top, base,
           0 AS sec, created_at AS ts, record_type AS s_type, record_id AS s_id,
           CAST(NULL AS DOUBLE) AS s_top, CAST(NULL AS DOUBLE) AS s_base
    FROM led
    UNION ALL
    SELECT proj_id, point_id, 'master', record_type, record_id, top, base,
           sec, NULL, NULL, NULL, top, base
    FROM vis
)
SELECT proj_id, point_id,
       CAST(row_number() OVER (PARTITION BY proj_id, point_id
            ORDER BY sec, ts NULLS LAST, s_type, s_id, s_top, s_base) AS INTEGER) AS position,
       origin, record_type, record_id, top, base
FROM allrows
