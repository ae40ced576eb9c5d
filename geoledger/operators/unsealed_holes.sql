WITH holes AS (
    SELECT DISTINCT proj_id, point_id, hole_depth FROM boreholes
    WHERE clnt_id = 'TN001' AND hole_depth > 0 AND lower(trim(status)) IN ('complete', 'abandoned')),
records AS (
    SELECT trim(proj_id) AS proj_id, trim(point_id) AS point_id,
           round(try_cast(trim(coalesce(payload ->> '$.TOP', payload ->> '$.top')) AS DOUBLE), 2) AS top,
           round(try_cast(trim(coalesce(payload ->> '$.BASE', payload ->> '$.base')) AS DOUBLE), 2) AS base
    FROM job_records WHERE record_type = 'backfill'),
sealed AS (
    SELECT proj_id, point_id, greatest(top, 0) AS top, least(base, hole_depth) AS base
    FROM records JOIN holes USING (proj_id, point_id) WHERE base > top AND base > 0 AND top < hole_depth
    UNION ALL SELECT proj_id, point_id, hole_depth, hole_depth FROM holes),
ranges AS (
    SELECT proj_id, point_id, top AS base,
           coalesce(max(base) OVER (PARTITION BY proj_id, point_id ORDER BY top, base
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS top
    FROM sealed)
SELECT proj_id, point_id, top, base, round(base - top, 2) AS open_m FROM ranges WHERE base > top
