-- Depth records reaching below their point's hole depth.
WITH h AS (SELECT DISTINCT clnt_id, proj_id, point_id, hole_depth FROM boreholes WHERE hole_depth IS NOT NULL),
r AS (SELECT 'geology' record_type, clnt_id, proj_id, point_id, top, CAST(base AS DECIMAL(6,2)) lowest FROM geology_intervals
      UNION ALL SELECT 'spt', clnt_id, proj_id, point_id, top, CAST(COALESCE(base, top + 0.45) AS DECIMAL(6,2)) FROM spt_tests
      UNION ALL SELECT 'core', clnt_id, proj_id, point_id, top, CAST(base AS DECIMAL(6,2)) FROM core_runs)
SELECT record_type, clnt_id, proj_id, point_id, top, lowest, hole_depth, lowest - hole_depth AS excess_m
FROM r JOIN h USING (clnt_id, proj_id, point_id) WHERE lowest > hole_depth
