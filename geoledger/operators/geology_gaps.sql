-- Unlogged ranges between consecutive geology intervals of each point.
WITH iv AS (SELECT DISTINCT clnt_id, proj_id, point_id, top, base FROM geology_intervals),
w AS (SELECT *, max(base) OVER (PARTITION BY clnt_id, proj_id, point_id ORDER BY top, base
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_base FROM iv)
SELECT clnt_id, proj_id, point_id, prev_base AS gap_top, top AS gap_base, top - prev_base AS gap_m
FROM w WHERE top > prev_base
