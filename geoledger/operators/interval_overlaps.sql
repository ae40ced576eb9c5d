-- Overlapping pairs of geology intervals within each point (brute force).
WITH iv AS (SELECT DISTINCT clnt_id, proj_id, point_id, top, base FROM geology_intervals)
SELECT a.clnt_id, a.proj_id, a.point_id, a.top AS top_a, a.base AS base_a, b.top AS top_b, b.base AS base_b,
       least(a.base, b.base) - greatest(a.top, b.top) AS overlap_m
FROM iv a JOIN iv b USING (clnt_id, proj_id, point_id)
WHERE (a.top < b.top OR (a.top = b.top AND a.base < b.base)) AND a.top < b.base AND b.top < a.base
