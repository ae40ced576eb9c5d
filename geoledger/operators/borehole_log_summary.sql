-- Per master point: record counts, logged thickness, mean N-value and recovery.
WITH g AS (SELECT clnt_id, proj_id, point_id, count(*) n, sum(base - top) FILTER (WHERE base > top) logged, max(base) mx
           FROM geology_intervals GROUP BY ALL),
     s AS (SELECT clnt_id, proj_id, point_id, count(*) n, avg(n_value) mean_n,
                  count(*) FILTER (WHERE n_value IS NULL) refusals, max(top) mx FROM spt_tests GROUP BY ALL),
     c AS (SELECT clnt_id, proj_id, point_id, count(*) n, avg(tcr) mean_tcr, avg(rqd) mean_rqd, max(base) mx
           FROM core_runs GROUP BY ALL)
SELECT b.clnt_id, b.proj_id, b.point_id,
       COALESCE(g.n, 0) AS geology_n, COALESCE(s.n, 0) AS spt_n, COALESCE(c.n, 0) AS core_n,
       COALESCE(g.logged, 0) AS logged_m, s.mean_n, COALESCE(s.refusals, 0) AS refusals,
       c.mean_tcr, c.mean_rqd,
       CASE WHEN g.mx IS NULL AND s.mx IS NULL AND c.mx IS NULL THEN NULL
            ELSE greatest(COALESCE(g.mx, -1e9), COALESCE(s.mx, -1e9), COALESCE(c.mx, -1e9)) END AS max_depth
FROM boreholes b
LEFT JOIN g USING (clnt_id, proj_id, point_id)
LEFT JOIN s USING (clnt_id, proj_id, point_id)
LEFT JOIN c USING (clnt_id, proj_id, point_id)
