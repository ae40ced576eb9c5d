-- Per tenant TN001 project: points, completed points, drilled metres and ledger activity.
WITH pts AS (SELECT proj_id, count(*) points, count(*) FILTER (WHERE lower(trim(status)) = 'complete') complete,
                    sum(hole_depth) drilled FROM boreholes WHERE clnt_id = 'TN001' GROUP BY ALL),
     led AS (SELECT trim(proj_id) proj_id, count(*) n, max(updated_at) last_at FROM job_records GROUP BY ALL)
SELECT p.proj_id, p.proj_name, COALESCE(pts.points, 0) AS points, COALESCE(pts.complete, 0) AS complete,
       COALESCE(pts.drilled, 0) AS drilled_m, COALESCE(led.n, 0) AS ledger_records, led.last_at AS last_synced_at
FROM site_projects p LEFT JOIN pts USING (proj_id) LEFT JOIN led USING (proj_id)
WHERE p.clnt_id = 'TN001'
