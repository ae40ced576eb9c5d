-- Ledger records whose point is in neither the point cache nor the tenant's master.
SELECT j.record_type, j.record_id, j.proj_id, j.point_id,
       EXISTS (SELECT 1 FROM boreholes b WHERE b.clnt_id = 'TN001' AND b.proj_id = trim(j.proj_id)) AS project_known
FROM job_records j
WHERE NOT EXISTS (SELECT 1 FROM cached_points c WHERE c.proj_id = j.proj_id AND c.point_id = j.point_id)
  AND NOT EXISTS (SELECT 1 FROM cached_points c WHERE c.proj_id = trim(j.proj_id) AND c.point_id = trim(j.point_id))
  AND NOT EXISTS (SELECT 1 FROM boreholes b WHERE b.clnt_id = 'TN001' AND b.proj_id = trim(j.proj_id)
                  AND b.point_id = trim(j.point_id))
