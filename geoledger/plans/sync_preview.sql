-- Dry-run counts of pushing cached projects and points to the tenant TN001 master.
WITH src AS (SELECT DISTINCT c.proj_id, s.client, s.proj_id IS NOT NULL AS in_master
             FROM (SELECT DISTINCT proj_id FROM cached_points) c
             LEFT JOIN (SELECT DISTINCT ON (proj_id) proj_id, client FROM site_projects WHERE clnt_id = 'TN001') s
             USING (proj_id)),
pts AS (SELECT c.*, NULLIF(regexp_replace(c.type, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS t,
               EXISTS (SELECT 1 FROM boreholes b WHERE b.clnt_id = 'TN001' AND b.proj_id = c.proj_id AND b.point_id = c.point_id) AS in_master
        FROM cached_points c)
SELECT 'project' AS entity, count(*) AS total, count(*) FILTER (WHERE NOT in_master) AS inserts,
       count(*) FILTER (WHERE in_master) AS updates,
       count(*) FILTER (WHERE client IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_entries l WHERE l.lut_name = 'Clients'
                        AND l.clnt_id = 'TN001' AND l.value = src.client)) AS client_unmatched,
       0 AS type_unmatched, 0 AS project_missing
FROM src
UNION ALL
SELECT 'point', count(*), count(*) FILTER (WHERE NOT in_master), count(*) FILTER (WHERE in_master), 0,
       count(*) FILTER (WHERE t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookup_entries l WHERE l.lut_name = 'LUT_HoleType'
                        AND l.value = pts.t)),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM site_projects s WHERE s.clnt_id = 'TN001' AND s.proj_id = pts.proj_id)
                        AND NOT EXISTS (SELECT 1 FROM src WHERE src.proj_id = pts.proj_id))
FROM pts
