-- Tenant TN001 master points numbered per project by sort (null last), then point id.
SELECT proj_id, point_id,
       CAST(row_number() OVER (PARTITION BY proj_id ORDER BY COALESCE(sort, 2147483647), point_id COLLATE "C") AS INTEGER) AS position,
       type, hole_depth, location, remarks, start_date, end_date, logged_by, driller, driller_lookup, rig, grid, status
FROM boreholes WHERE clnt_id = 'TN001'
