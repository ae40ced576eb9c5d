-- Tenant TN001 master projects numbered in binary project id order.
SELECT CAST(row_number() OVER (ORDER BY proj_id COLLATE "C") AS INTEGER) AS position,
       proj_id, proj_name, location, client, engineer
FROM site_projects WHERE clnt_id = 'TN001'
