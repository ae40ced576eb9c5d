-- Tenant TN001 master points under the application's column names.
SELECT proj_id AS PROJ_ID, point_id AS POINT_ID, type AS Type, CAST(hole_depth AS DOUBLE) AS HoleDepth,
       location AS Location, remarks AS Remarks, status AS Status, rig AS Rig,
       driller_lookup AS DrillerLookup, grid AS Grid
FROM boreholes WHERE clnt_id = 'TN001'
