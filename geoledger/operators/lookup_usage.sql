-- Uses of each point lookup value by master points, and whether the lookup knows it.
WITH used AS (
    SELECT clnt_id, 'type' field, type value FROM boreholes UNION ALL
    SELECT clnt_id, 'status', status FROM boreholes UNION ALL
    SELECT clnt_id, 'rig', rig FROM boreholes UNION ALL
    SELECT clnt_id, 'driller_lookup', driller_lookup FROM boreholes UNION ALL
    SELECT clnt_id, 'grid', grid FROM boreholes
), counts AS (SELECT clnt_id, field, value, count(*) uses FROM used WHERE value IS NOT NULL GROUP BY ALL),
codes AS (
    SELECT DISTINCT CASE lut_name WHEN 'LUT_HoleType' THEN 'type' WHEN 'LUT_HoleStatus' THEN 'status'
                    WHEN 'Rig' THEN 'rig' WHEN 'DrillerLookup' THEN 'driller_lookup' WHEN 'Grids' THEN 'grid' END field,
           CASE WHEN lut_name IN ('Rig', 'DrillerLookup', 'Grids') THEN clnt_id END scope,
           lut_name IN ('Rig', 'DrillerLookup', 'Grids') AS per_tenant, value
    FROM lookup_entries WHERE value IS NOT NULL
)
SELECT c.clnt_id, c.field, c.value, c.uses,
       EXISTS (SELECT 1 FROM codes k WHERE k.field = c.field AND k.value = c.value
               AND (NOT k.per_tenant OR k.scope = c.clnt_id)) AS known
FROM counts c
